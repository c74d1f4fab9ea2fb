"""Builders for test input rows and tables. All rows are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatehold.columns import FLIGHT_FIELDS, WEATHER_FIELDS
from gatehold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_flight(
    record_id: int, day: str = "2007-01-05", received: str | None = None, **overrides
) -> dict:
    """Build a valid, on-time flight from ORD, received that night, and apply ``overrides``."""
    flight_date = date.fromisoformat(day)
    defaults = {
        "record_id": record_id,
        "flight_year": str(flight_date.year),
        "flight_month": str(flight_date.month),
        "day_of_month": str(flight_date.day),
        "day_of_week": str(flight_date.isoweekday()),
        "dep_time": "950",
        "carrier": "XX",
        "flight_num": str(record_id),
        "tail_num": "T1",
        "dep_delay": "0",
        "origin": "ORD",
        "dest": "JFK",
        "distance": "733",
        "cancelled": "0",
        "received_at": datetime.fromisoformat(received or f"{day} 23:00"),
    }
    return dict.fromkeys(FLIGHT_FIELDS, "") | defaults | overrides


def make_weather_report(
    obs_id: int, day: str = "2007-01-05", received: str | None = None, **overrides
) -> dict:
    """Build a valid report of a dry day at ORD, received that evening, and apply ``overrides``."""
    obs_date = date.fromisoformat(day)
    defaults = {
        "obs_id": obs_id,
        "station": "S1",
        "station_name": 'NORTH "OLD" MAST, XX',
        "date_key": f"{obs_date.month}/{obs_date.day}/{obs_date:%y}",
        "awnd": "9.5",
        "prcp": "0",
        "snow": "0",
        "tmax": "50",
        "tmin": "38",
        "airport": "ORD",
        "received_at": datetime.fromisoformat(received or f"{day} 22:00"),
    }
    return defaults | overrides


def to_csv_line(record: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a flight or weather record as a CSV line."""
    fields = FLIGHT_FIELDS if "record_id" in record else WEATHER_FIELDS
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [record[name] or "" for name in fields]
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_lines(path: Path, lines: Sequence[str | dict]) -> str:
    """Write a CSV file from a mix of preformatted lines and records."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = [line if isinstance(line, str) else to_csv_line(line) for line in lines]
    path.write_text(
        "".join(f"{csv_line}\n" for csv_line in csv_lines), encoding="utf-8"
    )
    return str(path)


def make_arrow_table(table_name: str, rows: Sequence[dict | tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
