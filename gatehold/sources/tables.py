"""Helpers for Parquet input tables, plain Parquet outputs, and small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatehold.columns import FLIGHT_FIELDS, WEATHER_FIELDS


def _string_fields_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


LINES_SCHEMA = "file_name string, file_year int, raw_line string"
SCHEMAS = {
    "flights": f"record_id bigint, {_string_fields_ddl(FLIGHT_FIELDS)}, received_at timestamp_ntz",
    "weather": f"obs_id bigint, {_string_fields_ddl(WEATHER_FIELDS)}, received_at timestamp_ntz",
    "flight_lines": LINES_SCHEMA,
    "weather_lines": LINES_SCHEMA,
    "holiday_calendars": "calendar_name string, holiday_text string, holiday_name string",
    "linear_models": "model_name string, intercept double, weights array<double>",
    "tree_nodes": (
        "model_name string, tree_no bigint, node_no bigint,"
        " feature_no int, threshold double, node_class double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``name`` from the Parquet files in a folder, oldest first."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that recursively discovers every new file in a folder."""
    # By default Spark ignores files over a week older than the newest, which would skip backfills.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted weights, using Arrow to avoid a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
