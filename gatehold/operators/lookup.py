"""Skew-tolerant joins between a very large table and a much smaller lookup table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, greatest, least, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gatehold.functions.dates import FIRST_DAY, LAST_DAY

BROADCAST_LIMIT_SETTING = "spark.gatehold.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
N_SALTS = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    condition: str | None = None,
) -> DataFrame:
    """Inner or left join a batch or streaming ``df`` to the static table ``lookup_df``.

    ``on`` maps each join key in ``df`` to its key in ``lookup_df``, which is dropped from the
    result. ``condition`` is an additional SQL join predicate.

    The lookup table is measured first. If it fits within ``spark.gatehold.broadcastLimitBytes``, it
    is broadcast and ``df`` is not shuffled. Otherwise, a salted sort-merge join spreads the rows of
    each key over many tasks.
    """
    key_aliases = {key: f"lookup_{key}" for key in on.values()}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    predicates = [f"{left} = {key_aliases[right]}" for left, right in on.items()]
    if condition:
        predicates.append(f"({condition})")

    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        df = with_salt(df, N_SALTS)
        lookup_df = replicate_per_salt(lookup_df, N_SALTS).hint("merge")
        predicates.append("salt = lookup_salt")
    joined_df = df.join(lookup_df, expr(" AND ".join(predicates)), how)
    return joined_df.drop("salt", "lookup_salt", *key_aliases.values())


def date_range_join(
    flights: DataFrame,
    date_ranges: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join flights to ranges where ``flight_date`` is between ``first_date`` and ``last_date``.

    A null bound is open-ended. Each range is exploded to one row per month it overlaps, which turns
    the range join into an equi-join: a flight is compared only with the ranges for its month.
    """
    bounded_df = date_ranges.withColumns(
        {
            "first_date": greatest(
                "first_date", lit(FIRST_DAY.isoformat()).cast("date")
            ),
            "last_date": least("last_date", lit(LAST_DAY.isoformat()).cast("date")),
        }
    ).where("first_date <= last_date")
    months = expr(
        f"explode(sequence({_month_index_sql('first_date')}, {_month_index_sql('last_date')}))"
    )
    joined_df = lookup_join(
        flights.withColumn("span_month", expr(_month_index_sql("flight_date"))),
        bounded_df.withColumn("span_month", months),
        {**on, "span_month": "span_month"},
        how,
        "flight_date >= first_date AND flight_date <= last_date",
    )
    return joined_df.drop("span_month", "first_date", "last_date")


def with_salt(df: DataFrame, n_salts: int) -> DataFrame:
    """Add a hash-based ``salt``, so a retried task sends each row to the same partition."""
    hash_cols = ["record_id"] if "record_id" in df.columns else df.columns
    return df.withColumn("salt", pmod(xxhash64(*hash_cols), lit(n_salts)).cast("int"))


def replicate_per_salt(lookup_df: DataFrame, n_salts: int) -> DataFrame:
    """Replicate each row once per salt value, stored in ``lookup_salt``."""
    return lookup_df.withColumn(
        "lookup_salt", expr(f"explode(sequence(0, {n_salts - 1}))")
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table measures no more than ``spark.gatehold.broadcastLimitBytes``."""
    return measure_bytes(df) <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join. Assumes no key skew."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def measure_bytes(df: DataFrame) -> int:
    """Compute the uncompressed size of ``df`` from its rows rather than a file-size estimate."""
    return df.selectExpr(f"coalesce(sum({_row_bytes_sql(df.schema)}), 0)").collect()[0][
        0
    ]


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            size_exprs.append(_row_bytes_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            raise TypeError(f"cannot measure the collection column {name}")
    return " + ".join(size_exprs)


def _month_index_sql(column: str) -> str:
    return f"year({column}) * 12 + month({column})"
