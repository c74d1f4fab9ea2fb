"""Per-group aggregates and ranks that tolerate arbitrarily skewed group sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, row_number, xxhash64

N_SALTS = 32
NUMBERS_PER_BLOCK = 1 << 20


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_cols: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping groups that satisfy the SQL ``having``.

    Unlike a window function, this does not need a whole group in one task. Groups are aggregated
    first, then joined back using a salt hashed from ``salt_cols``. Keys must not be null.
    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    salted_df = with_salt(df, salt_cols)
    aggregated_df = replicate_aggregates_per_salt(salted_df, keys, aggregates, having)
    return salted_df.join(aggregated_df.hint("merge"), [*keys, "salt"]).drop("salt")


def with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column. Adaptive query execution handles any skew left in a salted join."""
    return df.withColumn("salt", pmod(xxhash64(*salt_cols), lit(N_SALTS)).cast("int"))


def replicate_aggregates_per_salt(
    salted_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    having: str = "true",
) -> DataFrame:
    """Aggregate each whole group and replicate the result for every salt present in the group."""
    groups_df = salted_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    salts_expr = f"filter(sequence(0, {N_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
    return (
        groups_df.where(having)
        .withColumn("salt", explode(expr(salts_expr)))
        .drop("salts")
    )


def with_rank_in_group(
    df: DataFrame, keys: Sequence[str], order_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the zero-based rank within each group by the unique integer ``order_col``.

    Rows are ranked within blocks of ``NUMBERS_PER_BLOCK`` consecutive values, then offset by the
    row count of the preceding blocks. Each window partition therefore holds either a bounded number
    of rows or one count per block. Keys must not be null, and ``df`` is scanned twice.
    """
    block_keys = [*keys, "block"]
    blocked_df = df.withColumn("block", expr(f"{order_col} div {NUMBERS_PER_BLOCK}"))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    counts_df = blocked_df.groupBy(*block_keys).count()
    offsets_df = counts_df.select(
        *block_keys, (running_count - col("count")).alias(rank_col)
    )
    rank_in_block = (
        row_number().over(Window.partitionBy(*block_keys).orderBy(order_col)) - 1
    )
    joined_df = blocked_df.join(offsets_df.hint("merge"), block_keys)
    return joined_df.withColumn(rank_col, col(rank_col) + rank_in_block).drop("block")
