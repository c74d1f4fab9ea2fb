"""Running totals within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, spark_partition_id

from gatehold.runtime import cut_lineage


def with_ordered_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the partition ID as ``slice_no``.

    A window over ``(group, slice_no)`` then holds at most one partition's rows. The boundaries are
    sampled and differ between actions, so call ``cut_lineage`` before reading the result twice.
    """
    return df.repartitionByRange(*order).withColumn("slice_no", spark_partition_id())


def running_totals(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute cumulative sums of ``count_cols``, given one row per group and ``value_col`` value.

    Adds ``next_value`` (null for a group's maximum) and, for each count column, ``running_<count>``
    (including the current row) and ``total_<count>``. Group keys must not be null.

    Each range partition computes local running sums, offset by the totals of preceding partitions.
    """
    partitioned_df = cut_lineage(
        with_ordered_slices(histogram, [*group_cols, value_col])
    )
    slice_key = [*group_cols, "slice_no"]

    group_window = Window.partitionBy(*group_cols).orderBy("slice_no")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned_df.groupBy(*slice_key).agg(
        F.min(value_col).alias("least_value"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    offsets = subtotals.select(
        *slice_key,
        lead("least_value").over(group_window).alias("next_value"),
        *[
            (F.sum(name).over(group_window) - col(name)).alias(f"running_{name}")
            for name in count_cols
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in count_cols],
    )

    # Avoid a broadcast: offsets grow with the group count, and the window needs the shuffle anyway.
    joined_df = partitioned_df.join(offsets.hint("merge"), slice_key)
    slice_window = Window.partitionBy(*slice_key).orderBy(value_col)
    totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(slice_window)
        for name in count_cols
    }
    next_value = coalesce(lead(value_col).over(slice_window), col("next_value"))
    return joined_df.withColumns({**totals, "next_value": next_value}).drop("slice_no")


def value_at_rank(value_col: str, count_col: str, rank_sql: str) -> Column:
    """Build an aggregate over ``running_totals`` output for a group's value at a 1-based rank."""
    return expr(f"min(IF(running_{count_col} >= {rank_sql}, {value_col}, NULL))")
