"""Delay chains: consecutive late departures by the same aircraft on the same day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from gatehold.operators.lookup import lookup_join
from gatehold.operators.running import with_ordered_slices
from gatehold.runtime import cut_lineage

CROWDED_LEGS = 100_000

_AIRCRAFT_DAY_KEY = ("tail_num", "flight_date")
_LEG_ORDER = ("dep_time", "record_id")


def find_skewed_aircraft_days(records: DataFrame) -> DataFrame:
    """Return aircraft-days with over ``CROWDED_LEGS`` records, as estimated from a hash sample."""
    modulus = max(CROWDED_LEGS // 100, 1)
    sample = records.where(
        f"pmod(xxhash64(record_id), {modulus}) = 0 AND tail_num IS NOT NULL"
    )
    counts = sample.groupBy(*_AIRCRAFT_DAY_KEY).agg(
        expr(f"count(*) * {modulus} AS n_records")
    )
    return cut_lineage(counts.where(f"n_records > {CROWDED_LEGS}"))


def find_delay_chains(legs: DataFrame, skewed_days: DataFrame) -> DataFrame:
    """Return one row per maximal chain of two or more consecutive, connecting late legs.

    ``legs`` are labelled flights. A leg connects if its origin is the previous leg's destination.
    ``knock_on_delay`` is the total delay of the chain excluding its first leg.

    A real aircraft flies few legs a day, so one shuffle is enough, but a placeholder tail number
    shared by a whole fleet causes skew. For ``skewed_days`` (see ``find_skewed_aircraft_days``),
    chain segments are first built within slices of bounded size, then merged across slice
    boundaries. Which days are treated as skewed does not affect the result.
    """
    legs = legs.select(
        *_AIRCRAFT_DAY_KEY, *_LEG_ORDER, "origin", "dest", "dep_delay", "label"
    )
    if skewed_days.isEmpty():
        return _finalize_chains(
            _build_chain_segments(legs.withColumn("slice_no", lit(0)))
        )
    legs_with_counts = lookup_join(
        legs, skewed_days, {name: name for name in _AIRCRAFT_DAY_KEY}, "left"
    )
    unskewed = legs_with_counts.where("n_records IS NULL").withColumn(
        "slice_no", lit(0)
    )
    skewed = with_ordered_slices(
        legs_with_counts.where("n_records IS NOT NULL"),
        [*_AIRCRAFT_DAY_KEY, *_LEG_ORDER],
    )
    return _finalize_chains(_build_chain_segments(unskewed)).union(
        _finalize_chains(_merge_across_slices(_build_chain_segments(skewed)))
    )


def _build_chain_segments(sliced_legs: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY, "slice_no").orderBy(
        *_LEG_ORDER
    )
    leg_segments = sliced_legs.withColumns(
        {
            "first_record_id": col("record_id"),
            "n_flights": lit(1).cast("bigint"),
            "knock_on_delay": lit(0.0),
            "opens_slice": lag("record_id").over(slice_window).isNull(),
            "closes_slice": lead("record_id").over(slice_window).isNull(),
        }
    )
    both_late = (col("label") == 1) & (lag("label").over(slice_window) == 1)
    numbered = _assign_chain_numbers(leg_segments, slice_window, both_late).where(
        "label = 1"
    )
    return _merge_chains(numbered, "slice_no").where(
        "n_flights > 1 OR opens_slice OR closes_slice"
    )


def _merge_across_slices(segments: DataFrame) -> DataFrame:
    """Merge chain segments that continue across slice boundaries.

    Interior segments are complete and stay partitioned by slice. Only boundary segments, at most
    two per slice, move to a shared window partition.
    """
    segments = segments.withColumn(
        "lane", expr("IF(opens_slice OR closes_slice, -1, slice_no)")
    )
    merge_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY, "lane").orderBy(
        "slice_no", "chain_no"
    )
    is_adjacent = (
        col("opens_slice")
        & lag("closes_slice").over(merge_window)
        & (lag("slice_no").over(merge_window) == col("slice_no") - 1)
    )
    return _merge_chains(
        _assign_chain_numbers(segments, merge_window, is_adjacent), "lane"
    )


def _finalize_chains(chains: DataFrame) -> DataFrame:
    return chains.where("n_flights > 1").selectExpr(
        "first_record_id",
        *_AIRCRAFT_DAY_KEY,
        "origin AS first_origin",
        "n_flights",
        "knock_on_delay",
    )


def _assign_chain_numbers(
    segments: DataFrame, window: WindowSpec, can_link: Column
) -> DataFrame:
    is_linked = can_link & (col("origin") == lag("dest").over(window))
    flagged = segments.withColumns(
        {"starts": ~coalesce(is_linked, lit(False)), "place": row_number().over(window)}
    )
    return flagged.withColumn("chain_no", count_if("starts").over(window))


def _merge_chains(segments: DataFrame, partition_column: str) -> DataFrame:
    """Aggregate each chain into one segment, with its first origin and delay and its last dest."""
    return segments.groupBy(*_AIRCRAFT_DAY_KEY, partition_column, "chain_no").agg(
        expr("min_by(first_record_id, place) AS first_record_id"),
        expr("min_by(origin, place) AS origin"),
        expr("min_by(dep_delay, place) AS dep_delay"),
        expr("max_by(dest, place) AS dest"),
        expr("sum(n_flights) AS n_flights"),
        expr("sum(knock_on_delay + IF(starts, 0, dep_delay)) AS knock_on_delay"),
        expr("max(opens_slice) AS opens_slice"),
        expr("max(closes_slice) AS closes_slice"),
    )
