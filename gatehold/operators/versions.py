"""Version-based deduplication of records per flight or per airport and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gatehold.operators.cleaning import first_rejection_reason

FLIGHT_KEY = ("flight_date", "carrier", "flight_num", "origin")
FLIGHT_VERSION = ("received_at", "record_id")
WEATHER_KEY = ("airport", "obs_date")
WEATHER_VERSION = ("received_at", "obs_id")


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key.

    Map-side aggregation shuffles at most one row per key per task, even for heavily skewed keys.
    """
    return _deduplicate_by_key(df, key, version, "max")


def get_earliest_versions(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``version`` for each key."""
    return _deduplicate_by_key(df, key, version, "min")


def get_newer_versions(
    df: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    previous_col: str,
) -> DataFrame:
    """Return the latest row per key in ``df`` if it is newer than every version in ``existing``.

    The added ``previous_col`` column holds the latest existing version, or null for a new key.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in version
    ]
    candidates = df.selectExpr(
        *key, f"struct({', '.join([*version, *value_cols])}) AS chosen"
    )
    existing_versions = existing.selectExpr(
        *key, f"struct({', '.join(version)}) AS {previous_col}"
    )
    latest = (
        candidates.unionByName(existing_versions, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            expr("max(chosen) AS chosen"),
            expr(f"max({previous_col}) AS {previous_col}"),
        )
    )
    candidate_version = f"struct({', '.join(f'chosen.{name}' for name in version)})"
    newer = latest.where(
        f"chosen IS NOT NULL AND ({previous_col} IS NULL OR {candidate_version} > {previous_col})"
    )
    columns = [name if name in key else f"chosen.{name}" for name in df.columns]
    return newer.selectExpr(*columns, previous_col)


def filter_valid_flight_keys(flights: DataFrame) -> DataFrame:
    """Keep records with no ``flight_key_rejection_reason``, using filters that support pushdown."""
    non_empty = " AND ".join(f"{name} != ''" for name in FLIGHT_KEY[1:])
    return flights.where(f"{non_empty} AND flight_date IS NOT NULL")


def flight_key_rejection_reason() -> Column:
    """Return the reason a record's flight key is invalid, or null if the key is complete."""
    missing_checks = {
        f"missing {name}": f"{name} IS NULL OR {name} = ''" for name in FLIGHT_KEY[1:]
    }
    return first_rejection_reason(
        {"invalid flight date": "flight_date IS NULL", **missing_checks}
    )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in key and name not in version
    ]
    chosen = expr(f"{agg_func}(struct({', '.join([*version, *value_cols])})) AS chosen")
    columns = [name if name in key else f"chosen.{name}" for name in df.columns]
    return df.groupBy(*key).agg(chosen).selectExpr(*columns)
