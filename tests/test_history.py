"""Test that recent-delay lookups limit shuffles and scans and do not depend on partitioning."""

from datetime import timedelta

import pytest

from gatehold.operators import history
from gatehold.plans import forecasting, forecasting_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
)
from tests.support.tables import make_flight, write_tables

N_FLIGHTS = 2_000
HOUR = timedelta(hours=1)


@pytest.fixture
def flights(spark):
    """Late departures every ten minutes across the Unix epoch, each received five minutes later."""
    return spark.range(N_FLIGHTS).selectExpr(
        "id AS record_id",
        "TIMESTAMP_NTZ'2007-01-06' AS received_at",
        "'ORD' AS origin",
        "id * 10 - 5000 AS due",
        "id * 10 - 4995 AS known",
        "double(id) AS dep_delay",
        "1D AS label",
    )


def test_late_rate_shuffles_at_most_three_rows_per_flight(flights):
    result = history.with_recent_late_rate(flights, ["origin"], HOUR, "origin", flights)
    rates = [
        (row.record_id, row.origin_flights, row.origin_late_rate)
        for row in result.collect()
    ]
    assert_same_rows(
        rates, [(n, min(n, 6), 1 if n else None) for n in range(N_FLIGHTS)]
    )
    assert count_shuffled_rows(result) <= 3 * N_FLIGHTS


def test_previous_delay_shuffles_at_most_three_rows_per_flight(flights):
    result = history.with_previous_delay(flights, ["origin"], HOUR, flights)
    delays = [(row.record_id, row.previous_delay) for row in result.collect()]
    assert_same_rows(delays, [(n, n - 1 if n else None) for n in range(N_FLIGHTS)])
    assert count_shuffled_rows(result) <= 3 * N_FLIGHTS


def test_self_lookup_shuffles_each_flight_about_once(flights):
    result = history.with_recent_late_rate(
        flights, ["origin"], HOUR, "own", flights, same_rows=True
    )
    counts = [(row.record_id, row.own_flights) for row in result.collect()]
    assert_same_rows(counts, [(n, min(n, 6)) for n in range(N_FLIGHTS)])
    assert count_shuffled_rows(result) <= 1.1 * N_FLIGHTS


def test_skewed_time_range_is_not_cogrouped_in_one_task(flights, monkeypatch):
    for skew_threshold, uses_cogroup in ((N_FLIGHTS, True), (5, False)):
        monkeypatch.setattr(history, "CROWDED_FLIGHTS", skew_threshold)
        result = history.with_recent_late_rate(
            flights, ["origin"], HOUR, "origin", flights
        )
        assert ("CoGroups" in get_physical_plan(result)) == uses_cogroup


@pytest.mark.parametrize("setting", ["CROWDED_FLIGHTS", "_BUCKET_FLIGHTS"])
def test_skew_handling_and_small_buckets_preserve_results(
    spark, messy_dir, monkeypatch, setting
):
    monkeypatch.setattr(history, setting, 2)
    features = forecasting.recent_delay_features(spark, messy_dir)
    assert_matches_sql(features, messy_dir, forecasting_sql.RECENT_DELAY_FEATURES)


@pytest.mark.parametrize(("crowded", "n_passes"), [(1_000, 3), (50, 4)])
def test_all_four_lookups_share_input_scans(
    spark, tmp_path, monkeypatch, crowded, n_passes
):
    monkeypatch.setattr(history, "CROWDED_FLIGHTS", crowded)
    monkeypatch.setattr(history, "_BUCKET_FLIGHTS", 5)
    rows = [make_flight(n, f"2007-{1 + n % 12:02d}-05") for n in range(120)]
    data_dir = write_tables(tmp_path, flights=rows)
    n_read = count_scanned_rows(
        spark, lambda: forecasting.recent_delay_features(spark, data_dir)
    )
    assert n_read == n_passes * len(rows)


@pytest.mark.parametrize("n_periods", [1, 2, 16])
def test_self_lookup_handles_dirty_data_for_any_time_range_length(flights, n_periods):
    dirty_df = flights.selectExpr(
        "record_id DIV 2 AS record_id",
        "IF(record_id % 11 = 0, NULL, received_at) AS received_at",
        "get(array('ORD', 'ORD', 'ord', '', 'NA', 'ORD'), int(record_id % 7)) AS origin",
        "due",
        "known + record_id % 5 * 20 AS known",
        "dep_delay",
        "double(record_id % 2) AS label",
    )
    dirty_df = dirty_df.union(dirty_df.where("record_id % 3 = 0"))
    stats = history.HistoryStats(
        history.CROWDED_FLIGHTS + 1, history.MAX_TASK_ROWS // n_periods
    )

    def with_history(df, **options):
        delay_df = history.with_previous_delay(df, ["origin"], HOUR, df, **options)
        return history.with_recent_late_rate(
            delay_df, ["origin"], HOUR, "own", df, **options
        )

    assert_same_rows(
        with_history(dirty_df, same_rows=True, traffic=stats),
        with_history(dirty_df),
        tolerance=0,
    )
    assert with_history(dirty_df.limit(0), same_rows=True).collect() == []


def test_missing_key_values_do_not_count_as_skew(flights, monkeypatch):
    monkeypatch.setattr(history, "CROWDED_FLIGHTS", 5)
    lookups = {"aircraft": (["tail_num"], HOUR), "origin": (["origin"], HOUR)}
    stats = history.compute_history_stats(
        flights.selectExpr("*", "'NA' AS tail_num"), lookups
    )
    assert (stats["aircraft"].n_busiest, stats["origin"].n_busiest) == (0, N_FLIGHTS)
