"""Incremental monthly loads with out-of-order batches, replays and crash recovery."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from gatehold.plans import incremental, incremental_sql
from gatehold.sources.stored_table import StoredTable
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    count_scanned_rows,
)
from tests.support.failures import SimulatedCrash, stop_at_commit
from tests.support.tables import make_flight, make_weather_report, write_tables

FLIGHTS = [
    make_flight(1, flight_num="1", dep_delay="5"),
    make_flight(2, flight_num="2", dep_delay="7"),
    make_flight(3, flight_num="2", dep_delay="8", flight_month="01"),
    make_flight(4, carrier=""),
    make_flight(5, "2007-02-03", flight_num="1"),
    make_flight(
        0,
        received="2007-03-01",
        flight_num="1",
        dep_delay="NA",
        dest=None,
        cancelled="1",
    ),
]
EXPECTED_CURRENT_ROWS = [(0, None, None), (3, "JFK", 8), (5, "JFK", 0)]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def assert_current_state(spark, current_df, output):
    assert_same_rows(
        current_df.select("record_id", "dest", "dep_delay"), EXPECTED_CURRENT_ROWS
    )
    quarantined_df = StoredTable(spark, f"{output}/set_aside").read()
    assert quarantined_df.select("record_id", "reason").collect() == [
        (4, "missing carrier")
    ]


def test_interrupted_upsert_resumes_from_last_commit(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, flights=FLIGHTS)
    with pytest.raises(SimulatedCrash), stop_at_commit(3):
        incremental.upsert_flights(spark, data_dir, output)
    after_january_df = StoredTable(spark, f"{output}/current").read()
    assert_same_rows(after_january_df.select("record_id"), [(1,), (3,)])

    resumed_df = incremental.upsert_flights(spark, data_dir, output)
    assert_current_state(spark, resumed_df, output)
    rerun_df = incremental.upsert_flights(spark, data_dir, output)
    assert sorted(rerun_df.inputFiles()) == sorted(resumed_df.inputFiles())


def test_upsert_is_independent_of_batch_order_and_grouping(spark, tmp_path, output):
    for batch_index, batch in enumerate([FLIGHTS[2:], FLIGHTS[:2], FLIGHTS[1:4]]):
        data_dir = write_tables(tmp_path / str(batch_index), flights=batch)
        current_df = incremental.upsert_flights(spark, data_dir, output)
    assert_current_state(spark, current_df, output)


def test_late_corrections_do_not_rewrite_existing_rows(spark, tmp_path, output):
    flights = [make_flight(n) for n in range(20)]
    flights += [
        make_flight(n, received=f"2007-0{n - 18}-01", flight_num="0")
        for n in (20, 21, 22)
    ]
    current_df = incremental.upsert_flights(
        spark, write_tables(tmp_path, flights=flights), output
    )
    assert_same_rows(current_df.select("record_id"), zip([*range(1, 20), 22]))
    all_written_df = spark.read.parquet(
        f"{output}/current/data", recursiveFileLookup=True
    )
    assert all_written_df.count() == len(flights)
    assert len(StoredTable(spark, f"{output}/current").batches) == 4


@pytest.fixture
def broadcast_sizes(monkeypatch):
    """Record the row count of each DataFrame passed to F.broadcast."""
    row_counts, original_broadcast = [], broadcast

    def count_and_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", count_and_broadcast)
    return row_counts


def test_only_late_arriving_keys_are_broadcast(
    spark, tmp_path, output, broadcast_sizes
):
    flights = [make_flight(n, f"2007-0{1 + n // 20}-05") for n in range(40)]
    flights.append(make_flight(40, received="2007-02-01", flight_num="0"))
    current_df = incremental.upsert_flights(
        spark, write_tables(tmp_path, flights=flights), output
    )
    assert_same_rows(current_df.select("record_id"), zip(range(1, 41)))
    n_late_keys, n_superseded_rows = broadcast_sizes
    assert n_late_keys == n_superseded_rows == 1


def test_late_keys_over_broadcast_limit_are_still_upserted(
    spark, tmp_path, output, monkeypatch, broadcast_sizes
):
    monkeypatch.setattr("gatehold.operators.deliveries.MAX_BROADCAST_KEYS", 2)
    initial_batch = [make_flight(n, f"2007-01-0{1 + n % 3}") for n in range(30)]
    late_batch = [
        make_flight(30 + n, f"2007-01-0{1 + n}", "2007-02-01", flight_num=str(n))
        for n in range(3)
    ]
    for batch_index, batch in enumerate([initial_batch, late_batch]):
        data_dir = write_tables(tmp_path / str(batch_index), flights=batch)
        current_df = incremental.upsert_flights(spark, data_dir, output)
    assert_same_rows(current_df.select("record_id"), zip(range(3, 33)))
    n_late_keys, n_superseded_rows = broadcast_sizes[1:]
    assert (n_late_keys, n_superseded_rows) == (2, 3)


def make_flights_with_monthly_corrections():
    """Build five months of 200 flights, each also correcting every earlier month's first flight."""
    flights = [make_flight(n, f"2007-0{1 + n // 200}-05") for n in range(1_000)]
    for month, later_month in combinations(range(1, 6), 2):
        day = f"2007-0{month}-05"
        received = f"2007-0{later_month}-09"
        flight_num = str(200 * (month - 1))
        flights.append(make_flight(len(flights), day, received, flight_num=flight_num))
    return flights


def test_late_records_do_not_trigger_monthly_table_rescans(spark, tmp_path, output):
    flights = make_flights_with_monthly_corrections()
    data_dir = write_tables(tmp_path, flights=flights)
    n_read = count_scanned_rows(
        spark, lambda: incremental.upsert_flights(spark, data_dir, output)
    )
    assert n_read <= 7 * len(flights)
    current_df = StoredTable(spark, f"{output}/current").read()
    assert_matches_sql(current_df, data_dir, incremental_sql.UPSERT_FLIGHTS)


def test_months_share_broadcast_only_within_key_limit(
    spark, tmp_path, output, monkeypatch, broadcast_sizes
):
    monkeypatch.setattr("gatehold.operators.deliveries.MAX_BROADCAST_KEYS", 6)
    data_dir = write_tables(tmp_path, flights=make_flights_with_monthly_corrections())
    current_df = incremental.upsert_flights(spark, data_dir, output)
    assert_matches_sql(current_df, data_dir, incremental_sql.UPSERT_FLIGHTS)
    n_keys_through_april, n_keys_in_may, n_superseded_rows = broadcast_sizes
    assert (n_keys_through_april, n_keys_in_may, n_superseded_rows) == (3, 4, 10)


def test_duplicate_and_invalid_late_records_are_handled_by_arrival_month(
    spark, tmp_path, output
):
    flights = [make_flight(n) for n in range(30)]
    flights += [make_flight(30, received="2007-02-01", flight_num="0", dest=None)] * 2
    flights += [
        make_flight(30, received="2007-03-01", flight_num="0", dest="LAX"),
        make_flight(31, received="2007-02-01", flight_num="0", carrier=None),
        make_flight(32, received="2007-03-01", flight_num="0", flight_year=None),
    ]
    data_dir = write_tables(tmp_path, flights=flights)
    with pytest.raises(SimulatedCrash), stop_at_commit(4):
        incremental.upsert_flights(spark, data_dir, output)
    after_february_df = StoredTable(spark, f"{output}/current").read()
    resumed_df = incremental.upsert_flights(spark, data_dir, output)
    for snapshot_df, dest in ((after_february_df, None), (resumed_df, "LAX")):
        expected = [*[(n, "JFK") for n in range(1, 30)], (30, dest)]
        assert_same_rows(snapshot_df.select("record_id", "dest"), expected)
    assert_same_rows(
        StoredTable(spark, f"{output}/set_aside").read().select("record_id", "reason"),
        [(31, "missing carrier"), (32, "invalid flight date")],
    )


def test_invalid_revision_does_not_replace_weather_report(spark, tmp_path, output):
    weather = [
        make_weather_report(1),
        make_weather_report(
            2, received="2007-02-01", date_key="2007-01-05", prcp="1.5"
        ),
        make_weather_report(3, received="2007-03-01", prcp="T"),
        make_weather_report(4, date_key="2/30/07"),
    ]
    current_df = incremental.upsert_weather(
        spark, write_tables(tmp_path, weather=weather), output
    )
    assert current_df.select("obs_id", "prcp").collect() == [(2, 1.5)]
    assert_same_rows(
        StoredTable(spark, f"{output}/set_aside").read().select("obs_id", "reason"),
        [(3, "invalid prcp"), (4, "invalid date_key")],
    )


def test_examples_are_added_once_flight_and_weather_are_received(
    spark, tmp_path, output
):
    late_report = make_weather_report(3, "2007-01-20", received="2008-06-30")
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(1),
            make_flight(2, "1907-01-05", received="2007-01-31 23:59:59.999999"),
            make_flight(3, received="2007-03-01"),
            make_flight(4, "2007-01-20"),
        ],
        weather=[
            make_weather_report(1),
            make_weather_report(2, received="2007-04-01"),
            late_report,
        ],
    )

    def refresh(**options):
        return incremental.refresh_weather_examples(
            spark, data_dir, output=output, **options
        )

    january_df = refresh(through="2007-02")
    assert_same_rows(
        january_df.select("record_id", "added_in"), [(1, "2007-01"), (2, "2007-01")]
    )
    with pytest.raises(SimulatedCrash), stop_at_commit(3):
        refresh()
    final_df = refresh()
    assert_same_rows(
        final_df.select("record_id", "obs_id", "added_in"),
        [(1, 1, "2007-01"), (2, 1, "2007-01"), (3, 1, "2007-03"), (4, 3, "2008-06")]
        + [(record_id, 2, "2007-04") for record_id in (1, 2, 3)],
    )
    assert (
        set(january_df.inputFiles())
        < set(final_df.inputFiles())
        == set(refresh().inputFiles())
    )


def test_refresh_backfills_partially_loaded_month(spark, tmp_path, output):
    flights = [make_flight(1), make_flight(2, received="2007-01-30")]
    weather = [make_weather_report(1), make_weather_report(2, received="2007-02-01")]
    for size in (1, 2):
        data_dir = write_tables(
            tmp_path / str(size), flights=flights[:size], weather=weather
        )
        examples_df = incremental.refresh_weather_examples(
            spark, data_dir, output=output
        )
    assert_same_rows(
        examples_df.select("record_id", "added_in"),
        [
            (record_id, month)
            for record_id in (1, 2)
            for month in ("2007-01", "2007-02")
        ],
    )
