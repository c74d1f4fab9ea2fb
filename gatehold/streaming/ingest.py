"""Streaming jobs that turn incoming records into cleaned rows and labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    sha2,
    timestamp_micros,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from gatehold.columns import FLIGHT_FEATURES, FLIGHT_FIELDS, WEATHER_MEASURES
from gatehold.functions.dates import try_make_date, epoch_micros, is_in_dates
from gatehold.operators.cleaning import (
    FLIGHT_HEADER,
    drop_header_rows,
    filter_valid_rows,
    clean_weather,
)
from gatehold.operators.features import assemble_features, build_examples, to_examples
from gatehold.operators.lines import (
    QUARANTINE_SCHEMA,
    validate_flight_lines,
    select_quarantine_rows,
)
from gatehold.operators.lookup import fits_broadcast, replicate_per_salt, with_salt
from gatehold.operators.versions import FLIGHT_VERSION, get_earliest_versions
from gatehold.runtime import compute_task_count
from gatehold.settings import DEFAULTS, Settings
from gatehold.sources.stored_table import StoredTable
from gatehold.sources.tables import create_local_dataframe
from gatehold.streaming.sinks import (
    append_to_table,
    for_each_batch,
    get_or_create_setting,
    open_output_table,
)

_EXAMPLE_COLUMNS = (
    "file_name",
    "flight_year",
    "origin",
    "date_key",
    "label",
    *FLIGHT_FEATURES,
)
_SALTS_PER_PARTITION = 4
_PROBES_PER_TASK = 100


def stream_flight_files(
    lines: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append labelled examples from new flight CSV files (see ``csv_files.read_lines_stream``).

    Invalid lines go to the table ``<output>/quarantine`` and do not stop the stream.
    """

    def build_valid_examples(rows: DataFrame) -> DataFrame:
        return to_examples(filter_valid_rows(rows), settings).select(*_EXAMPLE_COLUMNS)

    validated = validate_flight_lines(lines, settings)
    table = open_output_table(
        lines.sparkSession, output, build_valid_examples(validated).schema
    )
    quarantine = open_output_table(
        lines.sparkSession, output, QUARANTINE_SCHEMA, name="quarantine"
    )

    def write_batch(rows: DataFrame, batch_name: str) -> None:
        quarantine.append(select_quarantine_rows(rows), batch_name)
        table.append(build_valid_examples(rows), batch_name)

    return for_each_batch(validated, write_batch, output, interval)


def stream_distinct_flights(
    flights: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each flight record, dropping duplicates however late they are.

    Records are duplicates if all their text fields match. The feed must arrive in ``received_at``
    order. The output table serves as the deduplication state, keyed by a SHA-256 ``fingerprint`` of
    the fields. Duplicates share a ``scheduled_day``, so a batch only reads the fingerprints for its
    own days, whereas a state store would have to retain every record ever seen. Unless the batch is
    too large to broadcast, a semi join prunes the scan to the fingerprints in the batch.
    """
    day = try_make_date(*[f"try_cast({name} AS INT)" for name in FLIGHT_FIELDS[:3]])
    fingerprint = unhex(sha2(to_json(array(*FLIGHT_FIELDS)), 256))
    records = drop_header_rows(flights, FLIGHT_HEADER).withColumns(
        {"scheduled_day": day, "fingerprint": fingerprint}
    )
    table = open_output_table(
        flights.sparkSession, output, records.schema, "scheduled_day"
    )

    def write_batch(rows: DataFrame, batch_name: str) -> None:
        table.append(deduplicate_against_history(rows, table), batch_name)

    return for_each_batch(records, write_batch, output, interval)


def deduplicate_against_history(rows: DataFrame, history: StoredTable) -> DataFrame:
    """Return the earliest row for each ``fingerprint`` that is not already in ``history``.

    The rows and the stored fingerprints are range-partitioned by day, with the task count scaled
    to the row count. Each task therefore sorts a bounded number of rows and writes to few month
    partitions. Rows are only looked up in ``history`` if it has a partition for their month.
    """
    key_cols = ["scheduled_day", "fingerprint"]
    version_cols = ["is_new", *FLIGHT_VERSION]
    day_stats = (
        rows.groupBy("scheduled_day").count().select("*", history.month()).collect()
    )
    day_counts = Counter({day: n_rows for day, n_rows, _ in day_stats})
    stored_month_by_day = {
        day: month for day, _, month in day_stats if month in history.months
    }
    day_filter = _is_scheduled_on(stored_month_by_day.keys())
    seen_keys = (
        history.read(set(stored_month_by_day.values()))
        .where(day_filter)
        .select(*key_cols)
    )
    if fits_broadcast(
        batch_fingerprints := rows.where(day_filter).select("fingerprint")
    ):
        seen_keys = seen_keys.join(broadcast(batch_fingerprints), "fingerprint", "semi")
    else:
        day_counts.update(dict(seen_keys.groupBy("scheduled_day").count().collect()))
    combined = rows.withColumn("is_new", lit(True)).unionByName(
        seen_keys.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    n_tasks = compute_task_count(rows.sparkSession, day_counts.total())
    rows_per_task = day_counts.total() / n_tasks
    if n_tasks > 1 and _is_skewed(rows, day_counts, rows_per_task):
        # Stored fingerprints have no id and so share a salt; the fingerprint hash distributes them.
        partition_id = expr(
            f"int((salt + pmod(xxhash64(fingerprint), {n_tasks})) % {n_tasks})"
        )
        salted = with_salt(combined, n_tasks).withColumn("salt", partition_id)
        salted = salted.repartitionById(n_tasks, "salt")
        combined = get_earliest_versions(
            salted, [*key_cols, "salt"], version_cols
        ).drop("salt")
        # Each hot key now has at most one row per task, so shrink the range for its day.
        hot_rows = rows.join(
            broadcast(_find_hot_keys(rows, day_counts, rows_per_task)),
            "fingerprint",
            "semi",
        )
        for day, _, n_copies in hot_rows.groupBy(*key_cols).count().collect():
            day_counts[day] -= max(n_copies - n_tasks, 0)
    # Grouping by the fingerprint first lets the sort compare rows on a short key prefix.
    partitioned = _range_partition_by_day(combined, day_counts, n_tasks)
    earliest = get_earliest_versions(
        partitioned, [*key_cols[::-1], "task"], version_cols
    )
    return earliest.where("is_new").select(*rows.columns)


def stream_weather_join(
    flights: DataFrame,
    weather: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    max_wait: timedelta = timedelta(days=7),
    max_disorder: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Join streaming flights and weather that arrive at most ``max_wait`` apart, in either order.

    Each feed must arrive in ``received_at`` order, within the watermark delay ``max_disorder``;
    ``sinks.count_dropped_late_rows`` reports rows that did not. Rows that can no longer match are
    evicted from state. A live feed covers few airport-days at a time, so the join key is salted
    with four values per shuffle partition. The salt count is fixed when the job first starts.
    """
    spark = flights.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = get_or_create_setting(
        spark, output, "n_salts", _SALTS_PER_PARTITION * n_partitions
    )
    examples = with_salt(build_examples(flights, settings), n_salts)
    reports = clean_weather(weather, settings.airports, settings.strict).selectExpr(
        "obs_id",
        "airport",
        "date_key AS report_day",
        "received_at AS reported_at",
        *WEATHER_MEASURES,
    )
    wait_secs = int(max_wait.total_seconds())
    # Interval arithmetic on the event-time columns depends on the session time zone's DST, so that
    # range only bounds the state, with a one-day margin. The last condition is the exact limit.
    state_bound = f"INTERVAL {wait_secs + 86_400} SECONDS"
    matched = _with_watermark(
        examples, "received_at", "flight_clock", max_disorder
    ).join(
        _with_watermark(
            replicate_per_salt(reports, n_salts),
            "reported_at",
            "report_clock",
            max_disorder,
        ),
        expr(
            f"""origin = airport AND date_key = report_day AND salt = lookup_salt
                AND flight_clock >= report_clock - {state_bound}
                AND flight_clock <= report_clock + {state_bound}
                AND abs(timestampdiff(MICROSECOND, received_at, reported_at)) <= {wait_secs * 10**6}"""
        ),
    )
    ready_at = greatest("received_at", "reported_at").alias("ready_at")
    joined = assemble_features(matched).select(
        "record_id", "obs_id", "origin", "date_key", ready_at, "label", "features"
    )
    return append_to_table(joined, output, interval)


def _is_scheduled_on(days: Collection[date | None]) -> Column:
    in_days = is_in_dates("scheduled_day", filter(None, days))
    return in_days | col("scheduled_day").isNull() if None in days else in_days


def _range_partition_by_day(
    rows: DataFrame, day_counts: Counter[date | None], n_tasks: int
) -> DataFrame:
    """Range-partition ``rows`` evenly by day, and add the partition id as the ``task`` column.

    The fingerprint hash sets a row's offset within its day. Using the counts avoids the sampling
    pass of ``repartitionByRange``, which would compute ``rows`` a second time.
    """
    days = sorted(day_counts, key=lambda day: day or date.min)
    sizes = [day_counts[day] for day in days]
    ranges = create_local_dataframe(
        rows.sparkSession,
        zip(days, sizes, accumulate(sizes, initial=0)),
        "range_day date, range_size bigint, range_start bigint",
    )
    position = "range_start + pmod(xxhash64(fingerprint), range_size)"
    partition_id = expr(f"int(({position}) * {n_tasks} DIV {sum(sizes)}) AS task")
    joined = rows.join(broadcast(ranges), expr("scheduled_day <=> range_day"), "left")
    return joined.select(*rows.columns, partition_id).repartitionById(n_tasks, "task")


def _is_skewed(
    rows: DataFrame, day_counts: Counter[date | None], rows_per_task: float
) -> bool:
    """Return whether sampling finds a hot key. This affects only the plan, not the result."""
    return not _find_hot_keys(rows, day_counts, rows_per_task).isEmpty()


def _find_hot_keys(
    rows: DataFrame, day_counts: Counter[date | None], rows_per_task: float
) -> DataFrame:
    """Find fingerprints estimated to exceed half a task's rows. Smaller days are not sampled."""
    large_days = [
        day for day, n_rows in day_counts.items() if n_rows > rows_per_task / 2
    ]
    fingerprints = rows.where(_is_scheduled_on(large_days)).select("fingerprint")
    sampled = fingerprints.sample(min(_PROBES_PER_TASK / rows_per_task, 1.0), seed=0)
    counts = sampled.groupBy("fingerprint").count()
    return counts.where(col("count") > _PROBES_PER_TASK / 2).select("fingerprint")


def _with_watermark(
    rows: DataFrame, source_col: str, event_time_col: str, max_disorder: timedelta
) -> DataFrame:
    """Add a watermarked copy of a ``timestamp_ntz`` column, read as UTC in any session zone."""
    # The watermark starts at the Unix epoch, so rows at or before it would be dropped as late.
    micros = greatest(epoch_micros(source_col), lit(1_000_000))
    timestamped = rows.withColumn(event_time_col, timestamp_micros(micros))
    return timestamped.withWatermark(
        event_time_col, f"{int(max_disorder.total_seconds())} seconds"
    )
