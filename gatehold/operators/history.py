"""Point-in-time features from the flight history known at each scheduled departure.

A flight enters the history once its scheduled departure has passed and its record has been
received. It expires one lookback period after its scheduled departure. To avoid a range join, entry
and expiry become events on a per-key timeline. The timeline is split into time bins (the
``stretch`` column) of a few lookback periods, fewer for hot keys, and each bin is swept once.

Usually one shuffle co-locates the flights and the history of a time bin. If even one period has too
many rows for that, events are pre-aggregated per minute and the results joined back, which bounds
the rows per task regardless of key skew. Size statistics are computed on ``history``, which should
include the flights themselves and be cheap to read. For multiple lookups, call
``compute_history_stats`` once and pass each lookup its statistics as ``traffic``.

Set ``same_rows`` when ``flights`` has exactly the rows of ``history`` and includes its columns.
Each row is then shuffled once for both roles, and again only if it carries over to the next bin.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gatehold.functions.dates import epoch_micros, scheduled_departure
from gatehold.operators import sweeps
from gatehold.runtime import MAX_TASK_ROWS, compute_task_count

CROWDED_FLIGHTS = 1_000_000
_BUCKET_FLIGHTS = 10_000
_MAX_PERIODS_PER_TIME_BIN = 16
_MINUTE_MICROS = 60_000_000


@dataclass(frozen=True)
class HistoryStats:
    """A history's row count and an upper bound on its flights per key and lookback period."""

    n_flights: int
    n_busiest: int


def with_event_minutes(flights: DataFrame) -> DataFrame:
    """Add ``due`` (scheduled departure) and ``known`` (history entry time) as epoch minutes."""
    scheduled_df = flights.withColumn(
        "due", scheduled_departure("flight_date", "dep_time")
    )
    due_minute = _ceil_to_epoch_minute("due")
    known_minute = greatest(due_minute + 1, _ceil_to_epoch_minute("received_at"))
    return scheduled_df.withColumns({"due": due_minute, "known": known_minute})


def compute_history_stats(
    history: DataFrame, lookups: Mapping[str, tuple[Sequence[str], timedelta]]
) -> dict[str, HistoryStats]:
    """Compute statistics for each named (key, lookback) pair, sharing one count and one pass."""
    n_flights = history.count()
    if n_flights <= CROWDED_FLIGHTS:
        return dict.fromkeys(lookups, HistoryStats(n_flights, n_flights))
    buckets = [
        when(
            _has_valid_key(key),
            _hash_bucket(
                [*key, _time_bin_start("due", _to_minutes(lookback))], n_flights
            ),
        )
        for key, lookback in lookups.values()
    ]
    exploded_df = history.select(posexplode(array(*buckets)).alias("look_up", "bucket"))
    bucket_sizes = (
        exploded_df.where("bucket IS NOT NULL").groupBy("look_up", "bucket").count()
    )
    max_sizes = dict(bucket_sizes.groupBy("look_up").max("count").collect())
    return {
        name: HistoryStats(n_flights, max_sizes.get(i, 0))
        for i, name in enumerate(lookups)
    }


def with_recent_late_rate(
    flights: DataFrame,
    key: Sequence[str],
    lookback: timedelta,
    name: str,
    history: DataFrame,
    same_rows: bool = False,
    traffic: HistoryStats | None = None,
) -> DataFrame:
    """Add ``<name>_flights`` and ``<name>_late_rate`` from recent ``history`` per ``key``."""
    period = _to_minutes(lookback)
    traffic = traffic or compute_history_stats(history, {"own": (key, lookback)})["own"]
    if span := _choose_time_bin_minutes(traffic, period):
        sweep = _Sweep(history, key, period, span, same_rows, traffic.n_flights)
        schema = f"{name}_flights bigint, {name}_late_rate double"
        return sweep.add(flights, schema, sweeps.late_rates, ["label"]).fillna(
            0, f"{name}_flights"
        )

    events = _build_events(history, key, period)
    deltas = events.groupBy(*key, "stretch", "minute").agg(
        expr("sum(change) AS n"),
        expr("sum(change * bigint(label)) AS late"),
        expr("bool_or(change = 0) AS is_asked"),
    )
    running_window = Window.partitionBy(*key, "stretch").orderBy("minute")
    n_flights = F.sum("n").over(running_window)
    n_late = F.sum("late").over(running_window)
    features = {
        f"{name}_flights": n_flights,
        f"{name}_late_rate": try_divide(n_late, n_flights),
    }
    return _join_timeline(flights, deltas, key, features).fillna(0, f"{name}_flights")


def with_previous_delay(
    flights: DataFrame,
    key: Sequence[str],
    lookback: timedelta,
    history: DataFrame,
    same_rows: bool = False,
    traffic: HistoryStats | None = None,
) -> DataFrame:
    """Add ``previous_delay`` from the latest-scheduled ``history`` flight with the same key.

    Ties on the scheduled minute are broken by latest ``received_at``, then highest ``record_id``.
    """
    period = _to_minutes(lookback)
    traffic = traffic or compute_history_stats(history, {"own": (key, lookback)})["own"]
    if span := _choose_time_bin_minutes(traffic, period):
        sweep = _Sweep(history, key, period, span, same_rows, traffic.n_flights)
        value_cols = ["received_at", "record_id", "dep_delay"]
        return sweep.add(
            flights, "previous_delay double", sweeps.previous_delays, value_cols
        )

    flight_sql = "IF(change = 1, struct(due, received_at, record_id, dep_delay), NULL)"
    timeline = (
        _build_events(history, key, period)
        .where("change >= 0")
        .groupBy(*key, "stretch", "minute")
        .agg(
            expr(f"max({flight_sql}) AS flight"),
            expr("bool_or(change = 0) AS is_asked"),
        )
    )
    latest = F.max("flight").over(Window.partitionBy(*key, "stretch").orderBy("minute"))
    # If the latest flight has expired from the lookback window, so have all earlier ones.
    previous_delay = when(latest.due >= col("minute") - period, latest.dep_delay)
    return _join_timeline(flights, timeline, key, {"previous_delay": previous_delay})


def _choose_time_bin_minutes(traffic: HistoryStats, period: int) -> int | None:
    """Return a bin width that fits in task memory, or ``None`` if even one period is too large."""
    if traffic.n_flights <= CROWDED_FLIGHTS:
        return period * _MAX_PERIODS_PER_TIME_BIN
    if traffic.n_busiest > CROWDED_FLIGHTS:
        return None
    return period * min(
        max(MAX_TASK_ROWS // max(traffic.n_busiest, 1), 1), _MAX_PERIODS_PER_TIME_BIN
    )


@dataclass(frozen=True)
class _Sweep:
    """Cogroups flights with their history, hash-bucketed by key and ``span``-minute time bin."""

    history: DataFrame
    key: Sequence[str]
    period: int
    span: int
    same_rows: bool
    n_flights: int

    def add(
        self, flights: DataFrame, added: str, sweep_fn: Callable, values: Sequence[str]
    ) -> DataFrame:
        """Add the columns in DDL ``added``, computed by ``sweep_fn`` from history ``values``."""
        key = self.key
        period = self.period
        span = self.span
        same_rows = self.same_rows
        n_flights = self.n_flights
        input_cols = flights.columns
        added_schema = StructType.fromDDL(added)
        query_df = flights.withColumn("is_copy", lit(False))
        history_df = self._by_stretch(values)
        # Replicating flights saves a scan of the history. With single-period bins, however, nearly
        # every flight would be replicated, so the narrower history rows use less memory.
        if same_rows and span > period:
            query_df = self._with_copies(flights, values)
            history_df = history_df.limit(0)
        bin_start = _time_bin_start("due", span) + expr(f"IF(is_copy, {span}, 0)")
        # Flights without a valid key match nothing, so spread them over separate, negative buckets.
        key_bucket = when(
            _has_valid_key(key), _hash_bucket([*key, bin_start], n_flights)
        )
        sides = (
            (query_df, key_bucket.otherwise(-1 - _hash_bucket(input_cols, n_flights))),
            (history_df, _hash_bucket([*key, "stretch"], n_flights)),
        )

        def sweep_bucket(
            bucket: tuple[pa.Scalar], rows: pa.Table, history: pa.Table
        ) -> pa.Table:
            bin_index = rows["due"].to_numpy() // span + rows["is_copy"].to_numpy()
            rows = rows.append_column("stretch", pa.array(bin_index * span))
            if same_rows and bucket[0].as_py() >= 0:
                tables = [history, rows.select(history.column_names)]
                history = pa.concat_tables(tables, promote_options="default")
            is_original = pc.invert(rows["is_copy"])
            queries = rows.select([*key, "due", "stretch"]).filter(is_original)
            features = sweep_fn(queries, history, key, period, span)
            columns = [*rows.select(input_cols).filter(is_original).columns, *features]
            return pa.table(columns, [*input_cols, *added_schema.names])

        # Use at least two partitions: Spark would reshuffle a single one to match an empty side.
        n_tasks = max(compute_task_count(flights.sparkSession, n_flights), 2)
        left, right = (
            df.repartition(n_tasks, bucket).groupBy(bucket) for df, bucket in sides
        )
        return left.cogroup(right).applyInArrow(
            sweep_bucket, StructType([*flights.schema, *added_schema])
        )

    def _with_copies(self, flights: DataFrame, values: Sequence[str]) -> DataFrame:
        """Add a copy, flagged ``is_copy``, of each flight that carries over to the next bin."""
        valid_to = col("due") + self.period
        next_bin = _time_bin_start("due", self.span) + self.span
        carries_over = (
            _has_valid_key(self.key)
            & (col("known") <= valid_to)
            & (valid_to >= next_bin)
        )
        copy_flags = when(carries_over, lit([False, True])).otherwise(lit([False]))
        unused_cols = set(flights.columns) - {*self.key, *values, "due", "known"}
        nulled_cols = {name: when(~col("is_copy"), col(name)) for name in unused_cols}
        return flights.withColumn("is_copy", explode(copy_flags)).withColumns(
            nulled_cols
        )

    def _by_stretch(self, values: Sequence[str]) -> DataFrame:
        """Explode the history to one row per flight and time bin in which it is active.

        With ``same_rows``, skip each flight's own bin, which the flights side already covers.
        """
        valid_to = f"(due + {self.period})"
        bounds = _time_bin_start("known", self.span), _time_bin_start(
            valid_to, self.span
        )
        valid_df = self.history.where(
            _has_valid_key(self.key) & expr(f"known <= {valid_to}")
        )
        binned_df = valid_df.withColumn(
            "stretch", explode(sequence(*bounds, lit(self.span)))
        )
        required_df = binned_df.where("stretch > due") if self.same_rows else binned_df
        output_cols = (*self.key, *values, "due", "known", "stretch")
        return required_df.select(*[col(name).alias(name) for name in output_cols])


def _has_valid_key(key: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} NOT IN ('', 'NA')" for name in key))


def _time_bin_start(minute_sql: str, span: int) -> Column:
    return expr(f"{minute_sql} - pmod({minute_sql}, {span})")


def _hash_bucket(columns: Sequence[str | Column], n_flights: int) -> Column:
    return pmod(xxhash64(*columns), lit(n_flights // _BUCKET_FLIGHTS + 1))


def _build_events(flights: DataFrame, key: Sequence[str], period: int) -> DataFrame:
    """Build events with a ``minute`` and a ``change``: 1 (entry), -1 (expiry) or 0 (departure).

    A flight that carries over to a new time bin gets another entry event at the start of that bin.
    """
    valid_to = f"(due + {period})"
    last_bin_start = f"({valid_to} - pmod({valid_to}, {period}))"
    is_eligible = f"known <= {valid_to}"
    events = [
        ("due", 0),
        (f"IF({is_eligible}, known, NULL)", 1),
        (f"IF(known < {last_bin_start}, {last_bin_start}, NULL)", 1),
        (
            f"IF({is_eligible} AND pmod({valid_to} + 1, {period}) > 0, {valid_to} + 1, NULL)",
            -1,
        ),
    ]
    stack_args = ", ".join(f"{minute}, {change}" for minute, change in events)
    return (
        flights.where(_has_valid_key(key))
        .selectExpr("*", f"stack({len(events)}, {stack_args}) AS (minute, change)")
        .where("minute IS NOT NULL")
        .withColumn("stretch", _time_bin_start("minute", period))
    )


def _join_timeline(
    flights: DataFrame,
    timeline: DataFrame,
    key: Sequence[str],
    features: dict[str, Column],
) -> DataFrame:
    """Left join timeline features to flights on key and minute. AQE splits skewed partitions."""
    departures_df = timeline.withColumns(features).where("is_asked")
    features_df = departures_df.selectExpr(*key, "minute AS due", *features)
    return flights.join(features_df.hint("merge"), [*key, "due"], "left")


def _ceil_to_epoch_minute(timestamp_col: str) -> Column:
    micros = epoch_micros(timestamp_col)
    rounded_up = micros + pmod(-micros, lit(_MINUTE_MICROS))
    return call_function("div", rounded_up, lit(_MINUTE_MICROS))


def _to_minutes(lookback: timedelta) -> int:
    if lookback < timedelta(minutes=1):
        raise ValueError("a look-back period must be a minute or more")
    return lookback // timedelta(minutes=1)
