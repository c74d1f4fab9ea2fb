"""Incremental upserts into stored tables, batched by calendar month of arrival."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    expr,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from gatehold.functions.dates import is_in_dates, format_year_month
from gatehold.operators.cleaning import filter_invalid_rows, filter_valid_rows
from gatehold.operators.lookup import get_broadcast_limit
from gatehold.operators.versions import get_latest_versions, get_newer_versions
from gatehold.runtime import scratch_folder
from gatehold.sources.stored_table import RETIRES, StoredTable
from gatehold.sources.tables import write_table

MAX_BROADCAST_KEYS = 250_000
_BYTES_PER_HASH = 16
# Maximum ratio of incoming to stored rows at which a day is worth filtering by key.
_SPARSE_FRACTION = 0.25


@dataclass(frozen=True)
class _BatchOverlap:
    """The days in a monthly batch that will already have stored rows when the batch is applied.

    For ``sparse_days``, only the keys of the ``n_late`` late-arriving records are looked up. For
    ``whole_days``, all stored rows are shuffled with the batch.
    """

    month: str
    sparse_days: list[date]
    whole_days: list[date]
    n_late: int


def filter_received_between(
    records: DataFrame, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Return the records received in the months ``first`` to ``last``, inclusive.

    Parquet statistics let the scan skip files outside the range.
    """
    if first:
        records = records.where(f"received_at >= TIMESTAMP_NTZ'{first}-01'")
    if last:
        records = records.where(
            f"received_at < TIMESTAMP_NTZ'{last}-01' + INTERVAL 1 MONTH"
        )
    return records


def find_pending_months(
    records: DataFrame, id_column: str, table: StoredTable, cumulative: bool = False
) -> dict[str, str]:
    """Map each arrival month not yet applied to ``table`` to its batch name, in ascending order.

    The name includes a checksum of the month's IDs, so a month that gains records becomes pending
    again. With ``cumulative``, so do all subsequent months.
    """
    month_checksums = records.groupBy(format_year_month("received_at")).agg(
        bit_xor(xxhash64(id_column))
    )
    batches, checksum = {}, 0
    for month, month_checksum in sorted(month_checksums.collect()):
        checksum = (month_checksum + (checksum if cumulative else 0)) % 2**64
        batches[month] = f"{month}/{checksum:016x}"
    return {
        month: batch for month, batch in batches.items() if batch not in table.batches
    }


@contextmanager
def staged_by_month(
    rows: DataFrame, moment: str, *divided_by: str
) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary table partitioned by ``delivery``, the month of ``moment``.

    The source is read once, and filters on ``delivery`` then benefit from partition pruning.
    ``divided_by`` lists additional partition columns.
    """
    with scratch_folder(rows.sparkSession, "deliveries") as folder:
        monthly = rows.withColumn("delivery", format_year_month(moment))
        yield write_table(monthly, f"{folder}/rows", ["delivery", *divided_by])


def upsert_monthly(
    records: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    day: str,
    id_column: str,
    output: str,
) -> DataFrame:
    """Upsert the latest version of each key into ``<output>/current`` and return that table.

    ``validate`` converts raw records to the table's columns plus ``reason``; rejected records go
    to ``<output>/set_aside``. Versions are ordered by ``received_at``, then ``id_column``, so the
    result does not depend on how records are ordered or batched.

    Each month of ``received_at`` is one commit, which is skipped if exactly the same records have
    already been applied. A commit reads only the keys and versions of stored rows that match its
    values of the key column ``day``. It is append-only: new versions retire the rows that they
    supersede. The keys of late-arriving records are looked up for several months in one pass. The
    table is compacted once a quarter of its rows are retired.
    """
    spark = records.sparkSession
    template = validate(records)
    version = ["received_at", id_column]
    schema = filter_valid_rows(template).schema
    current = StoredTable(
        spark, f"{output}/current", schema, "received_at", identity=version
    )
    quarantine = StoredTable(
        spark, f"{output}/set_aside", template.schema, "received_at"
    )
    if RETIRES not in current.read_with_retired([]).columns:
        raise ValueError(
            f"{output}/current cannot retire rows; start over in a new folder"
        )
    pending = find_pending_months(records, id_column, current)
    if not pending:
        return current.read()

    incoming = filter_received_between(records, min(pending)).where(
        format_year_month("received_at").isin(*pending)
    )
    # Stage rejected and late-arriving records in their own partition to avoid a full scan later.
    in_arrival_month = trunc(day, "month").eqNullSafe(
        trunc(to_date("received_at"), "month")
    )
    validated = validate(incoming).withColumn(
        "is_timely", col("reason").isNull() & in_arrival_month
    )
    with staged_by_month(validated, "received_at", "is_timely") as staged:
        rejected = filter_invalid_rows(staged.where("NOT is_timely")).select(
            *template.columns
        )
        quarantine.merge(rejected, list(pending), DataFrame.distinct, *pending.values())

        accepted = filter_valid_rows(staged)
        batch_counts = {month: Counter() for month in pending}
        for month, event_date, n_records in (
            accepted.groupBy("delivery", day).count().collect()
        ):
            batch_counts[month][event_date] = n_records
        days = set().union(*batch_counts.values())
        affected_rows = current.read_with_retired().where(is_in_dates(day, days))
        stored_counts = Counter(dict(affected_rows.groupBy(day).count().collect()))
        max_keys = min(
            MAX_BROADCAST_KEYS, get_broadcast_limit(spark) // _BYTES_PER_HASH
        )
        for group in _group_by_broadcast_budget(
            _compute_overlaps(batch_counts, stored_counts, max_keys), max_keys
        ):
            with _lookup_late_key_versions(
                accepted, current, key, version, day, group
            ) as late_key_versions:
                for overlap in group:
                    batch = accepted.where(f"delivery = '{overlap.month}'").select(
                        *schema.names
                    )
                    stored = current.read_with_retired().select(*key, *version)
                    candidates = _get_candidate_versions(
                        stored, late_key_versions, day, overlap
                    )
                    upserts = get_newer_versions(
                        batch, candidates, key, version, RETIRES
                    )
                    current.append(upserts, pending[overlap.month])
    current.compact()
    return current.read()


def _compute_overlaps(
    batch_counts: dict[str, Counter[date]], stored_counts: Counter[date], max_keys: int
) -> Iterator[_BatchOverlap]:
    """Yield each batch's overlap with earlier rows, based on daily record counts.

    To avoid shuffling entire days for a few late-arriving records, those days are filtered by
    broadcasting up to ``max_keys`` late keys. The keys of all other days stay on the executors.
    """
    for month, daily_counts in batch_counts.items():
        ratios = {
            day: n / stored_counts[day]
            for day, n in daily_counts.items()
            if stored_counts[day]
        }
        days = sorted(ratios, key=ratios.get)
        running_totals = zip(days, accumulate(daily_counts[day] for day in days))
        sparse_days = [
            day
            for day, n in running_totals
            if n <= max_keys and ratios[day] <= _SPARSE_FRACTION
        ]
        yield _BatchOverlap(
            month,
            sparse_days,
            days[len(sparse_days) :],
            sum(daily_counts[day] for day in sparse_days),
        )
        stored_counts = stored_counts + daily_counts


def _group_by_broadcast_budget(
    overlaps: Iterable[_BatchOverlap], max_keys: int
) -> list[list[_BatchOverlap]]:
    """Group consecutive batches so each group has at most ``max_keys`` late-arriving records."""
    groups: list[list[_BatchOverlap]] = []
    for overlap in overlaps:
        if (
            not groups
            or sum(batch.n_late for batch in [*groups[-1], overlap]) > max_keys
        ):
            groups.append([])
        groups[-1].append(overlap)
    return groups


@contextmanager
def _lookup_late_key_versions(
    accepted: DataFrame,
    current: StoredTable,
    key: Sequence[str],
    version: Sequence[str],
    day: str,
    group: Sequence[_BatchOverlap],
) -> Iterator[DataFrame]:
    """Yield prior versions that may share a key with the late-arriving records in ``group``.

    Each version is either already stored (empty ``delivery``) or arrives in an earlier month of the
    group. The latest of them is the table's current version when the late record is applied.
    """
    stored = current.read_with_retired().select(
        *key, *version, lit("").alias("delivery")
    )
    late_days_by_month = {
        overlap.month: overlap.sparse_days for overlap in group if overlap.sparse_days
    }
    if not late_days_by_month:
        yield stored.limit(0)
        return
    is_late = reduce(
        or_,
        (_is_staged_on(month, day, days) for month, days in late_days_by_month.items()),
    )
    key_hash = xxhash64(*key)
    late_keys = accepted.where(is_late).groupBy(key_hash.alias("key_hash"))
    late_keys = broadcast(late_keys.agg(F.max("delivery").alias("last_delivery")))
    pending_rows = accepted.where(
        f"delivery >= '{group[0].month}' AND delivery < '{max(late_days_by_month)}'"
    )
    matched = (
        stored.unionByName(pending_rows.select(*stored.columns))
        .where(is_in_dates(day, set().union(*late_days_by_month.values())))
        .join(
            late_keys,
            (key_hash == col("key_hash")) & expr("delivery < last_delivery"),
            "semi",
        )
    )
    with scratch_folder(accepted.sparkSession, "late-keys") as folder:
        yield write_table(
            get_latest_versions(matched, [*key, "delivery"], version), f"{folder}/rows"
        )


def _is_staged_on(month: str, day: str, days: Collection[date]) -> Column:
    """Build a predicate for batch ``month`` and ``days`` that allows partition pruning."""
    timeliness_filter = col("is_timely").isin(
        *{f"{event_date:%Y-%m}" == month for event_date in days}
    )
    return (col("delivery") == month) & timeliness_filter & is_in_dates(day, days)


def _get_candidate_versions(
    stored: DataFrame, late_key_versions: DataFrame, day: str, overlap: _BatchOverlap
) -> DataFrame:
    """Return the prior versions that may share a key with the batch."""
    prior_versions = late_key_versions.where(f"delivery < '{overlap.month}'").drop(
        "delivery"
    )
    whole_day_rows = stored.where(is_in_dates(day, overlap.whole_days))
    return whole_day_rows.unionByName(
        prior_versions.where(is_in_dates(day, overlap.sparse_days))
    )
