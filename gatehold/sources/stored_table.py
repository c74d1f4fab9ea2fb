"""A Parquet result table that is updated in atomic, named batches.

Each write adds new files under ``data/`` and then publishes one small numbered commit file under
``commits/``. Readers only follow the commit log, so a job that fails midway leaves the table
unchanged, and a restarted job can check which batches are already committed. No file is ever
overwritten or deleted. A table supports one writer at a time.

Opening and reading do not slow down as the log grows. Every ``SNAPSHOT_INTERVAL``-th commit holds
a full snapshot, and every ``MERGE_FAN_IN`` small folders of a partition are compacted into one.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, KeysView, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit
from pyspark.sql.types import StructType

from gatehold.functions.dates import format_year_month
from gatehold.operators.lookup import broadcast_if_small
from gatehold.sources.folder import Folder

SNAPSHOT_INTERVAL = 20
MERGE_FAN_IN = 32
# Tombstone column of tables with an identity: the key of the stored row that a new row supersedes.
RETIRES = "retires"

_PARTITION_COLUMN = "table_month"
_UNDATED_PARTITION = "undated"
_MAX_COMMITS = 10**10


class StoredTable:
    """The table at ``path``, created if it does not exist and ``schema`` is given.

    Args:
        month_of: The column whose calendar month partitions the table, so that an update reads
            and rewrites only the affected partitions.
        identity: Columns that form a permanent unique key. A row can then be replaced without
            rewriting its file, by appending one that has its key as a struct in ``RETIRES``.
        n_remembered: How many recent batch names to retain, if older batches are never replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        month_of: str | None = None,
        identity: Sequence[str] = (),
        n_remembered: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._commits = Folder(spark, f"{path}/commits")
        # Maps each month to its live versions and their compaction levels (number of merges).
        self._versions: dict[str, dict[str, int]] = {}
        self._batches: dict[str, None] = {}
        self._n_commits = self._read_log()
        if self._n_commits == 0:
            if schema is None:
                raise FileNotFoundError(f"there is no table at {path}")
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            options = {
                "month_of": month_of,
                "identity": identity,
                "n_remembered": n_remembered,
            }
            self._commit({"schema": struct.jsonValue(), **options})

    @property
    def batches(self) -> KeysView[str]:
        """The names of the batches that have been committed."""
        return self._batches.keys()

    @property
    def months(self) -> KeysView[str]:
        """The month partitions that contain rows."""
        return self._versions.keys()

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the current committed rows, optionally only from the given month partitions."""
        df = self.read_with_retired(months)
        if not self._identity:
            return df
        # Parquet can push down a predicate on the struct's fields, but not on the whole struct.
        has_tombstone = " AND ".join(
            f"{RETIRES}.`{name}` IS NOT NULL" for name in self._identity
        )
        tombstones = (
            self.read_with_retired().where(has_tombstone).select(f"{RETIRES}.*")
        )
        return df.join(broadcast_if_small(tombstones), self._identity, "anti").select(
            self._names
        )

    def read_with_retired(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the rows as stored, including superseded ones, which avoids the anti join."""
        months = self._versions if months is None else months
        return self._scan(
            (month, v) for month in months for v in self._versions.get(month, {})
        )

    def month(self) -> Column:
        """Return an expression for a row's month partition value, as a string."""
        if self._layout["month_of"] is None:
            return lit(_UNDATED_PARTITION)
        return coalesce(
            format_year_month(self._layout["month_of"]), lit(_UNDATED_PARTITION)
        )

    def months_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct months of ``rows``. The result size is bounded by the calendar."""
        return rows.agg(collect_set(self.month())).collect()[0][0]

    def append(self, rows: DataFrame, *batches: str) -> None:
        """Append ``rows``, unless ``batches`` are already committed."""
        self.replace(rows, [], *batches)

    def overwrite(self, rows: DataFrame, batch_name: str) -> None:
        """Overwrite the table with ``rows``, unless the batch is already committed."""
        self.replace(rows, list(self._versions), batch_name)

    def merge(
        self,
        rows: DataFrame,
        months: list[str],
        combine: Callable[[DataFrame], DataFrame],
        *batches: str,
    ) -> None:
        """Overwrite ``months`` with ``combine`` applied to the union of their rows and ``rows``."""
        self.replace(combine(self.read(months).unionByName(rows)), months, *batches)

    def upsert(self, rows: DataFrame, key: list[str], batch_name: str) -> None:
        """Insert ``rows``, which should be cached, replacing stored rows with the same key."""
        months = self.months_of(rows)
        unchanged = self.read(months).join(rows, key, "left_anti")
        self.replace(unchanged.unionByName(rows), months, batch_name)

    def replace(self, rows: DataFrame, months: list[str], *batches: str) -> None:
        """Atomically drop ``months`` and add ``rows``, unless ``batches`` are already committed."""
        if not batches:
            raise ValueError(
                "a change needs a batch name, or a retry could not be told from it"
            )
        if self._identity and months and not self._versions.keys() <= set(months):
            raise ValueError(
                "dropping only some months would bring back the rows that they retire"
            )
        if self.batches >= set(batches):
            return
        for month in self._write(rows, {"batches": batches, "dropped": months}):
            self._merge_small_folders(month)

    def compact(self, max_retired_fraction: float = 0.25) -> None:
        """Purge superseded rows from a table with an identity if they exceed the given fraction."""
        counts = self.read_with_retired().agg(count("*"), count(RETIRES))
        n_rows, n_retired = counts.collect()[0]
        if n_retired > max_retired_fraction * n_rows:
            self._write(self.read(), {"dropped": list(self._versions)})

    def unused_folders(self) -> list[str]:
        """List folders of replaced partitions and aborted writes, for an external retention job."""
        live = {
            self._folder(month, v)
            for month, levels in self._versions.items()
            for v in levels
        }
        data_dir = f"{self._path}/data"
        return [
            folder
            for version in Folder(self._spark, data_dir).names()
            # A version numbered after the last commit may be a write in progress.
            if int(version.partition("-")[0]) < self._n_commits
            for name in Folder(self._spark, f"{data_dir}/{version}").names()
            if (folder := f"{data_dir}/{version}/{name}") not in live
        ]

    def _folder(self, month: str, version: str) -> str:
        return f"{self._path}/data/{version}/{_PARTITION_COLUMN}={month}"

    def _scan(self, month_versions: Iterable[tuple[str, str]]) -> DataFrame:
        folders = [self._folder(*month_version) for month_version in month_versions]
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, commit: dict) -> list[str]:
        """Write ``rows`` as a new version, publish it in ``commit``, and return its months."""
        if self._identity and RETIRES not in rows.columns:
            rows = rows.withColumn(
                RETIRES, lit(None).cast(self._schema[RETIRES].dataType)
            )
        version = f"{self._n_commits:010d}-{uuid.uuid4().hex}"
        version_dir = Folder(self._spark, f"{self._path}/data/{version}")
        output_df = rows.selectExpr(*self._schema.names).withColumn(
            _PARTITION_COLUMN, self.month()
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(version_dir.location)
        added_months = [
            name.removeprefix(f"{_PARTITION_COLUMN}=") for name in version_dir.names()
        ]
        self._commit(commit | {"version": version, "added": added_months})
        return added_months

    def _merge_small_folders(self, month: str, level: int = 0) -> None:
        """Compact a month's folders. Merging only within a level limits write amplification."""
        candidates = [
            version for version, lvl in self._versions[month].items() if lvl == level
        ]
        if len(candidates) >= MERGE_FAN_IN:
            df = self._scan((month, version) for version in candidates)
            self._write(df, {"merged": {month: candidates}, "level": level + 1})
            self._merge_small_folders(month, level + 1)

    def _read_log(self) -> int:
        """Replay the commit log from the latest snapshot and return the total number of commits."""
        if not self._commits.has(_commit_file_name(0)):
            return 0
        n_commits = bisect_left(
            range(_MAX_COMMITS),
            True,
            key=lambda n: not self._commits.has(_commit_file_name(n)),
        )
        recent_commits: list[dict] = []
        while not recent_commits or "schema" not in recent_commits[-1]:
            name = _commit_file_name(n_commits - 1 - len(recent_commits))
            recent_commits.append(json.loads(self._commits.read_text(name)))
        for commit in reversed(recent_commits):
            self._apply(commit)
        return n_commits

    def _commit(self, commit: dict) -> None:
        if self._n_commits and self._n_commits % SNAPSHOT_INTERVAL == 0:
            commit |= self._layout | {
                "versions": self._versions,
                "known": list(self._batches),
            }
        self._commits.publish_text(
            _commit_file_name(self._n_commits), json.dumps(commit)
        )
        self._n_commits += 1
        self._apply(commit)

    def _apply(self, commit: dict) -> None:
        if "schema" in commit:
            self._restore(commit)
        for month in commit.get("dropped", []):
            self._versions.pop(month, None)
        for month, merged_versions in commit.get("merged", {}).items():
            for version in merged_versions:
                del self._versions[month][version]
        for month in commit.get("added", []):
            self._versions.setdefault(month, {})[commit["version"]] = commit.get(
                "level", 0
            )
        self._batches |= dict.fromkeys(commit.get("batches", []))
        if n_remembered := self._layout["n_remembered"]:
            self._batches = dict.fromkeys(list(self._batches)[-n_remembered:])

    def _restore(self, snapshot: dict) -> None:
        options = ("schema", "month_of", "identity", "n_remembered")
        self._layout = {name: snapshot.get(name) for name in options}
        self._identity = list(snapshot.get("identity") or [])
        self._schema = StructType.fromJson(snapshot["schema"])
        self._names = list(self._schema.names)
        if self._identity:
            self._schema.add(
                RETIRES, StructType([self._schema[name] for name in self._identity])
            )
        self._versions = snapshot.get("versions", {})
        self._batches = dict.fromkeys(snapshot.get("known", []))


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
