"""StoredTable writes are atomic, idempotent per batch and limited to affected month partitions."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from gatehold.sources import stored_table
from gatehold.sources.folder import Folder
from gatehold.sources.stored_table import StoredTable
from gatehold.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows
from tests.support.failures import SimulatedCrash, stop_at_commit

SCHEMA = "day date, n int"
JANUARY = date(2007, 1, 5)
FEBRUARY = date(2007, 2, 5)


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, month_of="day")
    table.append(
        create_local_dataframe(spark, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], SCHEMA),
        "first",
    )
    return table


def test_new_table_is_empty_and_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))
    StoredTable(spark, str(tmp_path), SCHEMA)
    df = StoredTable(spark, str(tmp_path)).read()
    assert df.columns == ["day", "n"] and df.collect() == []


def test_append_is_idempotent_per_batch(spark, table, tmp_path):
    reopened = StoredTable(spark, str(tmp_path), SCHEMA, month_of="day")
    reopened.append(table.read(), "first")
    assert reopened.read().count() == 3


def test_upsert_rewrites_only_affected_partition(spark, table):
    jan_files, feb_files = (
        table.read([month]).inputFiles() for month in ("2007-01", "2007-02")
    )
    table.upsert(
        create_local_dataframe(spark, [(FEBRUARY, 9)], SCHEMA), ["day"], "second"
    )
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 9), (None, 3)])
    assert table.read(["2007-01"]).inputFiles() == jan_files
    (unused_folder,) = table.unused_folders()
    assert unused_folder in feb_files[0] and Path(unused_folder).exists()


def test_uncommitted_write_is_not_visible(spark, table, tmp_path):
    with pytest.raises(SimulatedCrash), stop_at_commit(1):
        table.overwrite(create_local_dataframe(spark, [(JANUARY, 9)], SCHEMA), "second")
    reopened = StoredTable(spark, str(tmp_path))
    assert reopened.batches == {"first"}
    assert_same_rows(reopened.read().select("n"), [(1,), (2,), (3,)])


def test_stale_writer_cannot_commit(spark, table, tmp_path):
    StoredTable(spark, str(tmp_path), SCHEMA, month_of="day").append(
        table.read(), "theirs"
    )
    with pytest.raises(FileExistsError):
        table.append(table.read(), "mine")


def test_folders_are_merged_and_snapshots_limit_commit_log_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "SNAPSHOT_INTERVAL", 4)
    monkeypatch.setattr(stored_table, "MERGE_FAN_IN", 3)
    for n in range(10):
        table = StoredTable(
            spark, str(tmp_path), SCHEMA, month_of="day", n_remembered=5
        )
        table.append(
            create_local_dataframe(spark, [(JANUARY, n)], SCHEMA), f"batch-{n}"
        )
    spy = mock.patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    )
    with spy as mock_read_text:
        reopened = StoredTable(spark, str(tmp_path))
    assert (
        mock_read_text.call_count
        <= 4
        < len(list((tmp_path / "commits").glob("*.json")))
    )
    assert list(reopened.batches) == [f"batch-{n}" for n in range(5, 10)]
    assert_same_rows(reopened.read(), [(JANUARY, n) for n in range(10)])
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 2


def test_soft_deleted_rows_are_hidden_and_removed_by_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, month_of="day", identity=["n"])
    table.append(
        create_local_dataframe(spark, [(JANUARY, 1), (JANUARY, 2), (None, 3)], SCHEMA),
        "first",
    )
    correction_df = create_local_dataframe(
        spark, [(FEBRUARY, 4, (1,))], f"{SCHEMA}, retires struct<n: int>"
    )
    table.append(correction_df, "second")
    with pytest.raises(ValueError, match="bring back"):
        table.replace(table.read(), ["2007-02"], "third")
    for max_deleted_fraction, n_stored in ((0.25, 4), (0.2, 3)):
        table.compact(max_deleted_fraction)
        assert table.read_with_retired().count() == n_stored
        assert_same_rows(
            StoredTable(spark, str(tmp_path)).read().select("n"), [(2,), (3,), (4,)]
        )
