"""Exactly-once delivery of micro-batches into stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gatehold.runtime import cached
from gatehold.sources.folder import Folder
from gatehold.sources.stored_table import StoredTable


def open_output_table(
    spark: SparkSession,
    output: str,
    schema: StructType | str,
    month_of: str | None = None,
    name: str = "table",
) -> StoredTable:
    """Open or create a streaming job's result table. Spark only ever replays its latest batch."""
    table = StoredTable(spark, f"{output}/{name}", schema, month_of, n_remembered=100)
    # A new checkpoint restarts batch ids at 0, and the table would skip them as already committed.
    if table.batches and not Folder(spark, f"{output}/checkpoint").names():
        raise FileNotFoundError(
            f"{output} has lost its checkpoint; start over in a new folder"
        )
    return table


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Read a streaming job's result as of its last committed batch."""
    return StoredTable(spark, f"{output}/table").read()


def get_or_create_setting(
    spark: SparkSession, output: str, name: str, initial_value: int
) -> int:
    """Return an integer setting that is persisted next to the checkpoint on a job's first start."""
    settings_dir = Folder(spark, f"{output}/settings")
    if not settings_dir.has(name):
        if Folder(spark, f"{output}/checkpoint").names():
            raise FileNotFoundError(
                f"{output} lacks its {name}; start over in a new folder"
            )
        settings_dir.publish_text(name, str(initial_value))
    return int(settings_dir.read_text(name))


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the rows dropped by the watermark in the batches still in ``recentProgress``."""
    operators = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    return sum(state.numRowsDroppedByWatermark for state in operators)


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each non-empty micro-batch, cached, and its name.

    After a restart Spark replays the last batch under the same name, and a ``StoredTable`` that has
    already committed that name skips it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() materializes the whole batch, which stateful operators need even if it is skipped.
        with cached(batch_df):
            if batch_df.count():
                batch_fn(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.foreachBatch(process_batch).outputMode(mode).trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def append_to_table(df: DataFrame, output: str, interval: str | None) -> StreamingQuery:
    """Start appending a stream to the output table."""
    table = open_output_table(df.sparkSession, output, df.schema)
    return for_each_batch(df, table.append, output, interval)


def upsert_to_table(
    aggregates: DataFrame,
    key_cols: list[str],
    month_of: str,
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start upserting the updated groups of a streaming aggregation into the output table."""
    table = open_output_table(
        aggregates.sparkSession, output, aggregates.schema, month_of
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.upsert(batch_df, key_cols, batch_name)

    return for_each_batch(aggregates, upsert_batch, output, interval, mode="update")
