"""Training data stored as distinct examples with duplicate counts.

Calendar days, hours and route lengths have low cardinality, so the number of distinct examples
levels off as the number of flights grows. Counting duplicates is lossless and takes one
pre-aggregated shuffle. Every later pass of an iterative fit reads only the aggregated table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatehold.columns import FLIGHT_FEATURES
from gatehold.functions.dates import date_key
from gatehold.operators.features import row_weight_sql
from gatehold.operators.scaling import Scaler

_BUNDLES_PER_CHUNK = 1024
# Partition small datasets for parallelism, and large ones to limit the rows per task.
_FEW_PARTITIONS = 16
_MIN_PARTITION_ROWS = 25_000
_MAX_PARTITION_ROWS = 250_000


def count_duplicates(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct ``columns`` and ``label``, with its count in ``copies``."""
    return examples.groupBy(*columns, "label").agg(
        expr(f"sum({row_weight_sql(examples)}) AS copies")
    )


def count_flight_examples(examples: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Count duplicates by the flight features, the weather join key and the ``keep`` columns."""
    columns = dict.fromkeys([*keep, "origin", "flight_date", *FLIGHT_FEATURES])
    return count_duplicates(examples, list(columns)).withColumn(
        "date_key", date_key("flight_date")
    )


@dataclass(frozen=True)
class TrainingSet:
    """``n_rows`` examples stored as ``n_different`` rows of ``features``, ``label`` and ``copies``.

    ``peak`` is the maximum absolute value of any feature.
    """

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    n_different: int
    peak: float

    @classmethod
    def of(cls, examples: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Wrap aggregated or raw examples. Cache them first, as training reads them repeatedly."""
        rows = examples.selectExpr(
            *features, "label", f"{row_weight_sql(examples)} AS copies"
        )
        max_abs_sql = (
            f"greatest(0D, {', '.join(f'max(abs({name}))' for name in features)})"
        )
        stats = rows.selectExpr(
            "coalesce(sum(copies), 0)", "count(*)", max_abs_sql
        ).collect()[0]
        return cls(rows, tuple(features), *stats)

    def scaled(self, scaler: Scaler) -> TrainingSet:
        return replace(self, rows=scaler.transform(self.rows))

    def in_bundles(self, n_bundles: int | None) -> DataFrame:
        """Return the examples as rows of similar weight, in a deterministic order.

        MLlib's trees sample rows by position, for split candidates and for the bootstrap. The fixed
        order makes a seeded fit reproducible across file layouts, cluster sizes and task retries.

        If ``n_bundles`` is ``None`` or at least ``n_rows``, each example gets its own row.
        Otherwise, duplicates are bundled into rows of at most ``ceil(n_rows / n_bundles)`` copies.
        This caps the training cost without dropping any examples.
        """
        bundle_size = max(math.ceil(self.n_rows / n_bundles), 1) if n_bundles else 1
        # Chunk heavily duplicated examples so the shuffle spreads them across all partitions.
        chunk_size = bundle_size * _BUNDLES_PER_CHUNK
        chunks = self.rows.withColumn(
            "start", expr(f"explode(sequence(0, copies - 1, {chunk_size}))")
        )
        repartitioned = chunks.repartition(
            self._n_partitions(bundle_size), *chunks.columns
        )
        offsets_sql = f"explode(sequence(start, least(start + {chunk_size}, copies) - 1, {bundle_size}))"
        return (
            repartitioned.sortWithinPartitions(*chunks.columns)
            .withColumn("first_copy", expr(offsets_sql))
            .selectExpr(
                *self.features,
                "label",
                f"least(copies - first_copy, {bundle_size}) AS copies",
            )
        )

    def _n_partitions(self, bundle_size: int) -> int:
        n_rows = max(self.n_different, self.n_rows // bundle_size)
        min_partitions = min(n_rows // _MIN_PARTITION_ROWS + 1, _FEW_PARTITIONS)
        return max(min_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))
