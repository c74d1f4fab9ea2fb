"""Bounded collection of small tables, such as models, with a chunked fallback for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from gatehold.runtime import cut_lineage

_MAX_SPLIT_DEPTH = 24

T = TypeVar("T")


class TooManyRows(ValueError):
    """Raised when a table is too large to collect to the driver and send to every task."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooManyRows`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRows(f"cannot load more than {max_rows:,} {description} at once")
    return rows


def iter_key_chunks(
    load: Callable[[Column], T], key: str
) -> Iterator[tuple[Column | None, T]]:
    """Call ``load`` on chunks of the ``key`` values, splitting only as far as needed.

    ``load`` receives a predicate that initially selects all keys. If it raises ``TooManyRows``, the
    keys are recursively bisected by hash. Yields ``(predicate, result)`` pairs, with a predicate of
    ``None`` if no split was needed.
    """

    def load_or_split(
        predicate: Column, depth: int
    ) -> Iterator[tuple[Column | None, T]]:
        try:
            result = load(predicate)
        except TooManyRows:
            if depth == _MAX_SPLIT_DEPTH:
                raise
        else:
            yield predicate if depth else None, result
            return
        hash_bit = expr(f"bit_get(xxhash64({key}), {depth})")
        for bit in (0, 1):
            yield from load_or_split(predicate & (hash_bit == bit), depth + 1)

    return load_or_split(lit(True), 0)


def run_in_key_chunks(job: Callable[[Column], DataFrame], key: str) -> DataFrame:
    """Run a job that loads per-key data in chunks of ``key`` values, and union the results.

    The job must process each key independently. If multiple chunks are needed, each result is
    checkpointed on completion to release the data loaded for it.
    """
    results = [
        df if predicate is None else cut_lineage(df)
        for predicate, df in iter_key_chunks(job, key)
    ]
    return reduce(DataFrame.unionByName, results)
