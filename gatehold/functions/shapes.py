"""Turning columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import inline, lit, stack


def stack_rows(rows: Sequence[Sequence[object]], schema: str) -> Column:
    """A generator that turns each input row into ``rows``, whose cells are columns or constants.

    ``schema`` names the cells and gives their simple types, as in ``"name string, n bigint"``.
    Inside ``agg`` the cells may be aggregates, which gives several rows per group from one pass.
    """
    if not rows:
        return inline(lit(None).cast(f"array<struct<{schema}>>"))
    names = [field.split()[0] for field in schema.split(",")]
    return stack(lit(len(rows)), *[lit(cell) for row in rows for cell in row]).alias(
        *names
    )
