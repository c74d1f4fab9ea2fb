"""Deterministic preview of the first rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct


def first_rows(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` by ``order``, numbered from 1 in ``row_no``.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    other_cols = [name for name in df.columns if name not in order]
    top_df = df.orderBy(*order).limit(n_rows)
    array_df = top_df.agg(
        sort_array(collect_list(struct(*order, *other_cols))).alias("listed")
    )
    numbered_df = array_df.selectExpr("posexplode(listed) AS (place, shown)")
    return numbered_df.selectExpr(
        "place + 1 AS row_no", *[f"shown.{name}" for name in df.columns]
    )
