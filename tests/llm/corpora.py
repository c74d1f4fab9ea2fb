"""Helpers for building small document tables. All texts here are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatehold.sources.tables import create_local_dataframe

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = "doc digest salt size score kept copies label node n_words start weight quality col row".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def make_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS}).coalesce(
        3
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_col: str
) -> DataFrame:
    return create_local_dataframe(spark, rows, f"doc_id long, {label_col} int")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(*(row[name] for name in Doc._fields))
        for row in read_rows(data_dir, "documents")
    ]


def run_document_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return conn.execute(sql).fetchall()


def count_docs(docs: DataFrame) -> Counter:
    """Count each document in a filter's output, asserting that the extra columns are unchanged."""
    assert docs.columns == [*Doc._fields, *COLLIDING_COLUMNS]
    rows = docs.collect()
    assert all(set(row[len(Doc._fields) :]) == {"extra"} for row in rows)
    return Counter(Doc(*row[: len(Doc._fields)]) for row in rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).rstrip()


def make_edge_case_docs() -> list[Doc]:
    duplicate_text = generate_text(1, 80)
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\r\n\x0b\x0c"),
        Doc(4, "one"),
        Doc(5, "ONE", None, None),
        Doc(6, "  no break É́ \U0001f600 \x00 日本語\x1f x\n", "xx", ""),
        Doc(7, duplicate_text),
        Doc(7, duplicate_text),
        Doc(8, duplicate_text, "de", "books"),
        Doc(9, generate_text(2, 70)),
        Doc(9, generate_text(3, 70)),
        Doc(None, generate_text(4, 60)),
        Doc(None, duplicate_text, None, None),
        Doc(None, None, None, None),
        Doc(-(2**63), generate_text(5, 200_000), "en", "books"),
        Doc(2**63 - 1, "x" * 100_000 + " " + "la " * 3000),
    ]
