"""Tests for word splitting, chunking, group aggregates and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, expr, spark_partition_id

from gatehold.llm import components
from gatehold.llm.arrays import chunks, align_batches_to_groups
from gatehold.llm.corpus import resolve_labels, scratch_tables
from gatehold.llm.groups import with_group_aggregates, with_rank_in_group
from gatehold.llm.words import Words
from gatehold.sources.tables import create_local_dataframe
from tests.llm.corpora import make_labels_df, split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x00\x1c ", max_size=60), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual, hashes, strict=True)))
        == len(set(actual))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (69 - pos) for pos in range(70)]
    assert len(set(Words(pa.array(variants)).hashes())) == 70


def test_chunks_are_size_bounded_and_realign_to_group_boundaries():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["x" * 500, *["y"] * 5]}
    )
    batch_chunks = list(chunks([batch], max_bytes=140))
    assert [len(chunk) for chunk in batch_chunks] == [1, 2, 2, 1]
    groups = [
        chunk["key"].to_pylist()
        for chunk in align_batches_to_groups(batch_chunks, "key")
    ]
    assert groups == [[1, 1], [2, 2, 2], [3]]


def test_group_aggregates_distribute_skewed_key_across_tasks(spark, as_if_huge):
    skewed_df = spark.range(30_000).withColumn(
        "key", expr("IF(id % 3 = 0, -1, id div 4)")
    )
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], {"n": count("*")}, ["id"], "n > 2"
    )
    rows = aggregated_df.withColumn("task", spark_partition_id()).collect()
    group_sizes = Counter(
        -1 if row_id % 3 == 0 else row_id // 4 for row_id in range(30_000)
    )
    assert Counter(row.key for row in rows) == {
        key: n for key, n in group_sizes.items() if n > 2
    }
    assert all(row.n == group_sizes[row.key] for row in rows)
    assert max(Counter(row.task for row in rows if row.key == -1).values()) < 3_000


def test_group_ranking_distributes_skewed_key_across_tasks(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("gatehold.llm.groups.NUMBERS_PER_BLOCK", 200)
    skewed_df = spark.range(-300, 30_000).withColumn(
        "key", expr("IF(id % 3 = 0, -1000, id div 4)")
    )
    ranked_df = with_rank_in_group(skewed_df, ["key"], "id", "place")
    rows = ranked_df.withColumn("task", spark_partition_id()).collect()
    seen = Counter()
    for row in sorted(rows, key=lambda row: row.id):
        assert row.place == seen[row.key]
        seen[row.key] += 1
    assert seen.total() == 30_300
    assert max(Counter(row.task for row in rows if row.key == -1000).values()) < 3_000


@pytest.mark.parametrize("edges_per_task", [120, 10_000])
def test_connected_components_of_chain_star_and_pairs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges = [(n, n + 1) for n in range(200)] + [(-1, -n) for n in range(2, 100)]
    edges += [(500, 501), (501, 500), (600, 600)]
    random.Random(0).shuffle(edges)
    with scratch_tables(spark, "test") as materialize:
        edges_df = create_local_dataframe(spark, edges, "a long, b long")
        actual = np.array(
            components.connected_components(edges_df, materialize).collect()
        )
    groups = sorted(
        sorted(actual[actual[:, 1] == label, 0]) for label in set(actual[:, 1])
    )
    assert groups == [list(range(-99, 0)), list(range(201)), [500, 501], [600]]


def test_resolve_labels_drops_invalid_rows_and_prefers_positive_label(spark):
    rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (4, 7)]
    assert sorted(
        resolve_labels(make_labels_df(spark, rows, "toxic"), "toxic").collect()
    ) == [(1, 1), (2, 0)]
