"""Test source mixing against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from gatehold.llm import jobs
from gatehold.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import Doc, count_docs, make_documents_df, read_docs, split_words


def compute_expected_targets(sizes, weights, budget_ratio, max_epochs):
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while unallocated := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in capped or unallocated
        }
    return {source: targets.get(source, 0) for source in sizes}


def assert_meets_targets(plan_rows, docs, weights, budget_ratio=1.5, max_epochs=2):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    if not isinstance(weights, dict):
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[rank % len(weights)] for rank, source in enumerate(sources)
        }
    targets = compute_expected_targets(
        sizes, defaultdict(int, weights), budget_ratio, max_epochs
    )
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan_rows
    ) == Counter((doc.doc_id, doc.source, len(split_words(doc.text))) for doc in docs)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        full_epochs = int(target // max(sizes[source], 1))
        assert {row["copies"] for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, max_epochs),
        }
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_sample_corpus_meets_redistributed_targets(spark, sample_dir):
    docs = read_docs(sample_dir)
    source_by_id = {doc.doc_id: doc.source for doc in docs}
    rows = jobs.source_mix(spark, sample_dir).collect()
    plan_rows = [row.asDict() | {"source": source_by_id[row.doc_id]} for row in rows]
    assert_meets_targets(plan_rows, docs, (5, 2, 1))
    assert {row.copies for row in rows} == {0, 1, 2}


def test_mix_of_edge_case_rows_is_independent_of_partitioning(
    awkward, awkward_docs, as_if_huge
):
    plan_df = plan_mix(awkward_docs, (5, 2, 1), 1.5)
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, awkward, (5, 2, 1))
    assert Counter(
        plan_mix(awkward_docs.repartition(5), (5, 2, 1), 1.5).collect()
    ) == Counter(plan_rows)
    mixed_counts = Counter(
        doc.doc_id for doc in count_docs(apply_mix(awkward_docs, plan_df)).elements()
    )
    assert mixed_counts == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_named_source_weights_with_quality_weighted_sampling(spark):
    docs = [Doc(n, "a b", "en", ["web", None, "spam"][n % 3]) for n in range(9000)]
    weights = {"web": 3, None: 1, "absent": 9}
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    plan_rows = plan_mix(
        make_documents_df(spark, docs), weights, 0.2, quality=quality
    ).collect()
    assert_meets_targets(plan_rows, docs, weights, 0.2)
    excluded_counts = Counter(
        row.doc_id % 2 for row in plan_rows if row.source == "web" and not row.copies
    )
    # With exponential sampling keys, 4x the weight turns an exclusion probability p into p**4.
    assert excluded_counts[0] / 1500 == pytest.approx(
        (excluded_counts[1] / 1500) ** 4, abs=0.06
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, (5, 2, 1))).collect() == []
    with pytest.raises(ValueError):
        plan_mix(no_docs, (1, -1))
