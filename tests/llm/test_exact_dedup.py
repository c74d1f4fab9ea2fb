"""Test the cuckoo filter against a dict and exact deduplication against reference SQL."""

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import length

from gatehold.llm import corpus, jobs
from gatehold.llm.cuckoo import CuckooFilter, DigestCounter
from gatehold.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gatehold.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.corpora import Doc, count_docs, make_documents_df, run_document_sql


def reference_exact_dedup(docs):
    row_counts = Counter()
    for doc in docs:
        text = doc.text or ""
        group_ids = [other.doc_id for other in docs if (other.text or "") == text]
        keep_id = max(
            (doc_id for doc_id in group_ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        row_counts[
            doc.doc_id, keep_id, len(group_ids), doc.doc_id == keep_id, digest
        ] += 1
    return row_counts


def test_nearly_full_filter_has_no_false_negatives_and_few_false_positives():
    inserted_keys = np.arange(60_000)
    absent_keys = np.arange(100_000, 300_000)
    cuckoo = CuckooFilter.with_capacity(65_536)
    assert cuckoo.insert(inserted_keys) and cuckoo.contains(inserted_keys).all()
    assert 0 < cuckoo.contains(absent_keys).mean() < 3e-4
    cuckoo.delete(inserted_keys[::2])
    assert (
        cuckoo.contains(inserted_keys[1::2]).all()
        and np.count_nonzero(cuckoo.slots) == 30_000
    )
    assert not cuckoo.insert(absent_keys[:35_536])


def test_digest_counter_matches_dict_after_resizing_and_serialization():
    rng = np.random.default_rng(0)
    counter = DigestCounter()
    expected = Counter()
    for _ in range(60):
        digests = rng.integers(-20_000, 20_000, 1500)
        deltas = rng.integers(-2, 4, 1500)
        counter.change(digests, deltas)
        counter = DigestCounter(**counter.to_bytes())
        for digest, delta in zip(digests.tolist(), deltas.tolist(), strict=True):
            expected[digest] += delta
        expected = +expected
    assert dict(zip(counter.keys, counter.counts, strict=True)) == expected
    assert np.count_nonzero(counter.filter.slots) == len(expected) > 64
    probes = np.arange(-200_000, 200_000)
    assert counter.filter.contains(probes).sum() > len(expected)
    assert probes[counter.find(probes) >= 0].tolist() == sorted(expected)


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    def make_digests_df(texts):
        return compute_digests(
            make_documents_df(spark, [Doc(1, text) for text in texts])
        )

    DigestIndex.empty(spark, 10).insert(make_digests_df("aaabbc")).save(
        str(tmp_path / "index")
    )
    index = DigestIndex.load(spark, str(tmp_path / "index")).delete(
        make_digests_df("bcz")
    )
    text_by_digest = dict(
        zip(
            (row.digest for row in make_digests_df("abcz").collect()),
            "abcz",
            strict=True,
        )
    )
    matches = index.lookup(make_digests_df("abcz")).collect()
    assert {text_by_digest[digest]: n_live for digest, n_live in matches} == {
        "a": 3,
        "b": 1,
    }
    assert [text_by_digest[row.digest] for row in index.repeated().collect()] == ["a"]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    actual = jobs.exact_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == sorted(run_document_sql(sample_dir, EXACT_DUPLICATES))


def test_deduplicates_edge_case_rows(awkward, awkward_docs, as_if_huge):
    expected = reference_exact_dedup(awkward)
    assert (
        Counter(map(tuple, find_exact_duplicates(awkward_docs).collect())) == expected
    )
    deduped_counts = count_docs(drop_exact_duplicates(awkward_docs))
    assert deduped_counts.keys() <= set(awkward)
    assert Counter(doc.doc_id for doc in deduped_counts.elements()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(corpus, "digest", lambda text: length(text).cast("long"))
    docs = [Doc(n, str(n % 7 * 5)) for n in range(40)] + [Doc(40, "alone")]
    actual = find_exact_duplicates(make_documents_df(spark, docs)).collect()
    assert Counter(map(tuple, actual)) == reference_exact_dedup(docs)


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
    assert drop_exact_duplicates(no_docs).collect() == []
