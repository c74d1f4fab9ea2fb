"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatehold.llm import jobs
from gatehold.llm.minhash import (
    compute_half_keys,
    required_half_key_count,
    compute_shingle_sets,
)
from gatehold.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    Doc,
    count_docs,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_docs,
)


def brute_force_clusters(docs, length, threshold_pct):
    shingle_sets = []
    for words in (split_lowercase_words(doc.text) for doc in docs):
        starts = range(max(len(words) - length + 1, bool(words)))
        shingle_sets.append(
            {hash(tuple(words[start : start + length])) for start in starts}
        )
    clusters = {doc.doc_id: {doc.doc_id} for doc in docs}
    doc_shingles = [
        (doc.doc_id, shingles) for doc, shingles in zip(docs, shingle_sets, strict=True)
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        doc_shingles, 2
    ):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if (
            None not in (id_a, id_b)
            and 100 * min_size >= threshold_pct * max_size > 0
            and id_a not in clusters[id_b]
        ):
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = clusters[id_a] | clusters[id_b]
                clusters |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def collect_row_counts(clusters_df):
    return Counter(map(tuple, clusters_df.drop("doc").collect()))


def test_half_key_collision_rate_matches_theory():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(offset, offset + 90))
        for pair in range(1000)
        for offset in (0, 10)
    ]
    keys = compute_half_keys(compute_shingle_sets(pa.array(texts), 1), 20)
    match_counts = np.sum(keys[::2] == keys[1::2], axis=1)
    match_prob = 0.8**4
    assert match_counts.mean() == pytest.approx(20 * match_prob, rel=0.03)
    assert match_counts.var() == pytest.approx(
        20 * match_prob * (1 - match_prob), rel=0.15
    )
    assert required_half_key_count(0.85, 1e-5) == 20


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(read_docs(sample_dir), 3, 85)
    assert collect_row_counts(jobs.near_duplicates(spark, sample_dir)) == expected


def test_finds_all_near_duplicates_in_skewed_buckets(spark, as_if_huge):
    rng = random.Random(0)
    base_words = generate_text(1, 150).split()
    shared_prefix = generate_text(2, 60)
    variants = [base_words]
    for i in range(500):
        words = list(rng.choice([base_words, rng.choice(variants)]))
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.choice([1, 1, 6])] = [rng.choice(["the", f"new{i}"])]
        variants.append(words)
    texts = [" ".join(words) for words in variants[1:]]
    texts += [
        f"{shared_prefix} {generate_text(n + 10, rng.randrange(3, 40))}"
        for n in range(300)
    ]
    texts += [
        " ".join(f"c{n}" for n in range(4 * step, 4 * step + 60)) for step in range(60)
    ]
    # Jaccard similarities of 17/20 (exactly at the threshold) and 16/19 (just below it).
    for prefix, n_words in [("d", 19), ("d", 22), ("e", 18), ("e", 21)]:
        texts.append(" ".join(f"{prefix}{n}" for n in range(n_words)))
    rng.shuffle(texts)
    docs = [Doc(i - 400, text) for i, text in enumerate(texts)]
    clusters_df = find_near_duplicates(make_documents_df(spark, docs), 3, 0.85)
    assert collect_row_counts(clusters_df) == brute_force_clusters(docs, 3, 85)


def test_deduplicates_edge_case_rows(spark, awkward):
    docs = [
        *awkward,
        Doc(10, f"{generate_text(3, 70)} more"),
        Doc(11, f"{awkward[-2].text} more"),
    ]
    expected = brute_force_clusters(docs, 5, 80)
    assert (
        collect_row_counts(find_near_duplicates(make_documents_df(spark, docs)))
        == expected
    )
    deduped_counts = count_docs(drop_near_duplicates(make_documents_df(spark, docs)))
    assert deduped_counts == Counter(
        doc for doc in docs if doc.doc_id not in (5, 8, 10, 11)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
