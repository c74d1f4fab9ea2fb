"""Tests for substring deduplication against a brute-force n-gram counting reference."""

import hashlib
import random
from collections import Counter

import pytest

from gatehold.llm import jobs
from gatehold.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    generate_text,
    read_docs,
    split_words,
)


def reference_substring_dedup(docs, length):
    tokenized_docs = [split_words(doc.text) for doc in docs]
    ngram_hashes = [
        [
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for doc, words, doc_hashes in zip(docs, tokenized_docs, ngram_hashes, strict=True):
        starts = [
            pos for pos, ngram_hash in enumerate(doc_hashes) if counts[ngram_hash] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(length)}
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc.doc_id, len(words), frozenset(removed), deduped_text


def assert_matches_reference(result_df, docs, length):
    actual = []
    for row in result_df.collect():
        assert all(
            a.end < b.start for a, b in zip(row.repeats, row.repeats[1:], strict=False)
        )
        removed = frozenset(
            pos for start, end in row.repeats for pos in range(start, end)
        )
        assert row.n_removed == len(removed)
        actual.append((row.doc_id, row.n_words, removed, row.text))
    assert Counter(actual) == Counter(reference_substring_dedup(docs, length))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, n_words, removed, deduped_text in reference_substring_dedup(
            read_docs(sample_dir), 35
        )
    ]
    actual = jobs.repeated_passages(spark, sample_dir).drop("repeats").collect()
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("min_words", "seed_words", "matches_per_seed"),
    [(12, 3, 10**6), (12, 6, 20), (1, 4, 500)],
)
def test_handles_spurious_seed_matches_in_two_word_vocabulary(
    spark, min_words, seed_words, matches_per_seed
):
    rng = random.Random(0)
    docs = [Doc(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, docs), min_words, seed_words, matches_per_seed
    )
    assert_matches_reference(result_df, docs, min_words)


def test_removes_frequent_passage_but_keeps_one_below_min_length(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    docs = [Doc(n, f"p{n} {passage} q{n} {short_passage} r{n}") for n in range(300)]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, docs), 35, matches_per_seed=50
    )
    assert {(row.n_removed, *row.repeats) for row in result_df.collect()} == {
        (35, (1, 36))
    }


def test_edge_case_rows_match_reference(awkward, awkward_docs, as_if_huge):
    assert_matches_reference(remove_duplicate_substrings(awkward_docs, 35), awkward, 35)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []
