"""Test the Kneser-Ney model against a dict-based implementation of the textbook recursion."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gatehold.llm import jobs, language_model, ngram_counts
from gatehold.llm.arrays import sort_hashes
from gatehold.llm.hash_arrays import ShardedHashTable
from gatehold.llm.language_model import (
    MMAP_LIMIT_CONF_KEY,
    estimate_discounts,
    load_language_model,
    score_documents,
    train_language_model,
)
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_docs,
)

START, END = object(), object()


class ReferenceNgramModel:
    def __init__(self, docs, order):
        self.order = order
        self.frequencies = Counter(
            ngram[-1] for doc in docs for ngram in self.ngrams(doc.text)
        )
        self.counts = {
            order: Counter(ngram for doc in docs for ngram in self.ngrams(doc.text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(
            zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def rows(self, docs):
        smoothed_total = self.frequencies.total() + 0.1 * (len(self.frequencies) + 1)
        for doc in docs:
            ngrams = self.ngrams(doc.text)
            unigram_counts = [self.frequencies[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in unigram_counts
            )
            score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            yield doc.doc_id, len(ngrams), sum(
                map(bool, unigram_counts)
            ), base_score, score


def assert_scores(scores_df, expected):
    def sort_key(row):
        return str(row[0]), row[1], row[2], round(row[4], 3)

    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


def test_discounts_match_worked_example():
    assert estimate_discounts(100, 50, 30, 15) == pytest.approx([0.5, 1.1, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


def test_sample_scores_match_reference_and_beat_baseline_on_held_out_fold(
    spark, small_dir
):
    docs = read_docs(small_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 10]
    reference = ReferenceNgramModel(train_docs, 3)
    scores_df = jobs.language_model_scores(spark, small_dir)
    assert_scores(scores_df, reference.rows(docs))
    held_out = scores_df.where("held_out").collect()
    assert len(held_out) == len(docs) - len(train_docs)
    assert {row.train_tokens for row in held_out} == {reference.frequencies.total()}
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize("order", [1, 4])
def test_non_default_orders_are_normalized_and_reloadable(spark, tmp_path, order):
    docs = [Doc(n, generate_text(n % 25, 10 * n)) for n in range(30)]
    reference = ReferenceNgramModel(docs[:27], order)
    for ngram in reference.ngrams(docs[-1].text)[:5]:
        vocab = [*reference.frequencies, "unknown"]
        assert sum(
            reference.probability((*ngram[:-1], t)) for t in vocab
        ) == pytest.approx(1)
    train_language_model(
        make_documents_df(spark, docs[:27]), order, str(tmp_path), tokens_per_shard=300
    )
    model = load_language_model(spark, str(tmp_path))
    assert_scores(
        score_documents(make_documents_df(spark, docs), model), reference.rows(docs)
    )
    with pytest.raises(FileExistsError):
        train_language_model(make_documents_df(spark, docs), order, str(tmp_path))


def test_scores_edge_case_rows_when_model_exceeds_mmap_limit(
    awkward, awkward_docs, configure
):
    configure({MMAP_LIMIT_CONF_KEY: "-1"})
    scores_df = score_documents(awkward_docs, train_language_model(awkward_docs))
    assert_scores(scores_df, ReferenceNgramModel(awkward, 3).rows(awkward))


def test_scores_with_model_trained_on_empty_corpus(spark, no_docs):
    model = train_language_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    scores_df = score_documents(make_documents_df(spark, [Doc(1, "a b")]), model)
    assert scores_df.collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize(("largest_count", "tail_bytes"), [(3, 4), (2**40, 8)])
def test_counts_round_trip_through_packing_merging_and_mmap(
    tmp_path, monkeypatch, largest_count, tail_bytes
):
    monkeypatch.setattr(ngram_counts, "RECORDS_PER_MERGE", 100)
    rng = np.random.default_rng(0)
    table = ShardedHashTable(str(tmp_path), "counts", 1, 1, tail_bytes)
    ids = rng.integers(-(2**63), 2**63 - 1, 500)
    batches = [np.stack([ids, rng.integers(1, largest_count, 500)]) for _ in range(4)]
    blocks = (
        ngram_counts.aggregate_and_partition(batch, 1, table) for batch in batches
    )
    keys, records = ngram_counts.aggregate_shard_blocks(blocks, 1, table)
    assert dict(records.T) == dict(
        zip(ids, sum(batch[1] for batch in batches), strict=True)
    )
    table.write(0, keys[::2], records[1:, ::2])
    assert table.get(keys)[0].tolist() == (records[1] * np.tile([1, 0], 250)).tolist()


def test_high_frequency_word_does_not_cause_shard_skew():
    ids = 1 + np.random.default_rng(0).zipf(1.45, (3, 300_000))
    keys = np.unique(ngram_counts.ngram_keys(ids, 50))
    assert len(keys) == len(set(zip(*ids.tolist(), strict=True)))
    assert np.bincount((keys % 50).astype(int)).max() < 3 * len(keys) / 50


def test_merge_hashes_each_input_record_once(tmp_path, monkeypatch):
    table = ShardedHashTable(str(tmp_path), "counts", 1, 1, 4)
    hashed_counts = []
    batches = np.split(np.stack([np.arange(4000), np.ones(4000, np.int64)]), 20, axis=1)
    blocks = [
        ngram_counts.aggregate_and_partition(batch, 1, table) for batch in batches
    ]

    def spy_ngram_keys(ids, n_shards, ngram_keys=ngram_counts.ngram_keys):
        hashed_counts.append(len(ids[0]))
        return ngram_keys(ids, n_shards)

    monkeypatch.setattr(ngram_counts, "RECORDS_PER_MERGE", 100)
    monkeypatch.setattr(ngram_counts, "ngram_keys", spy_ngram_keys)
    _, records = ngram_counts.aggregate_shard_blocks(iter(blocks), 1, table)
    assert dict(records.T.tolist()) == dict.fromkeys(range(4000), 1)
    assert sum(hashed_counts) == 4000


def test_stores_trigram_shard_and_emits_bigrams_within_memory_budget(tmp_path):
    n_trigrams = 100_000
    tables = language_model._ngram_tables(str(tmp_path), 3, 1)
    ids = np.random.default_rng(0).integers(2, 1 << 20, (3, n_trigrams))
    blocks = ngram_counts.aggregate_and_partition(
        np.stack([*ids, np.ones(n_trigrams, np.int64)]), 3, tables[-1]
    )
    tracemalloc.start()
    try:
        bigram_blocks = list(language_model._store_ngrams(iter([blocks]), tables))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    _, bigrams = ngram_counts.aggregate_shard_blocks(iter(bigram_blocks), 2, tables[1])
    assert bigrams[2:].sum(axis=1).tolist() == [
        n_trigrams,
        n_trigrams,
        n_trigrams,
        0,
        0,
    ]
    assert peak_bytes < 220 * n_trigrams


def test_sort_and_lookup_distinguish_hashes_differing_only_in_low_bits(tmp_path):
    rng = np.random.default_rng(0)
    table = ShardedHashTable(str(tmp_path), "counts", 3, 1, 8)
    low_bits = rng.integers(0, 90, 1000)
    keys = np.uint64(3 << 62) + low_bits.astype(np.uint64)
    sorted_keys, sort_indices = sort_hashes(keys)
    assert sorted_keys.tolist() == keys[sort_indices].tolist() == sorted(keys.tolist())
    assert sorted(sort_indices.tolist()) == list(range(1000))
    low_bits_by_shard = {0: np.arange(0, 300, 3), 2: np.array([5])}
    for shard, shard_low_bits in low_bits_by_shard.items():
        table.write(
            shard,
            np.uint64(3 << 62) + shard_low_bits.astype(np.uint64),
            shard_low_bits[None, :] + 1,
        )
    expected = [n + 1 if n % 3 == 0 or n == 5 else 0 for n in low_bits.tolist()]
    assert table.get(keys)[0].tolist() == expected


@pytest.mark.parametrize("count", [2**8 - 1, 2**16 - 1, 2**32 - 1])
def test_summing_partial_counts_does_not_overflow(tmp_path, count):
    table = ShardedHashTable(str(tmp_path), "counts", 1, 1, 4)
    batches = [np.array([[7] * n, [count] * n]) for n in (1, 1, 2)]
    for input_batches, total in ((batches[:2], 2 * count), (batches, 4 * count)):
        blocks = (
            ngram_counts.aggregate_and_partition(batch, 1, table)
            for batch in input_batches
        )
        assert ngram_counts.aggregate_shard_blocks(blocks, 1, table)[1].tolist() == [
            [7],
            [total],
        ]


def test_partitioning_across_many_shards_preserves_large_ids(tmp_path):
    table = ShardedHashTable(str(tmp_path), "counts", 1 << 14, 1, 4)
    ids = np.arange(2**32 - 2**19, 2**32)
    blocks = ngram_counts.aggregate_and_partition(
        np.stack([ids, np.ones_like(ids)]), 1, table
    )
    _, records = ngram_counts.aggregate_shard_blocks(iter([blocks]), 1, table)
    assert np.array_equal(np.sort(records[0]), ids)
    assert (records[1] == 1).all()
