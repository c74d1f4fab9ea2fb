"""Test that sequence packing round-trips to the reference tokenizer's token IDs."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatehold.llm import jobs, tokens
from gatehold.llm.hilbert import hilbert_keys
from gatehold.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import Doc, make_documents_df, generate_text, read_docs


def reference_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or jobs.get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def sort_and_check_pieces(pieces_df, length):
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    pieces = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_word_encoding_matches_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 5000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    encoder = tokens.TokenEncoder(tokenizer_path, 2)
    rng = random.Random(0)
    fragments = [*"aÉİΣ's1.! \t\n\x0b\x0c\x1c\x00́  日", "<|endoftext|>", "'ll", "  "]
    assert encoder.by_word == by_word
    for i in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20)
        ]
        texts.append(f"{i}\x01" if i % 4 == 0 else "")
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, tokenizer_path)


def test_words_with_shared_stem_match_tokenizer():
    encoder = tokens.TokenEncoder(jobs.get_tokenizer_path(), 2)
    rng = random.Random(0)
    fragments = [
        *"aJZÉéßÿµª×İ\u030c.,!?;:'1  ",
        "Word",
        "word",
        "'S",
        "<|ENDOFTEXT|>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(5000)]
    assert encoder.by_stem
    for batch in ([""], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch)


def test_replaces_invalid_utf8_bytes():
    # Intentionally invalid UTF-8.
    raw = b"Caf\xc3 ok. \xff\xfe, caf\xc3\xa9."
    ids, _ = tokens.TokenEncoder(jobs.get_tokenizer_path(), 2).encode(
        pa.array([raw]).view(pa.string())
    )
    assert [ids.tolist()] == reference_token_ids([raw.decode(errors="replace")])


def test_pieces_cover_all_tokens_in_sample_corpus(spark, small_dir):
    docs = read_docs(small_dir)
    token_ids_by_doc = dict(
        zip(
            [d.doc_id for d in docs],
            reference_token_ids([d.text for d in docs]),
            strict=True,
        )
    )
    packed_counts = Counter()
    for piece in sort_and_check_pieces(jobs.packed_pieces(spark, small_dir), 4096):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_edge_case_rows_round_trip(awkward, awkward_docs, as_if_huge):
    pieces_df = pack_documents(awkward_docs, jobs.get_tokenizer_path(), 2)
    pieces = sort_and_check_pieces(pieces_df, 4096)
    restored = []
    for piece in pieces:
        if piece.start == 0:
            restored.append([piece.doc_id])
        restored[-1] += np.frombuffer(piece.token_ids, "<u4").tolist()
    expected = zip(
        awkward, reference_token_ids([doc.text for doc in awkward]), strict=True
    )
    assert Counter(map(tuple, restored)) == Counter(
        (doc.doc_id, *ids) for doc, ids in expected
    )
    assert (pieces[-1].doc_id, pieces[-1].copy_no) == (7, 1)

    sequences = [
        row.token_ids for row in sorted(assemble_sequences(pieces_df).collect())
    ]
    token_stream = b"".join(piece.token_ids for piece in pieces)
    assert b"".join(sequences) == token_stream.ljust(4 * 4096 * len(sequences), b"\0")


def test_packs_similar_documents_together(spark):
    rng = random.Random(0)
    topics = [generate_text(1, 30).split(), "red green blue cat dog sun".split()]
    docs = [Doc(n, " ".join(rng.choices(topics[n % 2], k=300))) for n in range(200)]
    pieces_df = pack_documents(
        make_documents_df(spark, docs), jobs.get_tokenizer_path(), 2
    )
    topic_ids = [piece.doc_id % 2 for piece in sort_and_check_pieces(pieces_df, 4096)]
    assert sum(a != b for a, b in itertools.pairwise(topic_ids)) < 10


def test_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, [Doc(1, "a b c")]), jobs.get_tokenizer_path(), 2
    )
    assert [len(row.token_ids) for row in assemble_sequences(pieces_df).collect()] == [
        4 * 4
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert pack_documents(no_docs, jobs.get_tokenizer_path(), 2).collect() == []
