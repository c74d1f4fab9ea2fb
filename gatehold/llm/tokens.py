"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatehold.llm.arrays import counts_to_offsets, concat_ranges, strings_of

MEMORY_BYTES = 24 << 20
WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  the\tfirst line.\r\n\nÉcole 42, (again) ΟΔΟΣ \x0b\x0cend "
# Sentinel word, rare in real text, that delimits the token ids of consecutive words.
_SEPARATOR = "\x01"

# A plain word is a stem of Latin-1 letters followed by optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,!?;:"
_STEM = f"^[{_LETTERS}]+$"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# A flat array of token ids for multiple texts, and the offsets of each text into it.
Encoded = tuple[np.ndarray, np.ndarray]


class TokenEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Many tokenizers discard whitespace and encode each word independently. When a probe text detects
    this, token ids are cached per word, which gives the same output several times faster. If the
    tokenizer is also case-insensitive and splits off punctuation, "Word," and "word." share the
    cache entry of their stem. When the cache exceeds ``MEMORY_BYTES``, the most recently added
    words are evicted, since they tend to be the rarest.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id = end_id
        self._divider_ids = self._ids_of(_SEPARATOR)
        self._closing_ids = _closing_ids(self.tokenizer)
        self.by_word = self._splits_into(_PROBE_TEXT, _PROBE_TEXT.split())
        self.by_stem = (
            self.by_word and self._closing_ids.size > 0 and self._splits_off_stems()
        )
        self._words = pa.array([], pa.string())
        self._ids, self._edges = self._encode_each([])

    def encode(self, texts: pa.Array) -> Encoded:
        if self.by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            encode_cached = self._recall_by_stem if self.by_stem else self._recall
            ids, word_offsets = _take_segments(
                encode_cached(dict_encoded.dictionary), dict_encoded.indices.to_numpy()
            )
            offsets = word_offsets[words.offsets.to_numpy()]
        else:
            ids, offsets = self._encode_each(strings_of(texts))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _splits_into(self, text: str, parts: list[str]) -> bool:
        return self._ids_of(text) == [*chain(*map(self._ids_of, parts))]

    def _splits_off_stems(self) -> bool:
        suffixes = ["", *_PUNCTUATION, _PUNCTUATION]
        words = [
            f"{letter}Ab{letter}{suffix}" for letter in _LETTERS for suffix in suffixes
        ]
        parts = zip(
            *map(strings_of, _split_trailing_punctuation(pa.array(words))), strict=True
        )
        return self._splits_into(" ".join(words), [*chain(*parts)])

    def _recall_by_stem(self, words: pa.Array) -> Encoded:
        dict_encoded = pa.concat_arrays(
            _split_trailing_punctuation(words)
        ).dictionary_encode()
        interleaved_indices = dict_encoded.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = _take_segments(
            self._recall(dict_encoded.dictionary), interleaved_indices
        )
        return ids, offsets[::2]

    def _recall(self, words: pa.Array) -> Encoded:
        """Look up the token ids of distinct ``words``, encoding and caching any misses first."""
        if self._words.nbytes + self._ids.nbytes + self._edges.nbytes > MEMORY_BYTES:
            n_retained = len(self._words) // 2
            self._words, self._edges = (
                self._words[:n_retained],
                self._edges[: n_retained + 1],
            )
            self._ids = self._ids[: self._edges[-1]]

        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = (
            np.asarray(pc.match_substring_regex(words.take(misses), _STEM))
            & self.by_stem
        )
        stem_misses = misses[is_stem]
        other_misses = misses[~is_stem]
        for new_indices, encode in (
            (stem_misses, self._encode_stems),
            (other_misses, self._encode_words),
        ):
            cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
            new_words = words.take(new_indices)
            ids, offsets = encode(new_words)
            self._words = pa.concat_arrays([self._words, new_words])
            self._edges = np.concatenate([self._edges, len(self._ids) + offsets[1:]])
            self._ids = np.concatenate([self._ids, ids])
        return _take_segments((self._ids, self._edges), cache_indices)

    def _encode_stems(self, stems: pa.Array) -> Encoded:
        """Encode stems without separator tokens, since each ends with its only end-of-word id."""
        ids = self._encode_together(stems, " ")
        ends = np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(stems)
            else self._encode_words(stems)
        )

    def _encode_words(self, words: pa.Array) -> Encoded:
        ids = self._encode_together(words, f" {_SEPARATOR} ")
        separator_positions = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separator_positions) != len(words):
            return self._encode_each(strings_of(words))
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(words))
        )

    def _encode_together(self, words: pa.Array, delimiter: str) -> np.ndarray:
        """Join words into lines and encode those, to amortize the tokenizer's per-call overhead."""
        offsets = np.array(
            [*range(0, len(words), WORDS_PER_CALL), len(words)], np.int32
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, words), delimiter)
        return self._encode_each([line + delimiter for line in strings_of(lines)])[0]

    def _encode_each(self, texts: list[str]) -> Encoded:
        id_lists = list(map(self._ids_of, texts))
        offsets = counts_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]),
            offsets,
        )

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _closing_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return the end-of-word token ids, or an empty array if the vocabulary does not mark them."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab() if suffix else {}
    return np.array(
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)],
        np.uint32,
    )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split plain words into ASCII-lowercased stems and punctuation. Other words are unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    return [stems, pc.utf8_ltrim(pc.if_else(is_plain, words, ""), _LETTERS)]


def _take_segments(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, offsets = encoded
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
