"""Match a weighted lexicon against text that may contain obfuscated words."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Maps Cyrillic, Greek and rare Latin letters to their ASCII look-alikes.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁԛԝ", "abekmhopctyxijsdqw", strict=True)),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw", strict=True)),
    **dict(zip("ɡıłø", "gilo", strict=True)),
}
# Maps leetspeak digits to letters. "1" can mean "i" or "l", so both normalize to "i".
LEET_SUBSTITUTIONS = dict(zip("01345789l", "oieastbgi", strict=True))
# Symbols treated as letters when the word continues after them.
SYMBOL_SUBSTITUTIONS = str.maketrans("$@!", "sai")
_SYMBOL_IN_WORD = re.compile(
    r"[$@!](?:(?<=\$)\$?(?=\w)|(?<=\w@)(?=\w)|(?<=\w!)(?=[a-z0-9]))"
)

# Added to the word count so that a single match does not inflate the density of a very short text.
LENGTH_PRIOR = 50

_EXCEPTION, _WORD, _STEM = range(3)


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for char in unicodedata.normalize("NFKD", chr(code_point)).casefold():
            if unicodedata.category(char) not in ("Mn", "Cf"):
                letter = HOMOGLYPHS.get(char, char)
                normalized += (
                    LEET_SUBSTITUTIONS.get(letter, letter) if letter.isalnum() else " "
                )
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def extract_normalized_words(text: str) -> list[str]:
    """Split text into words, normalizing case, accents, invisible characters and look-alikes."""
    substituted = _SYMBOL_IN_WORD.sub(
        lambda match: match[0].translate(SYMBOL_SUBSTITUTIONS), text
    )
    return substituted.translate(_NORMALIZATION_TABLE).split()


class LexiconMatcher:
    """Finds all terms and exception phrases in one pass of an Aho-Corasick automaton.

    A term is a word, a phrase, or a stem ending in ``*`` that matches any longer word. When several
    terms start at the same word, only the highest weight counts. Matches inside an exception phrase
    are ignored.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term in sorted(weights, key=weights.get):
            self._add(term, _STEM if term.endswith("*") else _WORD, weights[term])
        for phrase in exceptions:
            self._add(phrase, _EXCEPTION, 0.0)
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total match weight divided by the square root of the smoothed word count.

        In long texts, the square root dampens chance matches without diluting a burst of real ones.
        """
        if not len(self._automaton):
            return 0.0
        words = extract_normalized_words(text)
        padded_text = f" {' '.join(words)} "
        matches = sorted(
            (end - length, -end, kind, weight)
            for end, (length, kind, weight) in self._automaton.iter(padded_text)
            if kind != _STEM or padded_text[end + 1] != " "
        )
        max_weight_by_start: dict[int, float] = {}
        exception_end = -1
        for start, negated_end, kind, weight in matches:
            if kind == _EXCEPTION:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                max_weight_by_start[start] = max(
                    max_weight_by_start.get(start, 0.0), weight
                )
        return math.fsum(max_weight_by_start.values()) / math.sqrt(
            len(words) + LENGTH_PRIOR
        )

    def _add(self, term: str, kind: int, weight: float) -> None:
        if words := extract_normalized_words(term):
            key = f" {' '.join(words)}{'' if kind == _STEM else ' '}"
            self._automaton.add_word(key, (len(key), kind, weight))
