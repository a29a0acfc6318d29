"""Vectorized tokenization of text batches into NumPy arrays of word offsets and hashes."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER, IDEOGRAPH = range(7)

# Punctuation used in ordinary prose; all other marks are classified as symbols.
_PROSE_MARKS = ".,;:'\"()-?’“”«»、。，"
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts, concatenated and tokenized into words, ignoring case and punctuation.

    A word is a run of letters and digits, or a single ideograph, as those scripts use no spaces.
    `kinds` holds the class of each character, and `offsets` the start offset of each text.
    `starts` and `stops` hold the span of each word, and `owner` the index of its text.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        code_points = code_points.astype(np.intp)

        counts = np.bincount(code_points)
        char_classes = np.zeros(len(counts), np.uint8)
        lowercase_map = np.zeros(len(counts), np.uint64)
        for code in np.flatnonzero(counts).tolist():
            char_classes[code], lowercase_map[code] = _classify_character(
                chr(code)
            ), ord(chr(code).lower()[0])
        self.kinds = char_classes[code_points]

        is_word_char = self.kinds >= DIGIT
        is_joinable = is_word_char & (self.kinds != IDEOGRAPH)
        joins_next = is_joinable[:-1] & is_joinable[1:]
        self.starts = np.flatnonzero(is_word_char & ~np.append(False, joins_next))
        self.stops = np.flatnonzero(is_word_char & ~np.append(joins_next, False)) + 1
        self.first_word = self.starts.searchsorted(self.offsets)
        self.owner = np.repeat(np.arange(len(strings)), np.diff(self.first_word))

        self._powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(lowercase_map[code_points] * self._powers, out=self._sums[1:])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hashes_between(self.starts, self.stops)

    def hashes_between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash arbitrary character spans using the prefix sums of a polynomial rolling hash."""
        inverse_power = np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
        return mix64(
            (self._sums[stops] - self._sums[starts])
            * self._powers[-1 - starts]
            * inverse_power
        )


class HashIndex:
    """An index of a fixed set of well-mixed hashes, with a bitmap that filters out most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = hashes.argsort()
        self._sorted = hashes[self._order]
        prefix_bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - prefix_bits)
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in `hashes` and in the indexed set."""
        candidates = np.flatnonzero(
            self._may_hold[(hashes >> self._shift).view(np.int64)]
        )
        positions = self._sorted.searchsorted(hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so each bit affects the others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in _PROSE_MARKS else SYMBOL
