"""Approximate matching of multiple word sequences, each with its own maximum edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strongroom.llm.words import HashIndex, TokenizedTexts, mix64


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end position of the first best match of `pattern` in `text`.

    Uses Myers's bit-parallel algorithm (1999): each column of the distance matrix is encoded as two
    bit vectors that mark the rows where the distance increases or decreases by one.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = (1 << len(pattern)) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, stop
    return best


class PigeonholeMatcher:
    """Approximate matcher that splits each test item into k + 1 segments to allow k edits.

    An edit affects at most one segment, so every match contains an unchanged segment. Computing
    the edit distance only around exact segment hits therefore misses no matches.
    """

    def __init__(
        self, ids: Sequence[int | None], items: pa.Array, error_percent: int
    ) -> None:
        words = TokenizedTexts(items)
        hashes = words.hashes()
        self._ids = ids
        self._patterns = np.split(hashes, words.first_word[1:-1])
        self._budgets = (np.diff(words.first_word) * error_percent // 100).tolist()

        segments_by_length = defaultdict(list)
        for item_idx, (pattern, max_edits) in enumerate(
            zip(self._patterns, self._budgets)
        ):
            boundaries = [
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, stop in pairwise(boundaries):
                segments_by_length[stop - start].append((item_idx, start))
        self._lengths = set(segments_by_length) - {0}
        self._pieces = defaultdict(list)
        for length, ngram_hashes in _hash_ngrams(hashes, self._lengths):
            for item_idx, start in segments_by_length[length]:
                self._pieces[
                    int(ngram_hashes[words.first_word[item_idx] + start])
                ].append((item_idx, start))
        self._index = HashIndex(np.array(list(self._pieces), np.uint64))

    def matches(self, texts: pa.Array) -> list[list[tuple[int | None, int, int, int]]]:
        """Return the best match of each item found in each text: (item id, edits, start, stop)."""
        words = TokenizedTexts(texts)
        hashes = words.hashes()
        results: list[list] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), candidate_starts in sorted(
            self._origins(words, hashes).items()
        ):
            pattern, max_edits = (
                self._patterns[item_idx].tolist(),
                self._budgets[item_idx],
            )
            text_start, text_stop = words.first_word[text_idx : text_idx + 2].tolist()
            edits, start, stop = min(
                _align_match(
                    pattern, hashes, max(start, text_start), min(stop, text_stop)
                )
                for start, stop in _merge_candidate_spans(
                    candidate_starts, len(pattern), max_edits
                )
            )
            if edits <= max_edits:
                span = (
                    np.array([words.starts[start], words.stops[stop - 1]])
                    - words.offsets[text_idx]
                )
                results[text_idx].append((self._ids[item_idx], edits, *span.tolist()))
        return results

    def _origins(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the starting word positions implied by its segment hits."""
        candidate_starts = defaultdict(set)
        for _, ngram_hashes in _hash_ngrams(hashes, self._lengths):
            hits, _ = self._index.find(ngram_hashes)
            text_indices = words.owner[hits].tolist()
            for hit, ngram_hash, text_idx in zip(
                hits.tolist(), ngram_hashes[hits].tolist(), text_indices
            ):
                for item_idx, start in self._pieces[ngram_hash]:
                    candidate_starts[text_idx, item_idx].add(hit - start)
        return candidate_starts


def _hash_ngrams(
    word_hashes: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n in `lengths` with the hashes of the n-grams starting at each word."""
    ngram_hashes = word_hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[length - 1 :]
        if length in lengths:
            yield length, ngram_hashes


def _merge_candidate_spans(
    candidate_starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the spans that may contain a match, merging overlaps so no word is scanned twice."""
    spans: list[list[int]] = []
    for start in sorted(candidate_starts):
        if spans and start - max_edits <= spans[-1][1]:
            spans[-1][1] = start + length + max_edits
        else:
            spans.append([start - max_edits, start + length + max_edits])
    return spans


def _align_match(
    pattern: list[int], word_hashes: np.ndarray, start: int, stop: int
) -> tuple[int, int, int]:
    """Return (edits, start, stop) for the best match, searching backwards to find its start."""
    text = word_hashes[start:stop].tolist()
    edits, end = find_best_match(pattern, text)
    _, length = find_best_match(
        pattern[::-1], reversed(text[max(0, end - len(pattern) - edits) : end])
    )
    return edits, start + end - length, start + end
