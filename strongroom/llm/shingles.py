"""Word shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    get,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from strongroom.llm.batches import (
    apply_text_udf,
    list_array,
    sorted_distinct,
    struct_array,
)
from strongroom.llm.columns import text_or_empty

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(width: int, share: float = 1.0) -> Column:
    """Return a struct of the text's distinct shingle count (`size`) and shingle `hashes`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    yields one shingle, or none if it has no words. Only hashes in the lowest `share` of the hash
    range are returned, so a given shingle is sampled consistently across all texts.
    """
    max_hash = int(share * 2**64) - 2**63 - 1

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = _hash_shingles(texts, width)
        sampled = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        return struct_array(
            size=np.array([len(hashes) for hashes in sets], np.int64),
            hashes=list_array(
                np.concatenate(sampled), [len(hashes) for hashes in sampled]
            ),
        )

    return apply_text_udf(
        compute_shingle_sets, "size bigint, hashes array<bigint>", piece_bytes=1 << 22
    )


def shingle_sketch(width: int, sketch_size: int) -> Column:
    """Return the `sketch_size` smallest distinct shingle hashes (bottom-k), without a Python UDF.

    Uses the same shingles as `shingle_set` but a different hash function: do not compare the two.
    """

    def compute_shingle_hashes(words: Column) -> Column:
        # Indices past the end of a short text return null, which xxhash64 skips.
        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + offset) for offset in range(width))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    normalized = translate(
        make_valid_utf8(text_or_empty()),
        ascii_uppercase + whitespace,
        ascii_lowercase + " " * len(whitespace),
    )
    words = transform(
        array_remove(split(normalized, " "), ""), lambda word: xxhash64(word)
    )
    # Bind the words to a lambda argument so they are evaluated once per text, not once per shingle.
    hashes = transform(array(words), compute_shingle_hashes)[0]
    return F.slice(sort_array(array_distinct(hashes)), 1, sketch_size)


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokenized).to_numpy()[non_empty]
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))

    # Zero-pad each text so that a short text still yields one complete shingle.
    padding = width - 1
    padded_hashes = np.zeros(len(text_indices) + padding * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(text_indices)) + padding * text_indices] = hashes[
        encoded.indices.to_numpy()[non_empty]
    ]
    shingles = padded_hashes[: len(padded_hashes) - padding].copy()
    for offset in range(1, width):
        shingles *= _HASH_BASE
        shingles += padded_hashes[offset : offset + len(shingles)]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + padding) - word_counts - padding
    stops = starts + np.maximum(word_counts - padding, word_counts > 0)
    return [
        sorted_distinct(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    ]
