"""Feature extraction for the two document views used by the quality classifiers.

The content view holds character and word statistics. The metadata view uses only what a crawl index
records about a page: source, declared language, length, line count and compressed size. Each view is
a fixed-length array of hash buckets, each derived from one feature and its discretized value.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, pmod, xxhash64

from strongroom.llm.batches import apply_text_udf, list_array, struct_array
from strongroom.llm.words import (
    DIGIT,
    IDEOGRAPH,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    TokenizedTexts,
    mix64,
)

NUM_BUCKETS = 1 << 16
VIEWS = ("content", "metadata")

# Smooths denominators so that one symbol or repeated word in a short text gives no extreme ratio.
_DAMPING = 10


def build_quality_views(docs: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Return (doc_id, content, metadata) per row, hashing the `attributes` columns into metadata."""
    text_features = apply_text_udf(
        _extract_features, "content array<int>, metadata array<int>"
    )
    attribute_features = array(*map(_hash_bucket, attributes)).cast("array<int>")
    return docs.select(
        "doc_id",
        text_features["content"].alias("content"),
        concat(text_features["metadata"], attribute_features).alias("metadata"),
    )


def _hash_bucket(name: str) -> Column:
    return pmod(xxhash64(lit(name), name), NUM_BUCKETS)


def _extract_features(texts: pa.Array) -> pa.Array:
    return struct_array(
        content=_bucketize_features(_extract_content_features(texts)),
        metadata=_bucketize_features(_metadata(texts)),
    )


def _bucketize_features(features: list[np.ndarray]) -> pa.Array:
    """Floor each feature value and hash it, with the feature's index, into a bucket."""
    values = np.floor(np.column_stack(features)).astype(np.int64) * len(
        features
    ) + range(len(features))
    buckets = mix64(values.view(np.uint64)) % np.uint64(NUM_BUCKETS)
    return list_array(buckets.ravel().astype(np.int32), [len(features)] * len(values))


def _extract_content_features(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(texts)
    num_texts = len(texts)
    char_counts = np.diff(words.offsets)
    num_classes = IDEOGRAPH + 1
    class_counts = (
        np.repeat(np.arange(num_texts) * num_classes, char_counts) + words.kinds
    )
    class_counts = np.bincount(class_counts, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    char_ratios = class_counts / (char_counts + _DAMPING)[:, None]

    def compute_word_ratio(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=num_texts) / (
            np.diff(words.first_word) + _DAMPING
        )

    # Pack the text index into the high bits so that sorting groups each text's repeated words.
    word_keys = words.owner << 40 | (words.hashes() >> np.uint64(24)).view(np.int64)
    sorted_keys = np.sort(word_keys)
    word_lengths = words.stops - words.starts
    ratios = [
        *(
            char_ratios[:, char_class]
            for char_class in (UPPER, DIGIT, PUNCTUATION, SYMBOL)
        ),
        compute_word_ratio(words.owner[word_lengths <= 3]),
        compute_word_ratio(words.owner[word_lengths <= 5]),
        compute_word_ratio(words.owner[word_lengths >= 15]),
        compute_word_ratio(word_keys[1:][np.diff(word_keys) == 0] >> 40),
        compute_word_ratio(sorted_keys[1:][np.diff(sorted_keys) == 0] >> 40),
    ]
    return [num_bins * np.sqrt(ratio) for ratio in ratios for num_bins in (4, 9)]


def _metadata(texts: pa.Array) -> list[np.ndarray]:
    byte_counts = pc.binary_length(texts).to_numpy()
    char_counts = pc.utf8_length(texts).to_numpy()
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    length_bin = np.floor(np.log2(byte_counts + 1))
    log_compression_ratio = np.log2(compressed_sizes / (byte_counts + _DAMPING))
    return [
        np.log2(byte_counts / line_counts + 1),
        16 * np.log2((byte_counts + 1) / (char_counts + 1)),
        2 * log_compression_ratio,
        # Longer pages compress better, so cross the finer-grained ratio with the length bin.
        1000 * length_bin + 6 * log_compression_ratio,
    ]
