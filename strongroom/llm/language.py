"""Language identification with a byte-level convolutional network.

The full text is split into overlapping fixed-length windows, and their predictions are averaged,
weighted by the bytes each covers. A language's score is therefore roughly its share of the text.

Null texts and texts without letters are labelled `und` with score 0, as are all texts if there was
no training data. Predictions depend only on the text, so null ids and duplicate rows pass through.
Ties go to the language that sorts first. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from strongroom.llm.batches import apply_text_udf, struct_array
from strongroom.llm.byte_network import PADDING, ByteNetwork
from strongroom.llm.columns import text_or_empty, with_struct_fields
from strongroom.llm.learning import Adam, balanced_sample

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_FILTER_WIDTHS = (2, 3, 4)
_STRIDE = _WINDOW_BYTES - max(_FILTER_WIDTHS) + 1
_WINDOWS_PER_BATCH = 96
_EXCERPT_CHARACTERS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return (lang_pred, score) for each text."""
        scores = self._shares(texts) if self.languages else np.zeros((len(texts), 1))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        class_ids = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=scores.max(axis=1).clip(0, 1) * has_letter,
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        windows, starts, lengths = _build_sliding_windows(texts)
        counts = -(-lengths // _STRIDE)
        first_window = np.cumsum(counts) - counts
        text_idx = np.repeat(np.arange(len(texts)), counts)
        offsets = (np.arange(len(text_idx)) - first_window[text_idx]) * _STRIDE
        batches = np.array_split(
            starts[text_idx] + offsets, -(-len(text_idx) // _WINDOWS_PER_BATCH)
        )
        probabilities = np.vstack(
            [self.network.probabilities(windows[batch]) for batch in batches]
        )
        weights = np.minimum(lengths[text_idx] - offsets, _STRIDE) / lengths[text_idx]
        return np.add.reduceat(probabilities * weights[:, None], first_window)


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    num_filters: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null `lang`.

    Samples at most `max_examples` rows, balanced across languages, and collects a 512-character
    excerpt from a random offset in each. Each of the `steps` trains on a batch of windows from
    these excerpts. Increase `num_filters` (per width) and `steps` when there are many languages.
    """
    text = make_valid_utf8(text_or_empty())
    labelled = docs.where("lang is not null").select("lang", text).toDF("label", "text")
    num_offsets = greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    start = (pmod(xxhash64("text", lit(seed)), num_offsets) + 1).cast("int")
    excerpts = labelled.select(
        "label",
        xxhash64("text").alias("key"),
        substring("text", start, _EXCERPT_CHARACTERS).alias("text"),
    )
    sample = (
        balanced_sample(excerpts, ["key"], max_examples)
        .select("label", "text")
        .collect()
    )
    examples = sorted({row for row in sample if any(map(str.isalpha, row.text))})

    languages, labels = np.unique([row.label for row in examples], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), _FILTER_WIDTHS, num_filters, rng)
    if examples:
        _fit(network, pa.array([row.text for row in examples]), labels, steps, rng)
    return LanguageModel(tuple(languages.tolist()), network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns."""
    return with_struct_fields(docs, _predict_language(model), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows mostly in one of `languages` (default: any the model knows), unchanged."""
    languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(model)
    return docs.where(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(model.predict, "lang_pred string, score double")


def _build_sliding_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view of the bytes, plus each text's start offset and length.

    Texts are lowercased and surrounded by spaces so their first and last words look like any
    other. Padding prevents a window from extending into the next text.
    """
    encoded = [
        b" %b " % text for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    buffer = np.frombuffer(
        bytes([PADDING] * _WINDOW_BYTES).join([*encoded, b""]), np.uint8
    )
    lengths = np.array([len(text) for text in encoded])
    starts = np.cumsum(lengths + _WINDOW_BYTES) - lengths - _WINDOW_BYTES
    return sliding_window_view(buffer, _WINDOW_BYTES), starts, lengths


def _fit(
    network: ByteNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place, randomly truncating some windows to simulate short texts."""
    windows, starts, lengths = _build_sliding_windows(texts)
    optimiser = Adam(network.parameters(), rate=0.02, steps=steps)
    for _ in range(steps):
        indices = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        offsets = rng.integers(np.maximum(lengths[indices] - _WINDOW_BYTES, 0) + 1)
        batch = windows[starts[indices] + offsets]
        batch[
            np.arange(_WINDOW_BYTES)
            >= rng.integers(4, 2 * _WINDOW_BYTES, (len(batch), 1))
        ] = PADDING
        optimiser.step(network.gradients(batch, labels[indices]))
