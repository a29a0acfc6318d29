"""Toxicity scoring using ordinal regression on word and word-stem features.

Each word or stem has one weight for presence and one for repeated occurrence. Features are
position-independent, and surrounding non-toxic text does not dilute them.

Null and empty texts have no features and get the lowest possible severity. Each row is scored on
its text alone, so null ids and duplicate rows pass through. Null and conflicting labels are
ignored, and training texts are deduplicated. If the training data has fewer than two grades,
nothing is classified as toxic. An empty input gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    xxhash64,
)

from strongroom.llm.batches import (
    apply_text_udf,
    list_array,
    sorted_distinct,
    struct_array,
)
from strongroom.llm.columns import with_struct_fields
from strongroom.llm.learning import get_consistent_labels, balanced_sample
from strongroom.llm.ordinal import (
    SparseBinaryMatrix,
    exceedance_probabilities,
    fit_ordinal,
)
from strongroom.llm.words import HashIndex, TokenizedTexts
from strongroom.storage.scratch import working_tables

# Prefixes of these lengths approximate a word's stem, so they match its inflections and compounds.
_STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds: the minimum z-score of a feature's association with toxicity, and
# the minimum ratio of its frequency in toxic texts to its frequency in non-toxic ones.
_MIN_EVIDENCE = 3.0
_MIN_LIFT = 2.0
_PENALTY = 1.0


@dataclass(frozen=True)
class SeverityModel:
    """Selected feature hashes and their slots, two weights per slot, and the grade thresholds."""

    features: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    split_into: int = 1,
    max_examples: int = 16_000,
    max_features: int = 2048,
    shared_slots: int = 2048,
) -> SeverityModel:
    """Train on the integer column `grade` of `labels` (by doc_id); the lowest grade is non-toxic.

    Binary labels can be refined: `split_into` bins the toxic examples into that many grades, based
    on their scores from an initial fit.

    At most `max_examples` labelled rows are sampled, balanced across grades, and reweighted to the
    true grade distribution. Spark selects informative features from the full texts, and all are
    fitted: the top `max_features` get a slot each, and the rest share `shared_slots` more. Only
    slot presence is collected for each text, so the fit does not grow with the vocabulary.
    """
    if shared_slots < 1:
        raise ValueError("there must be at least one shared slot")
    sampled_labels = balanced_sample(
        get_consistent_labels(labels, grade), ["doc_id"], max_examples
    )
    with working_tables(docs.sparkSession) as materialize:
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        texts = texts.groupBy("text").agg(
            *(F.max(name).alias(name) for name in ("label", "weight"))
        )
        examples = materialize(texts.withColumn("key", xxhash64("text")))
        features = _select_informative_features(examples)
        slots = _assign_buckets(len(features), max_features, shared_slots)
        num_slots = min(len(features), max_features + shared_slots)
        table = materialize(
            examples.withColumn(
                "present", _active_feature_indices(features, slots, num_slots)
            ).drop("text")
        )
        table = table.orderBy("key").limit(max_examples).toArrow()

    active_indices = table["present"].combine_chunks()
    rows = pc.list_parent_indices(active_indices).to_numpy()
    columns = active_indices.flatten().to_numpy()
    matrix = SparseBinaryMatrix(rows, columns, (len(table), 2 * num_slots))
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    sample_weights = table["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)
    if split_into > 1 and len(grades) == 2:
        ranks = _split_by_severity(matrix, ranks, sample_weights, split_into)
        grades = np.arange(ranks.max() + 1)
    weights, thresholds = fit_ordinal(matrix, ranks, _PENALTY, sample_weights)
    slot_mask = weights.reshape(-1, 2).any(axis=1)
    grades = grades.astype(np.int32) if len(grades) else np.zeros(1, np.int32)
    feature_mask = slot_mask[slots]
    reindexed_slots = (np.cumsum(slot_mask) - 1)[slots[feature_mask]]
    return SeverityModel(
        features[feature_mask],
        reindexed_slots,
        weights[slot_mask.repeat(2)],
        thresholds,
        grades,
    )


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add four prediction columns, replacing any existing columns of the same name.

    The columns are `severity` (the expected grade), `grade` (the median grade), `p_toxic` (the
    probability of any grade above the lowest) and `toxic` (whether `p_toxic` exceeds 0.5).
    """
    index = HashIndex(model.features)
    grades = model.grades

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = _build_presence_matrix(
            texts, index, model.slots, len(model.weights) // 2
        ).times(model.weights)
        exceedance_probs = exceedance_probabilities(scores, model.thresholds)
        p_toxic = exceedance_probs.max(axis=1, initial=0)
        return struct_array(
            toxic=p_toxic > 0.5,
            severity=grades[0] + exceedance_probs @ np.diff(grades),
            grade=grades[(exceedance_probs > 0.5).sum(axis=1)],
            p_toxic=p_toxic,
        )

    result = apply_text_udf(
        predict_batch, "toxic boolean, severity double, grade int, p_toxic double"
    )
    return with_struct_fields(docs, result, ["toxic", "severity", "grade", "p_toxic"])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's and stem's hash and text index. Stems hash differently from words."""
    words = TokenizedTexts(texts)
    hashes = [words.hashes()]
    text_indices = [words.owner]
    for length in _STEM_LENGTHS:
        long_enough = words.stops - words.starts >= length
        starts = words.starts[long_enough]
        hashes.append(~words.hashes_between(starts, starts + length))
        text_indices.append(words.owner[long_enough])
    return np.concatenate(hashes), np.concatenate(text_indices)


def _assign_buckets(
    num_features: int, dedicated_slots: int, shared_slots: int
) -> np.ndarray:
    """Map ranked features to slots: the top `dedicated_slots` get one each, and the rest share.

    Features of adjacent rank share a slot, so a weak feature does not get a strong one's weight.
    """
    num_overflow = max(num_features - dedicated_slots, 0)
    shared_offsets = (
        np.arange(num_overflow) * shared_slots // max(num_overflow, shared_slots)
    )
    return np.append(
        np.arange(num_features - num_overflow), dedicated_slots + shared_offsets
    )


def _build_presence_matrix(
    texts: pa.Array, index: HashIndex, slots: np.ndarray, num_slots: int
) -> SparseBinaryMatrix:
    """Build a binary matrix with two columns per slot: present, and present more than once."""
    hashes, text_indices = _extract_features(texts)
    match_positions, feature_indices = index.find(hashes)
    occurrences = np.sort(
        2 * (text_indices[match_positions] * num_slots + slots[feature_indices])
    )
    flat_indices = sorted_distinct(
        np.append(occurrences, occurrences[1:][np.diff(occurrences) == 0] + 1)
    )
    return SparseBinaryMatrix(
        *np.divmod(flat_indices, max(2 * num_slots, 1)), (len(texts), 2 * num_slots)
    )


def _active_feature_indices(
    features: np.ndarray, slots: np.ndarray, num_slots: int
) -> Column:
    index = HashIndex(features)

    def encode_batch(texts: pa.Array) -> pa.Array:
        matrix = _build_presence_matrix(texts, index, slots, num_slots)
        return list_array(
            matrix.columns, np.bincount(matrix.rows, minlength=len(texts))
        )

    return apply_text_udf(encode_batch, "array<bigint>")


def _distinct_features(texts: pa.Array) -> pa.Array:
    hashes, text_indices = _extract_features(texts)
    ends = np.cumsum(np.bincount(text_indices, minlength=len(texts)))
    hashes_by_text = np.split(
        hashes[text_indices.argsort(kind="stable")].view(np.int64), ends[:-1]
    )
    distinct = [sorted_distinct(text_hashes) for text_hashes in hashes_by_text]
    return list_array(
        np.concatenate(distinct), [len(text_hashes) for text_hashes in distinct]
    )


def _select_informative_features(examples: DataFrame) -> np.ndarray:
    """Return all features strongly associated with toxicity or its grade, by descending z-score."""
    min_label = examples.agg(F.min("label")).first()[0]
    targets = [col("label"), (col("label") > lit(min_label)).cast("int")]
    moments = [array(avg(target), stddev_pop(target)) for target in targets]
    num_examples, *global_stats = examples.agg(count("*"), *moments).first()
    if not all(stddev for _, stddev in global_stats):
        return np.empty(0, np.uint64)

    feature = explode(apply_text_udf(_distinct_features, "array<bigint>")).alias(
        "feature"
    )
    doc_freq = count("*")
    deviations = [
        (F.sum(target) - doc_freq * mean) / stddev
        for target, (mean, stddev) in zip(targets, global_stats)
    ]
    z_score = (
        greatest(*deviations) / sqrt(doc_freq * (1 - doc_freq / (num_examples + 1)))
    ).alias("evidence")
    toxic_count = F.sum(targets[1])
    toxic_rate = global_stats[1][0]
    meets_min_lift = toxic_count / toxic_rate >= _MIN_LIFT * (
        doc_freq - toxic_count
    ) / (1 - toxic_rate)
    selected_features = (
        examples.select("label", feature)
        .groupBy("feature")
        .agg(z_score, (meets_min_lift & (doc_freq > 1)).alias("typical"))
        .where((col("evidence") >= _MIN_EVIDENCE) & col("typical"))
        .drop("typical")
    )
    ranked = selected_features.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    return ranked["feature"].to_numpy().view(np.uint64)


def _split_by_severity(
    matrix: SparseBinaryMatrix,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Assign rank 0 to non-toxic rows and rank toxic rows in score bins of roughly equal size."""
    scores = matrix.times(fit_ordinal(matrix, is_toxic, _PENALTY, sample_weights)[0])
    bin_edges = np.quantile(scores[is_toxic > 0], np.arange(1, num_bins) / num_bins)
    return np.unique(
        is_toxic * (1 + bin_edges.searchsorted(scores)), return_inverse=True
    )[1]
