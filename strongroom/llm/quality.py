"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One naive Bayes classifier uses content features and another uses metadata. In each round, each
classifier pseudo-labels the unlabelled documents it is confident about. The other trains on the
true labels plus the pseudo-labels it does not strongly disagree with. Training only needs counts,
so it runs in Spark over all documents. A quarter of the labels is held out to calibrate each
classifier, tune the pseudo-label weight, and blend the two views into one probability.

Null texts are treated as empty, and a null attribute is a separate category. Every row is scored,
even if its id is null or duplicated. Null and conflicting labels are ignored; with no labels, every
row scores 0.5 and is kept. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    signum,
    when,
)

from strongroom.llm.learning import get_consistent_labels, balanced_sample, sigmoid
from strongroom.llm.quality_views import NUM_BUCKETS, VIEWS, build_quality_views
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.storage.scratch import as_table


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for co-training.

    `attributes` are the page metadata columns. A classifier emits a pseudo-label if its calibrated
    probability is at least `confidence`. To keep a large corpus from overwhelming the true labels,
    each class's pseudo-label weight is capped at a multiple of its true label count. The multiple
    is the value in `pseudo_weights` that performs best on the holdout set. At most
    `max_calibration_rows` holdout rows are collected to the driver.
    """

    attributes: tuple[str, ...] = ("source", "lang")
    exchanges: int = 3
    confidence: float = 0.95
    pseudo_weights: tuple[float, ...] = (0.05, 0.25, 1.0, 4.0)
    max_calibration_rows: int = 20_000


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated naive Bayes classifier that predicts the log odds of good quality from one view.

    `evidence` holds a log-likelihood ratio per hash bucket, and `weights` a weight per feature.
    `examples` is the number of training rows, including pseudo-labelled ones.
    """

    evidence: np.ndarray
    weights: np.ndarray
    bias: float
    examples: int

    def log_odds(self, buckets: pa.Array) -> np.ndarray:
        """Return the calibrated log odds for each list of hash buckets."""
        terms = map(
            np.multiply, _evidence_by_feature(self.evidence, buckets), self.weights
        )
        return sum(terms, np.full(len(buckets), self.bias))


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of per-view classifiers. `blend` holds each view's log-odds weight, then a bias.

    `attributes` are the input columns of the metadata classifier.
    """

    classifiers: Mapping[str, ViewClassifier]
    blend: tuple[float, ...]
    attributes: tuple[str, ...]


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> tuple[DataFrame, QualityModel]:
    """Train on `labels` (doc_id, quality: 0 bad, 1 good) and return per-row scores and the model.

    The output columns are doc_id, keep (quality >= 0.5), and the probabilities of good quality:
    quality (both views blended), content_quality and metadata_quality. The text is scanned once.
    """
    true_labels = get_consistent_labels(labels, "quality").withColumn(
        "label", col("label") > 0
    )
    views = as_table(
        join_lookup(
            build_quality_views(docs, config.attributes),
            true_labels,
            ["doc_id"],
            "left",
        )
    )
    model = _co_train(views, config)
    return _score_views(views, model), model


def score_with_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score new documents with a model from `score_quality`, without retraining or shuffling."""
    return _score_views(build_quality_views(docs, model.attributes), model)


def _score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    logits = [_log_odds(model.classifiers[view], view) for view in VIEWS]
    *weights, bias = model.blend
    blended_logit = sum(
        (logit * weight for logit, weight in zip(logits, weights)), lit(bias)
    )
    view_scores = [
        _sigmoid(logit).alias(f"{view}_quality") for view, logit in zip(VIEWS, logits)
    ]
    scores = [
        (blended_logit >= 0).alias("keep"),
        _sigmoid(blended_logit).alias("quality"),
        *view_scores,
    ]
    return views.select("doc_id", *scores)


def _co_train(views: DataFrame, config: CoTrainingConfig) -> QualityModel:
    is_holdout = isnotnull("label") & (pmod(F.hash("doc_id"), 4) == 0)
    calibration = balanced_sample(
        views.where(is_holdout), ["doc_id"], config.max_calibration_rows
    )
    calibration, train_df = calibration.toArrow(), views.where(~is_holdout)
    logit_threshold = float(np.log(config.confidence / (1 - config.confidence)))

    pseudo_labels = dict.fromkeys(VIEWS, lit(None))
    for _ in range(1 + config.exchanges):
        classifiers = {
            view: _fit_best_classifier(counts, config, calibration, view)
            for view, counts in _count_labels_by_bucket(train_df, pseudo_labels).items()
        }
        logits = {view: _log_odds(classifiers[view], view) for view in VIEWS}
        for student, teacher in zip(VIEWS, reversed(VIEWS)):
            student_disagrees = (
                logits[student] * signum(logits[teacher]) < -logit_threshold / 2
            )
            is_accepted = (
                F.abs(logits[teacher]) >= logit_threshold
            ) & ~student_disagrees
            pseudo_labels[student] = when(is_accepted, logits[teacher] > 0)

    holdout_logits = [
        classifiers[view].log_odds(calibration[view].combine_chunks()) for view in VIEWS
    ]
    blend, _ = _fit_platt_scaling(holdout_logits, calibration)
    return QualityModel(classifiers, tuple(blend.tolist()), config.attributes)


def _count_labels_by_bucket(
    df: DataFrame, pseudo_labels: Mapping[str, Column]
) -> dict[str, np.ndarray]:
    """Count each view's bucket occurrences by label type (true, pseudo) and class (bad, good).

    The last bucket holds the row count. At most four counts per bucket are collected to the driver.
    """
    occurrences = union_all(
        df.select(
            lit(view).alias("view"),
            isnull("label").cast("int").alias("taught"),
            coalesce("label", pseudo_label).cast("int").alias("good"),
            explode(array_append(view, NUM_BUCKETS)).alias("slot"),
        )
        for view, pseudo_label in pseudo_labels.items()
    )
    counts = {view: np.zeros((2, 2, NUM_BUCKETS + 1)) for view in pseudo_labels}
    counts_df = occurrences.groupBy("view", "taught", "slot").agg(
        count("good"), F.sum("good")
    )
    for view, is_pseudo, bucket, num_labelled, num_good in counts_df.fillna(
        0
    ).collect():
        counts[view][is_pseudo, :, bucket] = num_labelled - num_good, num_good
    return counts


def _fit_best_classifier(
    counts: np.ndarray, config: CoTrainingConfig, calibration: pa.Table, view: str
) -> ViewClassifier:
    """Fit a classifier per pseudo-label weight and return the one with the lowest holdout loss.

    Naive Bayes overcounts correlated features, so each feature gets its own calibration weight.
    """
    buckets = calibration[view].combine_chunks()
    candidates = []
    for pseudo_weight in config.pseudo_weights:
        evidence = _fit_naive_bayes(counts, pseudo_weight)
        candidates.append(
            (
                *_fit_platt_scaling(
                    _evidence_by_feature(evidence, buckets), calibration
                ),
                evidence,
            )
        )
    coefs, _, evidence = min(candidates, key=lambda candidate: candidate[1])
    return ViewClassifier(
        evidence, coefs[:-1], float(coefs[-1]), int(counts[..., -1].sum())
    )


def _fit_naive_bayes(counts: np.ndarray, pseudo_weight: float) -> np.ndarray:
    """Return the log-likelihood ratio of each bucket.

    Smoothing adds one occurrence per bucket, split by class prior, so unseen buckets score zero.
    """
    true_counts, pseudo_label_counts = counts
    totals = true_counts + pseudo_label_counts * np.minimum(
        1, pseudo_weight * true_counts[:, -1:] / pseudo_label_counts[:, -1:].clip(1)
    )
    log_p_bad, log_p_good = np.log(
        totals[:, :-1] / totals[:, -1:].clip(1) + 1 / max(1, true_counts[:, -1].sum())
    )
    return log_p_good - log_p_bad


def _evidence_by_feature(evidence: np.ndarray, buckets: pa.Array) -> list[np.ndarray]:
    flat_evidence = evidence[buckets.flatten().to_numpy()]
    return list(flat_evidence.reshape(len(buckets), -1).T) if len(buckets) else []


def _fit_platt_scaling(
    scores: list[np.ndarray], calibration: pa.Table
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling by Newton's method, returning coefficients (weights, then bias) and loss.

    A small L2 penalty keeps the weights finite when the scores perfectly separate the labels.
    """
    inputs = np.column_stack([*scores, np.ones(len(calibration))])
    target = calibration["label"].to_numpy().astype(float)
    sample_weight = calibration["weight"].to_numpy()

    def loss(coefs: np.ndarray) -> float:
        return (
            sample_weight
            @ (np.logaddexp(0, inputs @ coefs) - target * (inputs @ coefs))
            + coefs @ coefs / 2
        )

    coefs = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * sample_weight * probs * (1 - probs)) @ inputs + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (sample_weight * (probs - target)) + coefs
        )
        coefs = min((coefs - step / damping for damping in (1, 4, 16)), key=loss)
    return coefs, loss(coefs)


def _log_odds(classifier: ViewClassifier, view: str) -> Column:
    def predict_batch(buckets: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(buckets))

    return arrow_udf(predict_batch, "double")(view)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
