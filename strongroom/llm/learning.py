"""Shared classifier utilities: label cleaning, bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from strongroom.llm.columns import hash_uniform
from strongroom.operators.joins import join_lookup
from strongroom.storage.scratch import as_table


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row for each id whose non-null `label_col` values agree."""
    non_null_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    label_ranges = non_null_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.where("label = top").drop("top")


def balanced_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `keys`, with an equal quota per `label`.

    Rows are deduplicated by key and label so duplicates cannot displace other rows. The added
    `weight` column is the number of input rows that each sampled row represents.
    """
    counts = as_table(df.groupBy("label").count())
    quota = max_rows / max(1, counts.count())
    weights = counts.select(
        "label", greatest(col("count") / quota, lit(1.0)).alias("weight")
    )
    scaled_hash = hash_uniform(*keys) * col("weight")
    sample = (
        join_lookup(df, weights, ["label"])
        .where(scaled_hash < 1)
        .dropDuplicates([*keys, "label"])
    )
    return sample.orderBy(scaled_hash, "label").limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over `steps` calls."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
