"""Payer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, datediff, lit, log, stddev_pop

from strongroom.functions.amounts import safe_divide
from strongroom.session import run_concurrently
from strongroom.sources.payments import (
    VERSION_COLUMNS,
    get_dated_deliveries,
    filter_positive_payments,
)
from strongroom.storage.scratch import materialize

# Rounding error gives a constant feature a stddev of this order, which must not be scaled up to 1.
_MIN_SPREAD = 1e-12


def compute_payer_rfm(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Compute each payer's recency in days at the end of `years`, payment count and mean amount."""
    payments = get_dated_deliveries(
        filter_positive_payments(feed), years, having=["user_id"]
    ).select("user_id", *VERSION_COLUMNS)
    payers = payments.distinct().groupBy("user_id")
    return payers.agg(
        datediff(lit(date(max(years), 12, 31)), F.max("pay_date")).alias(
            "recency_days"
        ),
        count("*").alias("payments"),
        safe_divide(F.sum("sum"), count("*")).alias("mean_sum"),
    )


def with_segments(
    rfm_df: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Add a `segment` column to the output of `compute_payer_rfm` using k-means.

    Recency, log payment count and log mean amount are scaled to unit variance to weight them
    equally. K-means can converge to a poor local optimum, so several initializations are fitted
    concurrently and the model with the lowest training cost is used.
    """
    rfm_df = materialize(rfm_df)
    features = [col("recency_days"), log("payments"), log("mean_sum")]
    stat_exprs = [array(*map(agg_func, features)) for agg_func in (avg, stddev_pop)]
    means, stddevs = rfm_df.agg(*stat_exprs).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        )
        return estimator.fit(features_df)

    models = run_concurrently(rfm_df.sparkSession, fit, range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
