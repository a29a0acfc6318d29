"""Classify payers as individuals, traders, companies or public bodies by payment behaviour.

Uses linear discriminant analysis, with a mean feature vector per legal type and a shared covariance
matrix. Legal types are free text with unbounded cardinality, so class statistics stay in a table.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asinh,
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    struct,
    transform,
    try_divide,
    xxhash64,
    year,
    zip_with,
)

from strongroom.functions.amounts import or_zero
from strongroom.functions.dates import period_month
from strongroom.functions.text import trim_to_null
from strongroom.operators.joins import join_lookup
from strongroom.sources.payments import clean_deliveries
from strongroom.storage.scratch import as_table

# Known payment document types. Any other type is encoded as zero in all of their indicators.
DOCUMENT_TYPES = ("CARD", "TERMINAL", "CASH", "WALLET", "DIRECT_DEBIT", "TRANSFER")

_NUM_FEATURES = 3 + len(DOCUMENT_TYPES)
# Approximate number of legal types that payers are scored against in one pass.
_TYPES_PER_PASS = 1000
# Added to the covariance diagonal so that a zero-variance feature cannot dominate the prediction.
_RIDGE_PENALTY = 0.001


def build_payer_features(feed: DataFrame) -> DataFrame:
    """Build a `features` array for each payer.

    All features are averages, so new and long-standing customers of the same type are comparable.
    """
    delay = datediff("pay_date", period_month("billing_period"))
    feature_exprs = {
        "log_amount": log(F.abs("sum")),
        "round_amounts": _indicator(col("sum").cast("double") % 50 == 0),
        "delay": asinh(delay / 30),
        **{
            doc_type: _indicator(col("pay_doc_type") == doc_type)
            for doc_type in DOCUMENT_TYPES
        },
    }
    payers = clean_deliveries(feed, having=["user_id"]).groupBy("user_id")
    return payers.agg(
        array(*(or_zero(avg(expr)) for expr in feature_exprs.values())).alias(
            "features"
        )
    )


def predict_legal_types(
    feed: DataFrame, master_data: DataFrame, learn_before: int
) -> DataFrame:
    """Predict the legal type of each payer in master data who is not in the training set.

    The model is trained on payers with a known type who registered before the year `learn_before`.
    For the rest, `known_type` is included in the output but does not affect the prediction.
    """
    known_type = lower(trim_to_null("legal_type"))
    is_example = known_type.isNotNull() & (year("registered_at") < learn_before)
    users = master_data.select(
        col("id").alias("user_id"),
        known_type.alias("known_type"),
        is_example.eqNullSafe(True).alias("is_example"),
    )
    payers = as_table(build_payer_features(feed).join(users, "user_id"))
    train_df = payers.where("is_example")
    scoring_df = payers.where("not is_example")

    discriminants = as_table(_fit_discriminants(train_df))
    num_passes = -(-discriminants.count() // _TYPES_PER_PASS)

    null_prediction = lit(None).cast("struct<score: double, label: string>")
    scoring_df = scoring_df.withColumns({"best": null_prediction, "odds": lit(0.0)})
    for pass_index in range(num_passes):
        batch = discriminants.where(pmod(xxhash64("label"), num_passes) == pass_index)
        scoring_df = _update_best_type(
            as_table(scoring_df) if pass_index else scoring_df, batch
        )
    return scoring_df.select(
        "user_id",
        "known_type",
        col("best.label").alias("predicted_type"),
        or_zero(try_divide(lit(1), "odds")).alias("confidence"),
    )


def _fit_discriminants(train_df: DataFrame) -> DataFrame:
    """Return the `weights` and `bias` of the log likelihood per `label`, up to a shared term."""
    mean = array(*(avg(col("features")[i]) for i in range(_NUM_FEATURES)))
    class_stats = as_table(
        train_df.groupBy("known_type").agg(count("*").alias("n"), mean.alias("mean"))
    )
    deviations = [col("features")[i] - col("mean")[i] for i in range(_NUM_FEATURES)]
    moments = posexplode(array(*(x * y for x, y in product(deviations, deviations))))
    covariance_df = (
        join_lookup(train_df, class_stats, ["known_type"])
        .select(moments)
        .groupBy("pos")
        .avg("col")
    )
    covariance = _RIDGE_PENALTY * np.eye(_NUM_FEATURES)
    for i, moment in covariance_df.collect():
        covariance.flat[i] += moment

    precision = lit(np.linalg.inv(covariance).tolist())
    class_stats = class_stats.withColumn(
        "weights", transform(precision, lambda row: _dot(row, "mean"))
    )
    bias = log("n") - _dot("weights", "mean") / 2
    return class_stats.select(
        col("known_type").alias("label"), "weights", bias.alias("bias")
    )


def _update_best_type(payers: DataFrame, discriminants: DataFrame) -> DataFrame:
    """Update each payer's `best` type and the summed `odds` of all scored types relative to it."""

    def score_type(discriminant: Column) -> Column:
        score = _dot(discriminant["weights"], "features") + discriminant["bias"]
        return struct(score.alias("score"), discriminant["label"].alias("label"))

    def compute_relative_odds(candidate: Column) -> Column:
        return exp(candidate["score"] - col("leader.score"))

    payers = payers.withColumn(
        "types", discriminants.agg(collect_list(struct("*"))).scalar()
    )
    payers = payers.withColumn("scores", transform("types", score_type))
    payers = payers.withColumn("leader", greatest("best", array_max("scores")))
    rescaled_odds = or_zero(col("odds") * compute_relative_odds(col("best")))
    odds = aggregate(
        "scores", rescaled_odds, lambda acc, x: acc + compute_relative_odds(x)
    )
    payers = payers.withColumns({"best": col("leader"), "odds": odds})
    return payers.drop("types", "scores", "leader")


def _indicator(condition: Column) -> Column:
    return condition.cast("double")


def _dot(left: Column | str, right: Column | str) -> Column:
    terms = zip_with(left, right, lambda x, y: x * y)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
