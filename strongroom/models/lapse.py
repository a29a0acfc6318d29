"""Churn model that predicts which of a year's payers will make no payment the following year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lead,
    lit,
    log,
    log1p,
    make_date,
    month,
    row_number,
    zip_with,
)

from strongroom.functions.text import clean_text
from strongroom.sources.payments import get_dated_deliveries
from strongroom.storage.scratch import materialize

_NUMERIC_FEATURES = (
    "silence",
    "log_silence",
    "missed_payments",
    "months",
    "regularity",
    "log_years",
)
_CATEGORICAL_FEATURES = ("legal_type", "billing_mode", "is_vip")
_NUM_HASH_BUCKETS = 64


def score_lapse_risk(feed: DataFrame, users: DataFrame, year: int) -> DataFrame:
    """Return the probability that each payer in `year` makes no payment the following year.

    Each earlier payer-year is a training example, labelled by whether the user paid the next year.
    Rows dated after `year` are ignored. Logistic regression keeps the scores calibrated, so they
    sum to the expected number of lapsed payers.
    """
    payer_years = materialize(_build_payer_years(feed, users, year))
    train_df = payer_years.where(col("year") < year)
    scoring_df = payer_years.where(col("year") == year)

    num_examples, num_lapsed = train_df.agg(
        count("*"), count_if(col("lapsed") == 1)
    ).first()
    if num_lapsed in (0, num_examples):
        score = lit((num_lapsed + 1) / (num_examples + 2))
    else:
        estimator = LogisticRegression(
            labelCol="lapsed", regParam=0.001, maxIter=30, tol=1e-4
        )
        scoring_df = _with_features(scoring_df)
        score = _probability(estimator.fit(_with_features(train_df)))
    return scoring_df.select("user_id", "last_pay_date", score.alias("lapse_score"))


def _build_payer_years(feed: DataFrame, users: DataFrame, last_year: int) -> DataFrame:
    """Build one row per user and payment year, with features as of the end of that year."""
    payments = get_dated_deliveries(feed, having=["user_id"]).where(
        F.year("pay_date") <= last_year
    )
    month_bit = F.pow(lit(2), month("pay_date")).cast("int")
    payer_years = payments.groupBy("user_id", F.year("pay_date").alias("year")).agg(
        F.min("pay_date").alias("first_pay_date"),
        F.max("pay_date").alias("last_pay_date"),
        bit_count(bit_or(month_bit)).alias("months"),
    )
    user_window = Window.partitionBy("user_id").orderBy("year")
    recency_days = datediff(make_date("year", lit(12), lit(31)), "last_pay_date")
    regularity = col("months") / (month("last_pay_date") - month("first_pay_date") + 2)
    is_retained = lead("year").over(user_window).eqNullSafe(col("year") + 1)
    payer_years = payer_years.withColumns(
        {
            "silence": recency_days,
            "log_silence": log1p(recency_days),
            "regularity": regularity,
            "missed_payments": log1p(regularity * recency_days / 30),
            "log_years": log(row_number().over(user_window)),
            "lapsed": (~is_retained).cast("double"),
        }
    )
    attributes = [
        clean_text(col(name).cast("string")).alias(name)
        for name in _CATEGORICAL_FEATURES
    ]
    return payer_years.join(users.select("user_id", *attributes), "user_id", "left")


def _with_features(payer_years: DataFrame) -> DataFrame:
    # Feature hashing keeps the model size fixed regardless of the master data's cardinality.
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="attributes",
        numFeatures=_NUM_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "attributes"], outputCol="features"
    )
    return assembler.transform(hasher.transform(payer_years))


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    `model.transform` would serialize the model with its training summary, which references the
    session. Spark 4.1 cannot serialize a session once any of its jobs has used an `Observation`.
    """
    weights = lit(model.coefficients.toArray())
    terms = zip_with(
        vector_to_array("features"), weights, lambda value, weight: value * weight
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))
