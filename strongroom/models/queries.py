"""Entry points that train and apply each model on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.history.users import resolve_merge_survivors
from strongroom.models import (
    anomalies,
    duplicates,
    forecast,
    lapse,
    legal_type,
    segments,
)
from strongroom.runs import LAST_RUN_YEAR, PAYMENT_YEARS
from strongroom.sources.payments import get_current_payments
from strongroom.sources.tables import read_source, read_sources
from strongroom.sources.users import get_user_profiles


def payer_lapse_model(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR - 1
) -> DataFrame:
    """Score a year's payers by their probability of making no payment the following year."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return lapse.score_lapse_risk(feed, get_user_profiles(master_data), year)


def legal_type_model(
    spark: SparkSession, source_dir: str, year: int = 2018
) -> DataFrame:
    """Predict the legal type of newer and unlabelled users, training on earlier users' payments."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return legal_type.predict_legal_types(feed, master_data, learn_before=year)


def payer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster payers into five segments by recency, frequency and amount."""
    feed = read_source(spark, source_dir, "stg_payment")
    return segments.with_segments(segments.compute_payer_rfm(feed, PAYMENT_YEARS))


def district_revenue_forecast(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Forecast each district's monthly revenue for `year` from the preceding years."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return forecast.forecast_district_revenue(
        feed, get_user_profiles(master_data), year
    )


def payment_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all payments for review by their deviation from the payer's usual behaviour."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    scores = anomalies.score_anomalies(
        get_current_payments(feed), get_user_profiles(master_data)
    )
    return anomalies.with_review_rank(scores)


def duplicate_user_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose user merges to data stewards from shared phones and accounts and similar attributes.

    A pair is proposed if and only if it scores at least `duplicates.REVIEW_THRESHOLD`.
    """
    feed, master_data, merges = read_sources(
        spark, source_dir, "stg_payment", "mdm_user", "mdm_user_merge"
    )
    users = get_user_profiles(master_data)
    survivors = resolve_merge_survivors(merges)
    return duplicates.propose_merges(
        feed, users, survivors, duplicates.REVIEW_THRESHOLD
    )
