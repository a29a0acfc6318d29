"""Queries that replay a directory of source tables through streaming jobs into scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.mart.report import REPORT_KEY
from strongroom.operators.rows import union_all
from strongroom.sources.tables import read_source
from strongroom.streaming import intake, reports, vault
from strongroom.streaming.running import replay
from strongroom.vault.model import HUB_ACCOUNT, HUB_USER, LINK_USER_ACCOUNT


def stream_ods_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the payment feed into a deduplicated ODS table."""
    warehouse = replay(spark, source_dir, intake.distinct_payments_job, "stg_payment")
    return warehouse.read(intake.DISTINCT_PAYMENT)


def stream_daily_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the payment feed into daily payment totals and counts of all, undated and late rows."""
    warehouse = replay(spark, source_dir, intake.daily_intake_job, "stg_payment")
    return warehouse.read(intake.DAILY_INTAKE).drop("received_year")


def stream_feed_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both feeds and report which legacy records have a main feed match within a week."""
    feeds = ("stg_payment", "stg_payment_legacy")
    warehouse = replay(spark, source_dir, intake.feed_match_job, *feeds)
    return warehouse.read(intake.FEED_MATCH).drop("received_year")


def stream_sat_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the payment feed into a history of each user's phone changes."""
    warehouse = replay(spark, source_dir, vault.user_satellite_job, "stg_payment")
    return warehouse.read(vault.LIVE_SAT_USER).select(
        "user_id", "version_no", "phone", "load_date"
    )


def stream_payment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the payment feed into a report in which corrections supersede earlier versions."""
    job = partial(
        reports.live_report_job, master_data=read_source(spark, source_dir, "mdm_user")
    )
    warehouse = replay(spark, source_dir, job, "stg_payment")
    return warehouse.read(reports.LIVE_REPORT).select(
        *REPORT_KEY, "payments", "payment_sum"
    )


def stream_user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream master data changes into the current users table and return user counts per segment."""
    job = partial(
        reports.user_segments_job,
        master_data=read_source(spark, source_dir, "mdm_user"),
    )
    return reports.get_segment_counts(replay(spark, source_dir, job, "mdm_user_change"))
