"""Variants of the payment report, computed from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.history.users import resolve_merge_survivors, build_merged_profiles
from strongroom.mart import report
from strongroom.runs import LAST_RUN_YEAR, PAYMENT_YEARS, USER_YEARS
from strongroom.sources import payments
from strongroom.sources.tables import read_source, read_sources
from strongroom.sources.users import get_user_profiles
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import Warehouse


def payment_report(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Report payment totals by billing year, user segment, registration year and VIP flag."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return report.sort_report(report.report(feed, master_data, year))


def payment_report_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the report's underlying payment versions for drill-down."""
    feed, users = _load_feed_and_users(spark, source_dir)
    return report.build_detail(
        payments.get_reported_versions(feed, PAYMENT_YEARS), users
    )


def payment_report_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report payments at their latest value, and how much superseded versions inflate totals."""
    feed, users = _load_feed_and_users(spark, source_dir)
    return report.build_current_report(
        payments.get_billed_deliveries(feed, PAYMENT_YEARS), users
    )


def payment_report_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report payments by their user's attributes as of the payment date."""
    feed, master_data, changes = read_sources(
        spark, source_dir, "stg_payment", "mdm_user", "mdm_user_change"
    )
    return report.build_as_was_report(
        payments.get_current_payments(feed), master_data, changes
    )


def payment_report_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the payments of merged users under the surviving user's attributes."""
    feed, users = _load_feed_and_users(spark, source_dir)
    survivors = resolve_merge_survivors(
        read_source(spark, source_dir, "mdm_user_merge")
    )
    versions = payments.get_reported_versions(feed, PAYMENT_YEARS)
    return report.aggregate_by_report_key(
        versions, build_merged_profiles(users, survivors), payment_sum=col("sum")
    )


def billing_year_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how late payments and corrections changed each billing year's total, year by year."""
    return report.compute_development(
        payments.get_billed_deliveries(read_source(spark, source_dir, "stg_payment"))
    )


def report_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the report over every subset of year, legal type, district and billing mode."""
    feed, users = _load_feed_and_users(spark, source_dir)
    return report.build_cube(payments.get_reported_versions(feed, PAYMENT_YEARS), users)


def _load_feed_and_users(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return feed, get_user_profiles(master_data, USER_YEARS)
