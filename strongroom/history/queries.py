"""User and payment history queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.history import payments, users
from strongroom.runs import LAST_RUN_YEAR, PAYMENT_YEARS, payment_years_until
from strongroom.sources.tables import read_source, read_sources


def user_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's report attributes."""
    return users.build_attribute_history(
        *read_sources(spark, source_dir, "mdm_user", "mdm_user_change")
    )


def user_phone_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive validity intervals for each user's phone numbers from their payments."""
    return users.build_phone_intervals(
        read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )


def user_account_effectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive effectivity intervals for each user-account pair from payment activity."""
    return users.build_account_effectivity(
        read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )


def user_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a point-in-time table of user phones and master-data changes as of each 1 January."""
    tables = read_sources(
        spark, source_dir, "mdm_user", "sat_user_stored", "mdm_user_change"
    )
    return users.build_point_in_time(*tables, payment_years_until(LAST_RUN_YEAR + 1))


def merged_user_survivors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve master-data merges to the surviving user, handling chains and cycles."""
    return users.resolve_merge_survivors(
        read_source(spark, source_dir, "mdm_user_merge")
    )


def payment_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every change to a payment's date or amount, with the values before and after."""
    return payments.find_corrections(read_source(spark, source_dir, "stg_payment"))
