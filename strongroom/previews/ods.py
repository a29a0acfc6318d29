"""Previews of the steps from the source tables to the hashed ODS tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.slices import (
    replace_years,
    exclude_years,
    year_of,
    filter_by_years,
)
from strongroom.runs import LAST_RUN_YEAR, PAYMENT_YEARS, payment_years_until
from strongroom.sources.tables import read_source, read_sources
from strongroom.vault import staging


def payments_of_year(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the feed rows whose `pay_date` string falls in the run year."""
    return filter_by_years(
        read_source(spark, source_dir, "stg_payment"), "pay_date", [year]
    )


def users_of_year(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the master data users who registered in the run year."""
    return filter_by_years(
        read_source(spark, source_dir, "mdm_user"), "registered_at", [year]
    )


def payments_without_year(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the feed rows left after removing `year`, including those without a valid date."""
    return exclude_years(
        read_source(spark, source_dir, "stg_payment"), "pay_date", [year]
    )


def payments_with_year_replaced(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the legacy feed with its rows for `year` replaced by those from the current feed."""
    feed, legacy_feed = read_sources(
        spark, source_dir, "stg_payment", "stg_payment_legacy"
    )
    return replace_years(legacy_feed, feed, "pay_date", [year])


def payments_with_year_added(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Union the legacy feed's rows for earlier runs with the current feed's rows for `year`."""
    legacy_feed = read_source(spark, source_dir, "stg_payment_legacy")
    history_df = filter_by_years(legacy_feed, "pay_date", payment_years_until(year - 1))
    return history_df.unionByName(payments_of_year(spark, source_dir, year))


def payment_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every feed row with its five business keys and record source."""
    return staging.with_business_keys(
        read_source(spark, source_dir, "stg_payment"), "stg_payment"
    )


def payment_hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every feed row's business keys and the six hash keys derived from them."""
    hashed_df = staging.with_hash_keys(payment_business_keys(spark, source_dir))
    return hashed_df.select(*staging.BUSINESS_KEYS.values(), *staging.HASH_KEYS)


def payment_change_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every feed row with its effective date and two hashdiffs."""
    return staging.with_hashdiffs(read_source(spark, source_dir, "stg_payment"))


def stamped_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feed rows loaded by any run, each with that run's load timestamp."""
    payments = filter_by_years(
        read_source(spark, source_dir, "stg_payment"), "pay_date", PAYMENT_YEARS
    )
    return staging.with_load_stamp(payments, year_of(payments, "pay_date"))


def stamped_users(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the users loaded by a run, with its load timestamp."""
    return staging.with_load_stamp(
        users_of_year(spark, source_dir, year), year, "load_dt"
    )


def staged_payments(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's partition of the hashed payment table."""
    return staging.stage_payments(
        payments_of_year(spark, source_dir, year), "stg_payment"
    )


def staged_legacy_payments(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's partition of the hashed payment table, built from the legacy feed."""
    payments = filter_by_years(
        read_source(spark, source_dir, "stg_payment_legacy"), "pay_date", [year]
    )
    return staging.stage_payments(payments, "stg_payment_legacy")


def staged_users(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's partition of the hashed user table."""
    return staging.stage_users(users_of_year(spark, source_dir, year))
