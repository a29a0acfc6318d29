"""Account, payer and district analytics queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics import accounts, reach, revenue
from strongroom.functions.text import clean_text
from strongroom.runs import PAYMENT_YEARS
from strongroom.sources.payments import get_current_payments, filter_positive_payments
from strongroom.sources.tables import read_source, read_sources
from strongroom.sources.users import get_user_profiles
from strongroom.storage.warehouse import Warehouse


def account_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build account statements by billing month, with running and trailing 12-month totals."""
    feed = read_source(spark, source_dir, "stg_payment")
    return accounts.build_monthly_statements(get_current_payments(feed))


def unpaid_period_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unpaid gaps between each account's paid billing months."""
    return accounts.find_unpaid_gaps(
        get_current_payments(read_source(spark, source_dir, "stg_payment"))
    )


def suspected_double_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find suspected duplicates of a payment made up to three days earlier."""
    feed = read_source(spark, source_dir, "stg_payment")
    sized_by = filter_positive_payments(feed).select("user_id", "sum").dropna()
    return accounts.find_duplicate_payments(
        get_current_payments(feed), sized_by=sized_by
    )


def payment_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag payments over ten times their account's median, e.g. from a missing decimal point."""
    feed = read_source(spark, source_dir, "stg_payment")
    sized_by = feed.select(clean_text("account").alias("account")).dropna()
    return accounts.find_amount_outliers(get_current_payments(feed), sized_by=sized_by)


def payer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group payers into households and companies based on shared accounts."""
    return accounts.group_payers_by_shared_account(
        read_source(spark, source_dir, "stg_payment")
    )


def district_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly revenue, revenue per payer, revenue share and growth for each district."""
    return revenue.compute_district_growth(*_load_payments_and_users(spark, source_dir))


def registration_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention and revenue for each registration-year cohort."""
    return revenue.compute_cohort_retention(
        *_load_payments_and_users(spark, source_dir)
    )


def top_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten payers per district and billing year, with their VIP flag."""
    return revenue.get_top_payers(*_load_payments_and_users(spark, source_dir))


def payment_delay_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments into aging buckets by billing year and billing mode."""
    return revenue.compute_delay_aging(*_load_payments_and_users(spark, source_dir))


def approx_district_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct payers per district from stored HLL sketches."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    warehouse = Warehouse.in_scratch(spark)
    reach.store_payer_sketches(
        warehouse, feed, get_user_profiles(master_data), PAYMENT_YEARS
    )
    return reach.payers_to_date(warehouse.read(reach.PAYER_SKETCH))


def _load_payments_and_users(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return get_current_payments(feed), get_user_profiles(master_data)
