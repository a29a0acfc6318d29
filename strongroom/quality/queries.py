"""Profiling, reconciliation and sampling queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from strongroom.operators.ranks import stratified_sample
from strongroom.operators.rows import union_all
from strongroom.quality import profiles, reconciliation
from strongroom.runs import PAYMENT_YEARS, USER_YEARS
from strongroom.sources import payments, users
from strongroom.sources.tables import read_source, read_sources
from strongroom.storage.warehouse import Warehouse


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew per column of the feeds and master data."""
    return union_all(
        profiles.profile_columns(read_source(spark, source_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("stg_payment", "stg_payment_legacy", "mdm_user")
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the users, accounts and phones that appear in roughly 0.5% or more of feed rows."""
    deliveries = payments.clean_deliveries(
        read_source(spark, source_dir, "stg_payment")
    )
    return profiles.find_hot_keys(deliveries, ["user_id", "account", "phone"])


def approx_payment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts by pay year and document type."""
    return profiles.estimate_amount_quantiles(
        read_source(spark, source_dir, "stg_payment")
    )


def late_arrival_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how late deliveries reach staging, to identify closed years that need a backfill."""
    return profiles.summarize_arrival_delays(
        read_source(spark, source_dir, "stg_payment")
    )


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile both feeds by pay key, store mismatches, and return totals by period and status."""
    feeds = read_sources(spark, source_dir, "stg_payment", "stg_payment_legacy")
    return reconciliation.reconcile_feeds(Warehouse.in_scratch(spark), *feeds)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every feed row and amount to the fact table, or to the step that drops it."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    loaded_users = users.get_user_profiles(master_data, USER_YEARS)
    return reconciliation.summarize_load_outcomes(feed, loaded_users, PAYMENT_YEARS)


def orphan_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the payers who are missing from the report because no master-data run loads them."""
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    return reconciliation.find_orphan_payers(
        feed, master_data, PAYMENT_YEARS, USER_YEARS
    )


def document_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find documents that the vault double-counts under different users, accounts or periods."""
    return reconciliation.find_conflicting_documents(
        read_source(spark, source_dir, "stg_payment")
    )


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of documents, stratified by pay year and document type."""
    feed = read_source(spark, source_dir, "stg_payment")
    documents = payments.get_dated_deliveries(
        feed, PAYMENT_YEARS, having=payments.DOCUMENT_KEY
    )
    documents = documents.withColumn("pay_year", year("pay_date"))
    return stratified_sample(
        documents, ["pay_year", "pay_doc_type"], "pay_doc_num", one_in=100
    )
