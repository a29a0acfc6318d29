"""Entry points that run each ODS load from a source directory into empty scratch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from strongroom.functions.amounts import total
from strongroom.ods import files, payments, validation
from strongroom.operators.slices import filter_by_years
from strongroom.runs import PAYMENT_YEARS, USER_YEARS
from strongroom.sources.tables import read_source, read_sources
from strongroom.storage.warehouse import Warehouse


def payment_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the gateway's payment files and return each line with its status."""
    warehouse = Warehouse.in_scratch(spark)
    files.ingest_files(warehouse, read_source(spark, source_dir, "payment_file_line"))
    return files.read_ingested_lines(warehouse)


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the payment feed and return the quarantined rows with all rejection reasons."""
    warehouse = Warehouse.in_scratch(spark)
    validation.validate_feed(
        warehouse, read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )
    return warehouse.read(validation.CHECKED_PAYMENT, [validation.QUARANTINED]).drop(
        "verdict"
    )


def payment_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair feed rows whose pay date or billing period is valid but in a non-standard format."""
    return validation.repair_date_formats(
        read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )


def payment_feeds_consolidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate both feeds into one table, using legacy rows only for missing documents."""
    feed, legacy_feed = read_sources(
        spark, source_dir, "stg_payment", "stg_payment_legacy"
    )
    warehouse = Warehouse.in_scratch(spark)
    payments.consolidate_feeds(warehouse, feed, legacy_feed)
    return warehouse.read(payments.CONSOLIDATED_PAYMENT)


def payment_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert deliveries into the current payments table, one arrival year at a time."""
    feed = read_source(spark, source_dir, "stg_payment")
    warehouse = Warehouse.in_scratch(spark)
    arrival_years = feed.agg(collect_set(F.year("received_at"))).first()[0]
    for year in sorted(arrival_years):
        payments.upsert_deliveries(
            warehouse, filter_by_years(feed, "received_at", [year])
        )
    return warehouse.read(payments.CURRENT_PAYMENT).drop("billing_year")
