"""ODS payment loads: raw yearly partitions, feed consolidation and current-state upserts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strongroom.functions.amounts import AMOUNT_TYPE
from strongroom.functions.dates import period_year
from strongroom.functions.text import clean_text
from strongroom.ods.tables import ODS_PAYMENT, ODS_PAYMENT_HASHED
from strongroom.operators.joins import join_lookup
from strongroom.operators.latest import MergeSpec
from strongroom.operators.slices import year_of, filter_by_years
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    PAY_KEY,
    PAY_KEY_NUMBER_FIRST,
    clean_deliveries,
    get_keyed_deliveries,
)
from strongroom.sources.schemas import DELIVERY_SCHEMA, PAYMENT_SCHEMA
from strongroom.storage.batches import upsert
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.vault.staging import stage_payments

CONSOLIDATED_PAYMENT = Table(
    "ods_payment_consolidated",
    {**DELIVERY_SCHEMA, "record_source": "string"},
    "record_source",
)
# A correction can move a payment to another pay year, but never to another billing year.
CURRENT_PAYMENT = Table(
    "ods_payment_current",
    {
        **{name: PAYMENT_SCHEMA[name] for name in PAY_KEY},
        "pay_date": "date",
        "sum": AMOUNT_TYPE,
        "first_received_at": "timestamp_ntz",
        "last_received_at": "timestamp_ntz",
        "billing_year": "int",
    },
    "billing_year",
    fold=MergeSpec(
        [*PAY_KEY_NUMBER_FIRST, "billing_year"],
        greatest=["last_received_at", "pay_date", "sum"],
        least=["first_received_at"],
    ),
)

_PAYER_SORT_KEY = ("pay_year", "user_id", "account")


def with_pay_year(deliveries: DataFrame) -> DataFrame:
    """Add a `pay_year` column, which is null if the pay date cannot be parsed."""
    return deliveries.withColumn("pay_year", year_of(deliveries, "pay_date"))


def copy_payments(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite the ODS table with the full feed. Undated rows go to a separate partition."""
    warehouse.replace(ODS_PAYMENT, ODS_PAYMENT.packed(with_pay_year(feed)))


def replace_payment_years(
    warehouse: Warehouse, feed: DataFrame, years: Collection[int]
) -> None:
    """Overwrite the partitions for `years` from the feed, clearing any year it has no rows for.

    Rows are clustered by payer, so their keys and hashes compress well and vault loads can
    deduplicate them before the shuffle. Spark splits a skewed payer across several tasks.
    """
    df = with_pay_year(filter_by_years(feed, "pay_date", years)).hint(
        "rebalance", "user_id"
    )
    warehouse.replace(ODS_PAYMENT, df.sortWithinPartitions(*_PAYER_SORT_KEY), years)


def hash_payment_years(
    warehouse: Warehouse, record_source: str, years: Collection[int]
) -> None:
    """Stage the ODS rows for `years` and overwrite the matching partitions of the hashed table."""
    # Rows are written in partition order, and sorting is cheaper before the hashes are added.
    df = warehouse.read(ODS_PAYMENT, years).sortWithinPartitions(*_PAYER_SORT_KEY)
    warehouse.replace(
        ODS_PAYMENT_HASHED, stage_payments(df, record_source, "pay_year"), years
    )


def consolidate_feeds(
    warehouse: Warehouse, feed: DataFrame, legacy_feed: DataFrame
) -> None:
    """Write the current feed, then append legacy rows for the documents missing from it.

    Legacy rows without a document type or number cannot be matched, so they are always appended.
    """
    current_df = feed.withColumn("record_source", lit("stg_payment"))
    warehouse.replace(CONSOLIDATED_PAYMENT, current_df)

    documents = clean_deliveries(
        warehouse.read(CONSOLIDATED_PAYMENT), having=DOCUMENT_KEY
    )
    documents = documents.select(
        col("pay_doc_type").alias("kind"), "pay_doc_num"
    ).distinct()
    legacy_df = legacy_feed.withColumns(
        {"kind": clean_text("pay_doc_type"), "record_source": lit("stg_payment_legacy")}
    )
    unmatched_df = join_lookup(
        legacy_df, documents, ["kind", "pay_doc_num"], "left_anti"
    )
    warehouse.append(CONSOLIDATED_PAYMENT, unmatched_df)


def upsert_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert a batch of feed rows into the current payments table.

    The upsert is idempotent and order-independent: the most recently received row is always kept.
    """
    updates = get_keyed_deliveries(deliveries).withColumns(
        {
            "first_received_at": col("received_at"),
            "last_received_at": col("received_at"),
            "billing_year": period_year("billing_period"),
        }
    )
    upsert(warehouse, CURRENT_PAYMENT, updates)
