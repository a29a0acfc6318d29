"""Reconciliation of the main payment feed against the legacy feed and the fact table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    year,
)

from strongroom.functions.amounts import AMOUNT_TYPE, total, sum_or_zero
from strongroom.functions.dates import in_years, is_period
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import first_matching_label, all_not_null, union_all
from strongroom.sources.payments import (
    ARRIVAL_ORDER,
    DOCUMENT_KEY,
    DOCUMENT_KEY_NUMBER_FIRST,
    PAY_KEY,
    PAY_KEY_NUMBER_FIRST,
    VERSION_COLUMNS,
    clean_deliveries,
    get_dated_deliveries,
    get_keyed_deliveries,
)
from strongroom.sources.schemas import PAYMENT_SCHEMA
from strongroom.sources.users import SEGMENT_COLUMNS
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import Table, Warehouse

MISMATCH_STATUSES = ("legacy_only", "different")

FEED_DISAGREEMENT = Table(
    "feed_disagreement",
    {
        **{name: PAYMENT_SCHEMA[name] for name in PAY_KEY},
        "legacy_pay_date": "date",
        "legacy_sum": AMOUNT_TYPE,
        "main_pay_date": "date",
        "main_sum": AMOUNT_TYPE,
        "status": "string",
    },
    "status",
)


def compare_feeds(feed: DataFrame, legacy_feed: DataFrame) -> DataFrame:
    """Return each pay key's current date and amount in both feeds, with a comparison `status`.

    A single aggregation over the union of the feeds replaces two aggregations and a full outer join.
    """
    feeds = {"legacy": legacy_feed, "main": feed}
    deliveries = union_all(
        get_keyed_deliveries(df).select(*PAY_KEY, struct(*ARRIVAL_ORDER).alias(name))
        for name, df in feeds.items()
    )
    latest = deliveries.groupBy(*PAY_KEY_NUMBER_FIRST).agg(
        *(F.max(name).alias(name) for name in feeds)
    )
    legacy, main = (col(name).dropFields("received_at") for name in feeds)
    cases = {
        "legacy_only": main.isNull(),
        "main_only": legacy.isNull(),
        "equal": legacy == main,
    }
    return latest.select(
        *PAY_KEY,
        *(
            col(name)[field].alias(f"{name}_{field}")
            for name in feeds
            for field in VERSION_COLUMNS
        ),
        first_matching_label(cases, otherwise="different").alias("status"),
    )


def reconcile_feeds(
    warehouse: Warehouse, feed: DataFrame, legacy_feed: DataFrame
) -> DataFrame:
    """Store legacy-only and differing payments, and return totals by period and status.

    The stored mismatches show what would be lost by retiring the legacy feed.
    """
    # Aggregate all other payments up front so that only mismatches are materialized row by row.
    mismatch = when(
        col("status").isin(*MISMATCH_STATUSES), struct(*FEED_DISAGREEMENT.columns)
    )
    sums = [sum_or_zero(name).alias(name) for name in ("legacy_sum", "main_sum")]
    aggregated = materialize(
        compare_feeds(feed, legacy_feed)
        .groupBy("billing_period", "status", mismatch.alias("kept"))
        .agg(count("*").alias("payments"), *sums)
    )
    warehouse.replace(
        FEED_DISAGREEMENT, aggregated.where(isnotnull("kept")).select("kept.*")
    )
    totals = aggregated.groupBy("billing_period", "status")
    return totals.agg(F.sum("payments").alias("payments"), *sums)


def summarize_load_outcomes(
    feed: DataFrame, users: DataFrame, years: Collection[int]
) -> DataFrame:
    """Summarize feed row counts and amounts by pay year and load outcome.

    The outcome is the first reason a row is excluded from the fact table, or `in_fact`.
    `users` holds the profiles of the loaded users.
    """
    version_counts = clean_deliveries(feed).groupBy(*PAY_KEY, *VERSION_COLUMNS).count()
    is_duplicate = explode(F.slice(lit([False, True]), 1, least("count", lit(2))))
    upstream_drop_reasons = {
        "undated": isnull("pay_date"),
        "no_run": ~in_years("pay_date", years),
        "missing_key": ~all_not_null(PAY_KEY),
        "repeat": col("is_repeat"),
        "bad_period": ~is_period("billing_period"),
    }
    row_count = when(col("is_repeat"), col("count") - 1).otherwise(1)
    user_totals = (
        version_counts.withColumn("is_repeat", is_duplicate)
        .withColumns(
            {
                "pay_year": year("pay_date"),
                "lost": first_matching_label(upstream_drop_reasons),
            }
        )
        .groupBy("user_id", "pay_year", "lost")
        .agg(F.sum(row_count).alias("rows"), F.sum(col("sum") * row_count).alias("sum"))
    )

    users = users.select("user_id", all_not_null(SEGMENT_COLUMNS).alias("has_members"))
    mart_drop_reasons = {
        "no_user": isnull("has_members"),
        "null_member": ~col("has_members"),
    }
    outcome = coalesce(
        "lost", first_matching_label(mart_drop_reasons, otherwise="in_fact")
    )
    return (
        user_totals.join(users, "user_id", "left")
        .groupBy("pay_year", outcome.alias("outcome"))
        .agg(F.sum("rows").alias("row_count"), sum_or_zero("sum").alias("payment_sum"))
    )


def find_orphan_payers(
    feed: DataFrame,
    master_data: DataFrame,
    pay_years: Collection[int],
    user_years: Collection[int],
) -> DataFrame:
    """Find payers that no master-data run loads, with the `reason` and their payment totals."""
    payers = get_dated_deliveries(feed, pay_years, having=["user_id"]).groupBy(
        "user_id"
    )
    payers = payers.agg(
        count("*").alias("row_count"),
        F.min("pay_date").alias("first_pay_date"),
        F.max("pay_date").alias("last_pay_date"),
        total("sum").alias("payment_sum"),
    )
    reasons = {
        "not_in_master": isnull("id"),
        "no_registration": isnull("registered_at"),
        "no_run": ~in_years("registered_at", user_years),
    }
    return (
        payers.join(master_data, col("user_id") == col("id"), "left")
        .select(
            "user_id",
            first_matching_label(reasons).alias("reason"),
            *payers.columns[1:],
        )
        .where(isnotnull("reason"))
    )


def find_conflicting_documents(feed: DataFrame) -> DataFrame:
    """Find documents with multiple pay keys and count their distinct users, accounts and periods.

    Multiple distinct counts expand their input rows, so they are computed only for conflicts:
    documents whose minimum and maximum (user, account, period) differ.
    """
    key_columns = {
        "users": "user_id",
        "accounts": "account",
        "periods": "billing_period",
    }
    deliveries = clean_deliveries(feed, having=PAY_KEY)
    booking = struct(*key_columns.values())
    by_document = deliveries.groupBy(*DOCUMENT_KEY_NUMBER_FIRST)
    conflicts = by_document.agg(
        (F.min(booking) != F.max(booking)).alias("differ")
    ).where("differ")
    return (
        join_lookup(deliveries, conflicts, DOCUMENT_KEY_NUMBER_FIRST, "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_distinct(*key_columns.values()).alias("bookings"),
            *(
                count_distinct(column).alias(name)
                for name, column in key_columns.items()
            ),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
