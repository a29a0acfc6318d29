"""Streaming jobs that store payments, track daily intake and reconcile against the legacy feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from strongroom.functions.amounts import TOTAL_TYPE, sum_or_zero
from strongroom.ods.payments import with_pay_year
from strongroom.operators.latest import MergeSpec, get_latest_records
from strongroom.operators.ordered import OrderedGroups
from strongroom.operators.rows import union_all
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_NUMBER_FIRST,
    clean_deliveries,
)
from strongroom.sources.schemas import PAYMENT_SCHEMA
from strongroom.storage.batches import Batch, append_new, merge, upsert
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.streaming.running import batch_writer

LATE_AFTER_DAYS = 30
MATCH_WINDOW = timedelta(hours=168)

_DAY_KEY = ("received_date", "pay_doc_type")
_MATCH_KEY = (*DOCUMENT_KEY, "legacy_received_at")
_DOCUMENT_COLUMNS = {name: PAYMENT_SCHEMA[name] for name in DOCUMENT_KEY}

DISTINCT_PAYMENT = Table(
    "ods_payment_distinct", {**PAYMENT_SCHEMA, "pay_year": "int"}, "pay_year"
)
DAILY_INTAKE = Table(
    "daily_intake",
    {
        "received_date": "date",
        "pay_doc_type": "string",
        "row_count": "bigint",
        "payment_sum": TOTAL_TYPE,
        "undated_rows": "bigint",
        "late_rows": "bigint",
        "received_year": "int",
    },
    "received_year",
)
MAIN_ARRIVAL = Table(
    "feed_match_arrival",
    {**_DOCUMENT_COLUMNS, "received_at": "timestamp_ntz", "received_year": "int"},
    "received_year",
)
FEED_MATCH = Table(
    "feed_match",
    {
        **_DOCUMENT_COLUMNS,
        "legacy_received_at": "timestamp_ntz",
        "main_received_at": "timestamp_ntz",
        "received_year": "int",
    },
    "received_year",
    fold=MergeSpec([*_MATCH_KEY, "received_year"], minima=["main_received_at"]),
)


def distinct_payments_job(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Deduplicate deliveries into `DISTINCT_PAYMENT`, regardless of how late duplicates arrive."""
    return batch_writer(
        warehouse,
        DISTINCT_PAYMENT.name,
        feed,
        lambda batch_df, _: append_new_payments(warehouse, batch_df),
    )


def append_new_payments(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append new deliveries, scanning only their `pay_year` partitions for duplicates."""
    append_new(
        warehouse, DISTINCT_PAYMENT, with_pay_year(deliveries), list(PAYMENT_SCHEMA)
    )


def daily_intake_job(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Aggregate deliveries by received date and document type into `DAILY_INTAKE`.

    State grows with the number of days rather than feed volume, so it fits in the state store.
    """
    daily_groups = clean_deliveries(feed).groupBy(
        to_date("received_at").alias("received_date"), "pay_doc_type"
    )
    metrics_df = daily_groups.agg(
        count("*").alias("row_count"),
        sum_or_zero("sum").alias("payment_sum"),
        count_if(isnull("pay_date")).alias("undated_rows"),
        count_if(datediff("received_at", "pay_date") > LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    ).withColumn("received_year", F.year("received_date"))

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        return get_latest_records(df, _DAY_KEY, ["row_count"]).repartition(
            "received_year"
        )

    def merge_batch(updates_df: DataFrame, _: int) -> None:
        merge(warehouse, DAILY_INTAKE, updates_df, _DAY_KEY, get_latest_metrics)

    return batch_writer(
        warehouse, DAILY_INTAKE.name, metrics_df, merge_batch
    ).outputMode("update")


def feed_match_job(
    warehouse: Warehouse, feed: DataFrame, legacy_feed: DataFrame
) -> DataStreamWriter:
    """Record each legacy delivery in `FEED_MATCH` with its main feed arrival time, if any.

    A stream-stream outer join would emit unmatched rows only after the watermark passes, and would
    drop late data. This job writes unmatched rows immediately and updates them when a match arrives.
    """
    arrivals_df = union_arrivals(feed, legacy_feed)
    return batch_writer(
        warehouse,
        FEED_MATCH.name,
        arrivals_df,
        lambda batch_df, _: match_arrivals(warehouse, batch_df),
    )


def union_arrivals(feed: DataFrame, legacy_feed: DataFrame) -> DataFrame:
    """Union document arrivals from both feeds, flagging legacy rows with `is_legacy`."""
    combined_df = union_all(
        df.withColumn("is_legacy", lit(df is legacy_feed)) for df in (feed, legacy_feed)
    )
    year = F.year("received_at").alias("received_year")
    return clean_deliveries(combined_df, having=DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "received_at", "is_legacy", year
    )


def match_arrivals(warehouse: Warehouse, new_arrivals: DataFrame) -> None:
    """Match a batch from `union_arrivals` against itself and stored arrivals by document key.

    Duplicate arrivals do not affect matches, so they are not deduplicated. New and improved
    matches are appended without rewriting existing files.
    """
    batch = Batch.of(new_arrivals, MAIN_ARRIVAL)
    if not batch.size:
        return
    warehouse.append(MAIN_ARRIVAL, batch.rows.where("not is_legacy"))

    years = {year + offset for year in batch.slices for offset in (-1, 0, 1)}
    existing_df = FEED_MATCH.fold.apply(
        batch.near(warehouse.read_unfolded(FEED_MATCH, years), DOCUMENT_KEY)
    )
    new_legacy_df = batch.rows.where("is_legacy").withColumnRenamed(
        "received_at", "legacy_received_at"
    )
    legacy_batch = Batch.of(union_all([new_legacy_df, existing_df]))
    main_df = legacy_batch.near(warehouse.read(MAIN_ARRIVAL, years), DOCUMENT_KEY)
    matches_df = _with_first_match(
        legacy_batch.rows, main_df.select(*DOCUMENT_KEY, "received_at")
    )

    earliest_match = least("match", "main_received_at")
    updates_df = matches_df.where(
        col("is_legacy") | ~earliest_match.eqNullSafe(col("main_received_at"))
    )
    upsert(
        warehouse, FEED_MATCH, updates_df.withColumn("main_received_at", earliest_match)
    )


def _with_first_match(legacy: DataFrame, main: DataFrame) -> DataFrame:
    """Add `match`, the same document's earliest arrival in `main` within +/- `MATCH_WINDOW`.

    Both inputs are unioned and sorted by time, with each legacy delivery placed at the start of
    its window so that the next main arrival is its candidate match. A document with many
    deliveries therefore needs only a sort rather than a many-to-many join.
    """
    legacy_received_at = col("legacy_received_at")
    timeline_df = union_all([legacy, main]).withColumn(
        "at", coalesce("received_at", legacy_received_at - lit(MATCH_WINDOW))
    )
    document_groups = OrderedGroups.of(
        timeline_df, DOCUMENT_KEY_NUMBER_FIRST, ["at", "received_at"], may_fold=True
    )
    candidates_df = document_groups.with_next("match", col("received_at")).rows.where(
        legacy_received_at.isNotNull()
    )
    is_within_window = col("match") <= legacy_received_at + lit(MATCH_WINDOW)
    return candidates_df.withColumn("match", when(is_within_window, col("match")))
