"""Reports maintained incrementally from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from strongroom.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, or_zero, total
from strongroom.mart.report import REPORT_KEY, aggregate_by_report_key
from strongroom.mart.snapshots import REPORT_SNAPSHOT
from strongroom.ods.users import CURRENT_USER, changed_users, start_current_users
from strongroom.operators.joins import join_lookup
from strongroom.sources.payments import (
    ARRIVAL_ORDER,
    PAY_KEY,
    current,
    get_current_payments,
)
from strongroom.sources.schemas import PAYMENT_SCHEMA
from strongroom.sources.users import SEGMENT_COLUMNS, get_user_profiles
from strongroom.storage.batches import Batch, merge, upsert
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.streaming.running import batch_writer

# Changelog with one row per payment insert or update, including the resulting report deltas.
POSTING = Table(
    "report_posting",
    {
        **{name: PAYMENT_SCHEMA[name] for name in PAY_KEY},
        "received_at": "timestamp_ntz",
        "pay_date": "date",
        "sum": AMOUNT_TYPE,
        "payments_change": "int",
        "sum_change": "decimal(19,2)",
        "batch_no": "bigint",
        "billing_year": "int",
    },
    "billing_year",
)
LIVE_REPORT = Table(
    "report_live",
    {
        **{
            name: REPORT_SNAPSHOT.columns[name]
            for name in REPORT_KEY
            if name != "billing_year"
        },
        "payments": "bigint",
        "payment_sum": TOTAL_TYPE,
        "batch_no": "bigint",
        "billing_year": "int",
    },
    "billing_year",
)
SEGMENT_COUNT = Table(
    "user_segment_count",
    {
        **dict.fromkeys(SEGMENT_COLUMNS, "string"),
        **dict.fromkeys(["users", "vip_users", "batch_no"], "bigint"),
        "shard": "int",
    },
    "shard",
)
_COUNT_KEY = (*SEGMENT_COLUMNS, "shard")


def live_report_job(
    warehouse: Warehouse, feed: DataFrame, master_data: DataFrame
) -> DataStreamWriter:
    """Maintain `LIVE_REPORT`: the payment report based on the latest version of each payment."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        update_report(warehouse, batch_df, master_data, batch_no)

    return batch_writer(warehouse, LIVE_REPORT.name, feed, process_batch)


def update_report(
    warehouse: Warehouse, payments_df: DataFrame, master_data: DataFrame, batch_no: int
) -> None:
    """Update the report incrementally, aggregating only the batch's deltas."""
    post_payments(warehouse, payments_df, batch_no)
    apply_postings(warehouse, get_user_profiles(master_data), batch_no)


def post_payments(warehouse: Warehouse, payments_df: DataFrame, batch_no: int) -> None:
    """Append a posting for each new or corrected payment in the batch."""
    batch = Batch.of(get_current_payments(payments_df), POSTING)
    arrival_order = struct(*ARRIVAL_ORDER)
    existing_df = current(batch.near(warehouse.read(POSTING, batch.slices), PAY_KEY))
    joined_df = batch.rows.join(
        existing_df.select(*PAY_KEY, arrival_order.alias("held")), list(PAY_KEY), "left"
    )
    postings_df = joined_df.where(
        isnull("held") | (arrival_order > col("held"))
    ).withColumns(
        {
            "payments_change": isnull("held").cast("int"),
            "sum_change": or_zero("sum") - or_zero("held.sum"),
            "batch_no": lit(batch_no).cast("bigint"),
        }
    )
    warehouse.append(POSTING, postings_df)


def apply_postings(warehouse: Warehouse, users: DataFrame, batch_no: int) -> None:
    """Merge a batch's postings into the report. Each row tracks its last batch for idempotency."""
    is_current_batch = col("batch_no") == batch_no
    deltas_df = aggregate_by_report_key(
        warehouse.read(POSTING).where(is_current_batch),
        users,
        payments=col("payments_change"),
        payment_sum=col("sum_change"),
    )
    applied_df = warehouse.read(LIVE_REPORT).where(is_current_batch).select(*REPORT_KEY)
    pending_df = join_lookup(deltas_df, applied_df, REPORT_KEY, "left_anti")
    pending_df = pending_df.withColumn("batch_no", lit(batch_no).cast("bigint"))
    merge(warehouse, LIVE_REPORT, pending_df, REPORT_KEY, _aggregate_report_totals)


def user_segments_job(
    warehouse: Warehouse, changes: DataFrame, master_data: DataFrame
) -> DataStreamWriter:
    """Maintain `CURRENT_USER` and `SEGMENT_COUNT`, bootstrapping them from the master data.

    After one initial full count, the counts are updated incrementally from the changes this job
    applies, so it must be the only writer to `CURRENT_USER`.
    """
    start_current_users(warehouse, master_data)
    if not warehouse.slices(SEGMENT_COUNT):
        warehouse.replace(
            SEGMENT_COUNT,
            _aggregate_segment_counts(
                _build_count_deltas(warehouse.read(CURRENT_USER), 1, -1)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        apply_user_changes(warehouse, batch_df, batch_no)

    return batch_writer(warehouse, SEGMENT_COUNT.name, changes, process_batch)


def apply_user_changes(warehouse: Warehouse, changes: DataFrame, batch_no: int) -> None:
    """Update the segment counts for a batch of user changes, then upsert the users.

    Each count tracks its last batch to avoid double counting, and users already upserted produce no
    deltas, so the batch is safe to retry after a failure at any point.
    """
    merge_spec = CURRENT_USER.fold
    batch = Batch.of(merge_spec.apply(changed_users(changes)), CURRENT_USER)
    existing_df = batch.near(
        warehouse.read_unfolded(CURRENT_USER, batch.slices), ["id"]
    )
    before_df = merge_spec.apply(existing_df.join(batch.rows, "id", "left_semi"))
    after_df = merge_spec.apply(before_df.unionByName(batch.rows))
    deltas_df = _aggregate_segment_counts(
        _build_count_deltas(before_df, -1, batch_no).union(
            _build_count_deltas(after_df, 1, batch_no)
        )
    )
    applied_df = (
        warehouse.read(SEGMENT_COUNT)
        .where(col("batch_no") == batch_no)
        .select(*_COUNT_KEY)
    )
    pending_df = join_lookup(
        deltas_df.where("users != 0 or vip_users != 0"),
        applied_df,
        _COUNT_KEY,
        "left_anti",
    )
    merge(warehouse, SEGMENT_COUNT, pending_df, _COUNT_KEY, _aggregate_segment_counts)
    upsert(warehouse, CURRENT_USER, batch.rows)


def get_segment_counts(warehouse: Warehouse) -> DataFrame:
    """Return user and VIP user counts per segment, summed across all shards."""
    grouped = warehouse.read(SEGMENT_COUNT).where("users > 0").groupBy(*SEGMENT_COLUMNS)
    return grouped.agg(
        F.sum("users").alias("users"), F.sum("vip_users").alias("vip_users")
    )


def _build_count_deltas(users: DataFrame, sign: int, batch_no: int) -> DataFrame:
    """Return a count increment for each non-deleted user, or a decrement if `sign` is negative."""
    return users.where(~col("is_deleted")).select(
        *_COUNT_KEY,
        lit(sign).alias("users"),
        when(col("is_vip"), sign).otherwise(0).alias("vip_users"),
        lit(batch_no).cast("bigint").alias("batch_no"),
    )


def _aggregate_segment_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("users", "vip_users")]
    return counts.groupBy(*_COUNT_KEY).agg(*sums, F.max("batch_no").alias("batch_no"))


def _aggregate_report_totals(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*REPORT_KEY).agg(
        F.sum("payments").alias("payments"),
        total("payment_sum").alias("payment_sum"),
        F.max("batch_no").alias("batch_no"),
    )
