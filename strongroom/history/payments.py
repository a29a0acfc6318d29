"""Change history of payment dates and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from strongroom.functions.amounts import or_zero
from strongroom.operators.ordered import OrderedGroups
from strongroom.sources.payments import (
    ARRIVAL_ORDER,
    PAY_KEY,
    PAY_KEY_NUMBER_FIRST,
    VERSION_COLUMNS,
    get_keyed_deliveries,
)


def find_corrections(feed: DataFrame) -> DataFrame:
    """Return each change to a payment's date or amount, with a sequence number and old/new values.

    Unchanged redeliveries are excluded. Reverting a correction counts as a new correction.
    """
    deliveries = get_keyed_deliveries(feed).select(*PAY_KEY, *ARRIVAL_ORDER)
    sized_by = feed.select("user_id", "pay_doc_num").dropna()
    changes = (
        OrderedGroups.of(
            deliveries, PAY_KEY_NUMBER_FIRST, ARRIVAL_ORDER, sized_by, may_fold=True
        )
        .where_changed(*VERSION_COLUMNS, previous="old")
        .where(isnotnull("old"))
        .with_row_number("change_no")
    )
    return changes.rows.select(
        *PAY_KEY,
        col("change_no").cast("int"),
        "received_at",
        col("old.pay_date").alias("old_pay_date"),
        col("pay_date").alias("new_pay_date"),
        col("old.sum").alias("old_sum"),
        col("sum").alias("new_sum"),
        (or_zero("sum") - or_zero("old.sum")).alias("sum_change"),
    )
