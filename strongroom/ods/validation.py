"""Pre-load validation of the payment feed, so invalid rows are reported, not silently dropped."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_replace, when, year

from strongroom.functions.dates import is_period, real_date
from strongroom.functions.text import has_text
from strongroom.sources.payments import PAY_KEY, has_values
from strongroom.sources.schemas import DELIVERY_SCHEMA
from strongroom.sources.tables import enforce_schema
from strongroom.storage.warehouse import Table, Warehouse

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# (pattern, replacement) pairs for unambiguous non-standard formats such as 31.12.2019 and 05/2019.
_DOTTED_DATE = (r"\A *(\d\d)\.(\d\d)\.(\d{4}) *\z", "$3-$2-$1")
_SLASHED_PERIOD = (r"\A *(\d\d?)/(\d{4}) *\z", "$2-$1")

CHECKED_PAYMENT = Table(
    "stg_payment_checked",
    {**DELIVERY_SCHEMA, "reasons": "string", "verdict": "string"},
    "verdict",
)


def with_rejection_reasons(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Add a `reasons` column listing why a row cannot be loaded for `years`, empty if it is valid."""
    pay_year = year(real_date("pay_date"))
    rejection_rules = {
        "missing_key": ~has_values(PAY_KEY).eqNullSafe(True),
        "bad_date": pay_year.isNull(),
        "no_run": ~pay_year.isin(list(years)),
        "bad_period": has_text("billing_period") & ~is_period("billing_period"),
    }
    reasons = [when(condition, reason) for reason, condition in rejection_rules.items()]
    return feed.withColumn("reasons", concat_ws(",", *reasons))


def validate_feed(
    warehouse: Warehouse, feed: DataFrame, years: Collection[int]
) -> None:
    """Split the feed into `ACCEPTED` and `QUARANTINED` partitions in a single pass.

    Raises `SchemaMismatchError` before reading any rows if a column is missing or has a wrong type.
    """
    checked_df = with_rejection_reasons(
        enforce_schema(feed, DELIVERY_SCHEMA, "payment feed"), years
    )
    verdict = when(col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    warehouse.replace(CHECKED_PAYMENT, checked_df.withColumn("verdict", verdict))


def repair_date_formats(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Normalize and return rows with a valid pay date or billing period in a non-standard format.

    The original values are kept in `delivered_pay_date` and `delivered_billing_period`. Rows with
    no remaining `reasons` can be resubmitted to staging as is.
    """
    normalized_date = regexp_replace("pay_date", *_DOTTED_DATE)
    normalized_period = regexp_replace("billing_period", *_SLASHED_PERIOD)
    can_repair_date = (
        col("pay_date").contains(".") & real_date(normalized_date).isNotNull()
    )
    can_repair_period = col("billing_period").contains("/") & is_period(
        normalized_period
    )
    repaired_df = feed.where(can_repair_date | can_repair_period).withColumns(
        {
            "pay_date": when(can_repair_date, normalized_date).otherwise(
                col("pay_date")
            ),
            "billing_period": when(can_repair_period, normalized_period).otherwise(
                col("billing_period")
            ),
            "delivered_pay_date": col("pay_date"),
            "delivered_billing_period": col("billing_period"),
        }
    )
    return with_rejection_reasons(repaired_df, years)
