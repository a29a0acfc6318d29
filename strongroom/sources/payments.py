"""Cleaning, filtering and deduplication of the payment feed.

A *delivery* is a row of the feed. Deliveries with the same *pay key* refer to the same payment.
Each distinct date and amount delivered for a pay key is a *version*, and the most recently received
version is the *current* one.

Rows are filtered on their raw text before cleaning. A filter on a cleaned column would be pushed
down below the cleaning projection, and Spark would clean every row twice.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, year

from strongroom.functions.dates import is_period, real_date
from strongroom.functions.text import clean_text, has_text
from strongroom.operators.latest import get_latest_records
from strongroom.operators.rows import all_of
from strongroom.operators.slices import filter_by_years

DOCUMENT_KEY = ("pay_doc_type", "pay_doc_num")
PAY_KEY = ("user_id", "account", *DOCUMENT_KEY, "billing_period")
VERSION_COLUMNS = ("pay_date", "sum")
ARRIVAL_ORDER = ("received_at", *VERSION_COLUMNS)

# Spark sorts by a prefix of the first column, so leading with the highest cardinality is fastest.
DOCUMENT_KEY_NUMBER_FIRST = ("pay_doc_num", "pay_doc_type")
PAY_KEY_NUMBER_FIRST = (
    "pay_doc_num",
    "user_id",
    "pay_doc_type",
    "account",
    "billing_period",
)

_TEXT_COLUMNS = ("pay_doc_type", "account", "phone", "billing_period")


def has_values(columns: Sequence[str]) -> Column:
    """Check that all `columns` are non-null, treating blank text as missing."""
    return all_of(
        (has_text if name in _TEXT_COLUMNS else isnotnull)(name) for name in columns
    )


def clean_deliveries(feed: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Normalize text columns and parse `pay_date` as a date, or null if it is invalid.

    Rows with a null or blank value in any of the `having` columns are dropped.
    """
    return _with_clean_text(feed, having).withColumn("pay_date", real_date("pay_date"))


def get_dated_deliveries(
    feed: DataFrame, years: Collection[int] | None = None, having: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned deliveries with a valid pay date, optionally restricted to `years`."""
    if years is None:
        feed = feed.where(real_date("pay_date").isNotNull())
    else:
        feed = filter_by_years(feed, "pay_date", years)
    return _with_clean_text(feed, having).withColumn(
        "pay_date", col("pay_date").try_cast("date")
    )


def get_keyed_deliveries(
    feed: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Return cleaned deliveries with a valid pay date and a complete pay key."""
    return get_dated_deliveries(feed, years, having=PAY_KEY)


def get_billed_deliveries(
    feed: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Return the rows of `get_keyed_deliveries` whose billing period is a valid month."""
    return get_keyed_deliveries(feed.where(is_period("billing_period")), years)


def versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries to one row per pay key, date and amount."""
    return deliveries.select(*PAY_KEY, *VERSION_COLUMNS).distinct()


def current(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per pay key, breaking ties by later pay date, then larger sum."""
    df = deliveries.select(*PAY_KEY, *ARRIVAL_ORDER)
    return get_latest_records(df, PAY_KEY_NUMBER_FIRST, ARRIVAL_ORDER)


def with_billing_dates(payments: DataFrame) -> DataFrame:
    """Add `billing_month` and `billing_year` to payments with a valid billing period.

    These may differ from the month and year of the pay date.
    """
    month = col("billing_period").try_cast("date")
    return payments.withColumns({"billing_month": month, "billing_year": year(month)})


def get_reported_versions(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Return all versions the vault reports once `years` are loaded, including superseded ones."""
    return with_billing_dates(versions(get_billed_deliveries(feed, years)))


def get_current_payments(feed: DataFrame) -> DataFrame:
    """Return the current version of each payment in `get_billed_deliveries`, across all years."""
    return with_billing_dates(current(get_billed_deliveries(feed)))


def filter_positive_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive amount, excluding refunds and zero or null amounts."""
    return payments.where(col("sum") > 0)


def _with_clean_text(feed: DataFrame, having: Sequence[str]) -> DataFrame:
    df = feed.where(has_values(having)) if having else feed
    return df.withColumns({name: clean_text(name) for name in _TEXT_COLUMNS})
