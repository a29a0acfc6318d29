"""Date and billing period parsing. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, month, trim, when

from strongroom.functions.text import matches

# Pay dates use the format yyyy-MM-dd; billing periods use yyyy-MM or yyyy-M.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
PERIOD_PATTERN = r"\d{4}-(?:0?[1-9]|1[0-2])"


def real_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid calendar date."""
    text = trim(text)
    return when(matches(text, DATE_PATTERN), text.try_cast("date"))


def is_period(text: Column | str) -> Column:
    """Check whether the text is a valid billing period."""
    return matches(trim(text), PERIOD_PATTERN)


def period_month(text: Column | str) -> Column:
    """Return the first day of a billing period. '2019-5' and '2019-05' are equivalent."""
    return when(is_period(text), trim(text).try_cast("date"))


def period_year(text: Column | str) -> Column:
    """Extract the year from a billing period."""
    return F.year(period_month(text))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + month(date_col) - 1


def load_timestamp(year: Column | int) -> Column:
    """Return the load timestamp for a run year: 1 January 00:00 of that year."""
    return _year_start(year).cast("timestamp_ntz")


def in_years(date_col: Column | str, years: Collection[int]) -> Column:
    """Check whether a date or timestamp falls in one of the given years.

    Consecutive years use a half-open range predicate, which allows Parquet row group skipping.
    """
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    if not years or len(set(years)) <= max(years) - min(years):
        return F.year(date_col).isin(list(years))
    return (date_col >= _year_start(min(years))) & (
        date_col < _year_start(max(years) + 1)
    )


def _year_start(year: Column | int) -> Column:
    return make_date(lit(year), lit(1), lit(1))
