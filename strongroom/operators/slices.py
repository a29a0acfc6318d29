"""Filter and replace rows by calendar year, the granularity of warehouse loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from strongroom.functions.dates import in_years, real_date


def filter_by_years(df: DataFrame, date_col: str, years: Collection[int]) -> DataFrame:
    """Return the rows whose date, timestamp or date string falls in one of `years`."""
    if not _is_string_column(df, date_col):
        return df.where(in_years(date_col, years))
    if len(years) == 1:
        # Date parsing cannot be pushed down, but Parquet skips row groups whose dictionary has no
        # value containing this substring.
        df = df.where(col(date_col).contains(f"{min(years):04}-"))
    return df.where(year(real_date(date_col)).isin(list(years)))


def exclude_years(df: DataFrame, date_col: str, years: Collection[int]) -> DataFrame:
    """Return the rows that `filter_by_years` drops, including those with null or invalid dates."""
    return df.where(~year_of(df, date_col).isin(list(years)).eqNullSafe(True))


def replace_years(
    target: DataFrame, source: DataFrame, date_col: str, years: Collection[int]
) -> DataFrame:
    """Replace the `target` rows in `years` with those from `source`, matching columns by name."""
    return exclude_years(target, date_col, years).unionByName(
        filter_by_years(source, date_col, years)
    )


def year_of(df: DataFrame, date_col: str) -> Column:
    """Extract the year from a date, timestamp or date string; null if it cannot be parsed."""
    return year(real_date(date_col) if _is_string_column(df, date_col) else date_col)


def filter_loaded_as_of(df: DataFrame, as_of: Column) -> DataFrame:
    """Return the rows loaded at or before `as_of`, the point-in-time view for a run at that time."""
    return df.where(col("load_date") <= as_of)


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"
