"""Aggregation helpers for monetary amounts. Amounts stay decimal; only ratios are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount or count to 0."""
    return coalesce(amount, lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if the divisor is null or 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))
