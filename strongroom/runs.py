"""The warehouse load schedule: annual runs that each load one calendar year."""

from __future__ import annotations

from collections.abc import Iterable

USER_YEARS = range(2010, 2021)
PAYMENT_YEARS = range(2013, 2021)
LAST_RUN_YEAR = PAYMENT_YEARS[-1]


def years_until(last_year: int, years: Iterable[int | None]) -> list[int]:
    """Return the non-null `years` up to and including `last_year`."""
    return [year for year in years if year is not None and year <= last_year]


def user_years_until(last_year: int) -> range:
    """Return the registration years loaded once the run for `last_year` completes."""
    return range(USER_YEARS.start, last_year + 1)


def payment_years_until(last_year: int) -> range:
    """Return the pay years loaded once the run for `last_year` completes."""
    return range(PAYMENT_YEARS.start, last_year + 1)
