"""Forecast next year's monthly revenue for each district.

Individual districts are too noisy to estimate trend or seasonality, so both are fitted on the total
across districts. Only each district's share of that total is estimated separately. Outliers are
always clipped, because one amount with a missing decimal point can double a month's revenue.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    greatest,
    least,
    lit,
    make_date,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from strongroom.functions.amounts import TOTAL_TYPE, or_zero, sum_or_zero
from strongroom.functions.dates import month_index
from strongroom.operators.rows import drop_null_rows
from strongroom.runs import payment_years_until
from strongroom.sources.payments import get_keyed_deliveries, versions
from strongroom.storage.scratch import materialize

# All past years contribute to the seasonal trend, each with this weight relative to the next year.
_YEARLY_DECAY = 0.6

# Half-life of the exponential weights applied to a district's monthly shares.
_HALF_LIFE_MONTHS = 4
# Monthly shares are capped at this multiple of the district's third-highest share.
_PEAK_FACTOR = 1.25


def compute_monthly_revenue(
    feed: DataFrame, users: DataFrame, years: range
) -> DataFrame:
    """Sum revenue (`takings`) by district and payment `month`, indexed from the start of `years`."""
    month = (month_index("pay_date") - 12 * years.start).alias("month")
    per_user = (
        versions(get_keyed_deliveries(feed, years))
        .groupBy("user_id", month)
        .agg(F.sum("sum").alias("sum"))
    )
    districts = per_user.join(drop_null_rows(users, ["district"]), "user_id").groupBy(
        "district", "month"
    )
    return districts.agg(sum_or_zero("sum").alias("takings"))


def fit_seasonal_trend(revenue: np.ndarray) -> np.ndarray:
    """Fit a linear trend with multiplicative seasonality to whole years and extend it one year."""
    by_year = revenue.reshape(-1, 12)
    months = np.arange(revenue.size + 12)
    slope = (
        _weighted_winsorized_mean(np.diff(by_year, axis=0)) / 12
        if len(by_year) > 1
        else 0.0
    )
    trend = slope * months + _weighted_winsorized_mean(
        by_year - slope * months[: revenue.size].reshape(-1, 12)
    )
    trend = np.maximum(trend, max(0.05 * np.abs(revenue).mean(), 0.01))
    seasonality = np.clip(
        _weighted_winsorized_mean(
            by_year / trend[: revenue.size].reshape(-1, 12), axis=0
        ),
        0.25,
        4,
    )
    return trend * np.tile(seasonality, len(by_year) + 1)


def _weighted_winsorized_mean(
    by_year: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Average values clipped to the 20th-80th percentiles, weighting later years (rows) more."""
    weights = _YEARLY_DECAY ** np.arange(len(by_year))[::-1, None] * np.ones_like(
        by_year
    )
    low, high = np.quantile(by_year, [0.2, 0.8], axis, method="nearest")
    return np.average(by_year.clip(low, high), axis, weights)


def forecast_district_revenue(
    feed: DataFrame, users: DataFrame, year: int
) -> DataFrame:
    """Forecast all twelve months of `year` for each district with revenue in the previous year.

    Rows dated in `year` or later are not read.
    """
    history_years = payment_years_until(year - 1)
    revenue = materialize(compute_monthly_revenue(feed, users, history_years))
    # Safe to collect: one row per month, regardless of the number of districts and payments.
    totals = dict(
        revenue.groupBy("month").agg(F.sum("takings").cast("double")).collect()
    )
    seasonal_trend = fit_seasonal_trend(
        np.array([totals.get(month, 0.0) for month in range(12 * len(history_years))])
    )

    last_year_months = range(12 * len(history_years))[-12:]
    month_columns = [
        F.max(when(col("month") == month, col("takings"))) for month in last_year_months
    ]
    last_year_fitted = lit(seasonal_trend[-24:-12].tolist())
    districts = (
        revenue.where(col("month") >= last_year_months.start)
        .groupBy("district")
        .agg(array(*map(or_zero, month_columns)).alias("last_year"))
        .withColumn(
            "shares",
            zip_with(
                "last_year", last_year_fitted, lambda amount, total: amount / total
            ),
        )
    )

    weights = 0.5 ** (np.arange(11, -1, -1) / _HALF_LIFE_MONTHS)
    share_cap = sort_array("shares", asc=False)[2] * _PEAK_FACTOR
    weighted_shares = zip_with(
        "shares",
        lit((weights / weights.sum()).tolist()),
        lambda share, weight: greatest(least(share, share_cap), lit(0.0)) * weight,
    )
    share = aggregate(weighted_shares, lit(0.0), lambda acc, x: acc + x)
    district_months = districts.select(
        "district",
        share.alias("share"),
        posexplode("last_year").alias("month", "last_year_sum"),
    )
    return district_months.select(
        "district",
        make_date(lit(year), col("month") + 1, lit(1)).alias("pay_month"),
        col("last_year_sum").cast(TOTAL_TYPE),
        (col("share") * get(lit(seasonal_trend[-12:].tolist()), "month")).alias(
            "forecast_sum"
        ),
    )
