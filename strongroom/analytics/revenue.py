"""Revenue analytics by payer attribute. All functions take current payments and user profiles.

Payments are pre-aggregated per user, which also reduces distinct payer counts to row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    last_day,
    row_number,
)

from strongroom.functions.amounts import safe_divide, total, sum_or_zero
from strongroom.operators.rows import drop_null_rows, first_matching_label
from strongroom.sources.payments import filter_positive_payments

# Inclusive upper bound of each bucket, in days after the end of the billing month.
AGING_BUCKETS = {"on_time": 0, "1-30": 30, "31-60": 60, "61-90": 90}
LAST_AGING_BUCKET = "over_90"


def compute_district_growth(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute yearly revenue, revenue per payer, share and year-over-year growth per district."""
    districts = _aggregate_yearly_payer_totals(payments, users).groupBy(
        "district", "billing_year"
    )
    districts = districts.agg(
        total("payment_sum").alias("revenue"), count("*").alias("payers")
    )
    revenue = col("revenue")
    year_window = Window.partitionBy("billing_year")
    prior_year_window = (
        Window.partitionBy("district").orderBy("billing_year").rangeBetween(-1, -1)
    )
    return districts.withColumns(
        {
            "revenue_per_payer": safe_divide(revenue, col("payers")),
            "year_share": safe_divide(revenue, F.sum(revenue).over(year_window)),
            "growth_factor": safe_divide(
                revenue, F.sum(revenue).over(prior_year_window)
            ),
        }
    )


def compute_cohort_retention(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention per registration cohort and billing year, based on positive payments."""
    users = drop_null_rows(users, ["registration_year"])
    # One row per year, so the broadcast size does not grow with data volume.
    cohorts = broadcast(
        users.groupBy("registration_year").agg(count("*").alias("cohort_size"))
    )
    group_cols = ["registration_year", "billing_year"]
    return (
        _aggregate_yearly_payer_totals(filter_positive_payments(payments), users)
        .groupBy(*group_cols)
        .agg(count("*").alias("payers"), total("payment_sum").alias("revenue"))
        .join(cohorts, "registration_year")
        .withColumn("retention", safe_divide(col("payers"), col("cohort_size")))
        .select(*group_cols, "cohort_size", "payers", "retention", "revenue")
    )


def get_top_payers(payments: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` payers by total amount per district and billing year.

    Ties are broken by the lower user id. Spark applies the rank limit within each task before the
    shuffle, so large districts do not cause skew.
    """
    rank_window = Window.partitionBy("billing_year", "district")
    return (
        _aggregate_yearly_payer_totals(payments, users)
        .withColumn(
            "place",
            row_number().over(rank_window.orderBy(desc("payment_sum"), "user_id")),
        )
        .where(col("place") <= top_n)
        .select("billing_year", "district", "place", "user_id", "is_vip", "payment_sum")
    )


def compute_delay_aging(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate positive payments into aging buckets per billing year and billing mode."""
    delay_days = datediff("pay_date", last_day("billing_month"))
    bucket_conditions = {
        name: delay_days <= max_days for name, max_days in AGING_BUCKETS.items()
    }
    bucket_totals = (
        filter_positive_payments(payments)
        .withColumn(
            "bucket",
            first_matching_label(bucket_conditions, otherwise=LAST_AGING_BUCKET),
        )
        .groupBy("user_id", "billing_year", "bucket")
        .agg(count("*").alias("payments"), F.sum("sum").alias("sum"))
        .join(users, "user_id", "left")
        .groupBy("billing_year", "billing_mode", "bucket")
        .agg(F.sum("payments").alias("payments"), total("sum").alias("payment_sum"))
    )
    year_mode_total = F.sum("payment_sum").over(
        Window.partitionBy("billing_year", "billing_mode")
    )
    return bucket_totals.withColumn(
        "share", safe_divide(col("payment_sum"), year_mode_total)
    )


def _aggregate_yearly_payer_totals(payments: DataFrame, users: DataFrame) -> DataFrame:
    per_user = payments.groupBy("user_id", "billing_year")
    return per_user.agg(sum_or_zero("sum").alias("payment_sum")).join(users, "user_id")
