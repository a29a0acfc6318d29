"""Account-level payment analytics.

All functions except `group_payers_by_shared_account` take current payments. Windows in this module
run over one row per account and month, so partition size is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    struct,
)

from strongroom.functions.amounts import sum_or_zero
from strongroom.functions.dates import month_index
from strongroom.operators.graphs import connected_components
from strongroom.operators.joins import join_lookup
from strongroom.operators.ordered import OrderedGroups
from strongroom.operators.ranks import compute_lower_medians
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    PAY_KEY,
    VERSION_COLUMNS,
    clean_deliveries,
    filter_positive_payments,
)
from strongroom.storage.scratch import as_table


def build_monthly_statements(payments: DataFrame) -> DataFrame:
    """Compute monthly, running and trailing 12-month totals per account and billing month."""
    group_cols = ["account", "billing_month"]
    per_payer = payments.groupBy(*group_cols, "user_id")
    monthly_totals = (
        per_payer.agg(count("*").alias("payments"), F.sum("sum").alias("sum"))
        .groupBy(*group_cols)
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("payers"),
            sum_or_zero("sum").alias("month_sum"),
        )
    )
    account_window = Window.partitionBy("account").orderBy("month_no")
    return monthly_totals.withColumn("month_no", month_index("billing_month")).select(
        *monthly_totals.columns,
        F.sum("month_sum").over(account_window).alias("running_sum"),
        F.sum("month_sum")
        .over(account_window.rangeBetween(-11, 0))
        .alias("trailing_sum"),
    )


def find_unpaid_gaps(payments: DataFrame) -> DataFrame:
    """Find gaps between each account's paid months. A fully refunded month counts as unpaid."""
    monthly_totals = payments.groupBy("account", "billing_month").agg(
        F.sum("sum").alias("sum")
    )
    account_window = Window.partitionBy("account").orderBy("billing_month")
    return (
        filter_positive_payments(monthly_totals)
        .withColumn("paid_before", lag("billing_month").over(account_window))
        .select(
            "account",
            add_months("paid_before", 1).alias("first_month"),
            add_months("billing_month", -1).alias("last_month"),
            (month_index("billing_month") - month_index("paid_before") - 1).alias(
                "months"
            ),
        )
        .where(col("months") > 0)
    )


def find_duplicate_payments(
    payments: DataFrame, within_days: int = 3, sized_by: DataFrame | None = None
) -> DataFrame:
    """Find payments with the same user, account, period and amount at most `within_days` apart.

    Each payment is compared only with the previous match. See `OrderedGroups.of` for `sized_by`.
    """
    match_cols = ["user_id", "account", "billing_period", "sum"]
    order_cols = ["pay_date", *DOCUMENT_KEY]
    groups = OrderedGroups.of(
        filter_positive_payments(payments).select(*PAY_KEY, *VERSION_COLUMNS),
        match_cols,
        order_cols,
        sized_by,
    )
    return (
        groups.with_previous("earlier", struct(*order_cols))
        .rows.select(
            *PAY_KEY,
            *VERSION_COLUMNS,
            col("earlier.pay_doc_type").alias("earlier_doc_type"),
            col("earlier.pay_doc_num").alias("earlier_doc_num"),
            datediff("pay_date", "earlier.pay_date").alias("days_apart"),
        )
        .where(col("days_apart") <= within_days)
    )


def find_amount_outliers(
    payments: DataFrame,
    factor: int = 10,
    min_payments: int = 5,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Find payments that exceed `factor` times their account's exact median amount.

    Accounts with fewer than `min_payments` positive payments are skipped.
    See `OrderedGroups.of` for `sized_by`.
    """
    payments = filter_positive_payments(payments)
    medians = compute_lower_medians(payments, ["account"], "sum", sized_by).where(
        col("n") >= min_payments
    )
    outliers = join_lookup(payments, medians, ["account"]).where(
        col("sum") > factor * col("median")
    )
    return outliers.select(
        *PAY_KEY,
        *VERSION_COLUMNS,
        col("median").alias("usual_sum"),
        col("n").alias("account_payments"),
    )


def group_payers_by_shared_account(feed: DataFrame) -> DataFrame:
    """Group payers into connected components, linking payers who paid into the same account.

    Each payer gets an edge only to the account's lowest user id, so the number of edges grows
    linearly rather than quadratically with the number of payers per account.
    """
    user_accounts = (
        clean_deliveries(feed, having=["user_id", "account"])
        .select("user_id", "account")
        .distinct()
    )
    first_payers = user_accounts.groupBy("account").agg(
        F.min("user_id").alias("first_payer")
    )
    edges = as_table(
        join_lookup(user_accounts, first_payers, ["account"]).drop("account")
    )

    is_first_payer = col("user_id") == col("first_payer")
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    users = (
        edges.groupBy("user_id")
        .agg(count_if(is_first_payer).alias("accounts"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("accounts").alias("group_accounts"),
    )
    return join_lookup(users, groups, ["component"]).drop("component", "accounts")
