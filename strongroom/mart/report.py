"""The payment report: payment totals by billing year and payer attributes.

Payments are always pre-aggregated per user before joining the master data. The join then has a few
rows per user instead of one per payment, so high-volume customers do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    to_date,
    when,
)

from strongroom.functions.amounts import TOTAL_TYPE, or_zero, total, sum_or_zero
from strongroom.functions.dates import is_period
from strongroom.functions.hashing import to_hex
from strongroom.operators.joins import join_lookup
from strongroom.operators.latest import get_latest_records
from strongroom.operators.ordered import has_large_group
from strongroom.operators.rows import union_all
from strongroom.runs import payment_years_until, user_years_until
from strongroom.sources import payments
from strongroom.sources.payments import (
    ARRIVAL_ORDER,
    PAY_KEY,
    PAY_KEY_NUMBER_FIRST,
    VERSION_COLUMNS,
)
from strongroom.sources.users import (
    CHANGE_ORDER,
    SEGMENT_COLUMNS,
    USER_STATE_COLUMNS,
    is_deletion,
    get_user_profiles,
)

DIMENSIONS = ("billing_year", *SEGMENT_COLUMNS, "registration_year")
REPORT_KEY = (*DIMENSIONS, "is_vip")


def aggregate_by_report_key(
    df: DataFrame,
    users: DataFrame,
    user_key: str = "user_id",
    keep_unknown: bool = False,
    **measures: Column,
) -> DataFrame:
    """Sum `measures` (amounts or counts) by billing year and user attributes.

    Rows with no matching user are dropped, or grouped under null attributes with `keep_unknown`.
    """
    per_user = df.groupBy(user_key, "billing_year")
    per_user = per_user.agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    enriched = per_user.join(users, user_key, "left" if keep_unknown else "inner")
    return _sum_measures(enriched, REPORT_KEY, list(measures))


def report(feed: DataFrame, master_data: DataFrame, year: int) -> DataFrame:
    """Compute the report as of the run for `year`, directly from the sources.

    Like the vault, it counts every version of a corrected payment.
    """
    versions = payments.get_reported_versions(feed, payment_years_until(year))
    users = get_user_profiles(master_data, user_years_until(year))
    return aggregate_by_report_key(versions, users, payment_sum=col("sum"))


def get_dimension_members(
    feed: DataFrame, master_data: DataFrame, year: int, dimensions: Sequence[str]
) -> DataFrame:
    """Return the distinct values of `dimensions` in `report`, without computing any totals."""
    billed_deliveries = payments.with_billing_dates(
        payments.get_billed_deliveries(feed, payment_years_until(year))
    )
    payers = billed_deliveries.select(
        "user_id", *{"billing_year"} & set(dimensions)
    ).distinct()
    users = get_user_profiles(master_data, user_years_until(year))
    return payers.join(users, "user_id").select(*dimensions).distinct()


def sort_report(df: DataFrame) -> DataFrame:
    """Sort for presentation. Stored snapshots are not sorted."""
    return df.orderBy(*map(asc_nulls_last, REPORT_KEY))


def build_detail(versions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the report's underlying payment versions with their report attributes."""
    enriched = versions.join(users, "user_id")
    return enriched.select(
        *PAY_KEY, "pay_date", col("sum").alias("payment_sum"), *REPORT_KEY
    )


def build_current_report(deliveries: DataFrame, users: DataFrame) -> DataFrame:
    """Report each payment at its current value, given the output of `get_billed_deliveries`.

    `superseded_sum` is the amount that superseded versions add to the all-versions report.
    """
    versions = deliveries.groupBy(*PAY_KEY, *VERSION_COLUMNS).agg(
        F.max("received_at").alias("received_at")
    )
    per_payment = versions.groupBy(*PAY_KEY_NUMBER_FIRST).agg(
        F.max(struct(*ARRIVAL_ORDER))["sum"].alias("current"),
        F.sum("sum").alias("all_versions"),
    )
    return aggregate_by_report_key(
        payments.with_billing_dates(per_payment),
        users,
        payments=lit(1),
        payment_sum=col("current"),
        superseded_sum=or_zero("all_versions") - or_zero("current"),
    )


def build_as_was_report(
    current_payments: DataFrame, master_data: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate current payments by their user's attributes as of the end of the payment date.

    Deletions are ignored, so a deleted user's payments get the last known attributes. Payments and
    changes are first reduced to daily grain, which bounds the size of each user's window partition.
    """
    state = struct(*USER_STATE_COLUMNS).alias("state")
    upserts = changes.where(~is_deletion()).withColumn("day", to_date("changed_at"))
    payments_by_day = current_payments.groupBy(
        "user_id", col("pay_date").alias("day"), "billing_year"
    )
    timeline = union_all(
        [
            get_user_profiles(master_data).select("user_id", state),
            get_latest_records(upserts, ["user_id", "day"], CHANGE_ORDER).select(
                "user_id", "day", state
            ),
            payments_by_day.agg(
                count("*").alias("payments"), F.sum("sum").alias("payment_sum")
            ),
        ]
    )
    as_of_window = Window.partitionBy("user_id").orderBy("day", isnull("state"))
    as_of_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    enriched = (
        timeline.withColumn("state", last("state", ignorenulls=True).over(as_of_window))
        .where(isnotnull("payments") & isnotnull("state"))
        .select("*", "state.*")
    )
    return _sum_measures(
        enriched, ["billing_year", *USER_STATE_COLUMNS], ["payments", "payment_sum"]
    )


def compute_development(deliveries: DataFrame) -> DataFrame:
    """Track each billing year's total by `received_year`, given `get_billed_deliveries` output.

    `new_sum` comes from payments first received in that year, and `corrected_sum` from changes to
    older ones. `known_sum` is the total of current values as of year end. Payments are
    deduplicated to at most one row per year before the window is applied.
    """
    year_columns = ["billing_year", "received_year"]
    received = deliveries.select(
        *PAY_KEY, *ARRIVAL_ORDER, F.year("received_at").alias("received_year")
    )
    year_end_versions = get_latest_records(
        received, [*PAY_KEY_NUMBER_FIRST, "received_year"], ARRIVAL_ORDER
    )
    payment_window = Window.partitionBy(*PAY_KEY_NUMBER_FIRST).orderBy("received_year")
    amount = or_zero("sum")
    is_new = isnull("before")
    yearly_deltas = (
        payments.with_billing_dates(
            year_end_versions.withColumn("before", lag(amount).over(payment_window))
        )
        .groupBy(*year_columns)
        .agg(
            count_if(is_new).alias("new_payments"),
            sum_or_zero(when(is_new, amount)).alias("new_sum"),
            sum_or_zero(amount - col("before")).alias("corrected_sum"),
        )
    )
    cumulative_window = Window.partitionBy("billing_year").orderBy("received_year")
    running_total = F.sum(col("new_sum") + col("corrected_sum")).over(cumulative_window)
    return yearly_deltas.withColumn("known_sum", running_total.cast(TOTAL_TYPE))


def build_cube(versions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute subtotals and exact payer counts for every subset of billing year and user segment.

    `rolled_up` is a bitmask of the rolled-up columns: 8 for the billing year, then 4, 2 and 1.
    Each user has one segment, so payer counts are additive across segments and only the year needs
    a distinct count. That doubles the per-user rows; a plain cube would expand each payment 16x.
    """
    per_year = versions.groupBy("user_id", "billing_year").agg(
        F.sum("sum").alias("sum")
    )
    user_grouping_sets = [["user_id", "billing_year"], ["user_id"]]
    per_user = per_year.groupingSets(user_grouping_sets, "user_id", "billing_year").agg(
        grouping("billing_year").alias("all_years"), F.sum("sum").alias("payment_sum")
    )
    payers = per_user.join(users, "user_id").withColumn("payers", lit(1))
    year_columns = ["all_years", "billing_year"]
    segment_totals = _sum_measures(
        payers, [*year_columns, *SEGMENT_COLUMNS], ["payers", "payment_sum"]
    )
    segment_grouping_sets = [
        [*year_columns, *subset] for subset in _grouping_sets(SEGMENT_COLUMNS)
    ]
    rolled_up = (col("all_years") * 2 ** len(SEGMENT_COLUMNS) + grouping_id()).cast(
        "int"
    )
    return (
        segment_totals.groupingSets(
            segment_grouping_sets, *year_columns, *SEGMENT_COLUMNS
        )
        .agg(
            rolled_up.alias("rolled_up"),
            F.sum("payers").alias("payers"),
            total("payment_sum").alias("payment_sum"),
        )
        .select("rolled_up", "billing_year", *SEGMENT_COLUMNS, "payers", "payment_sum")
    )


def get_vault_payments(link: DataFrame, period_hub: DataFrame) -> DataFrame:
    """Return each `pay_pk` in the pay link with its `user_pk`, billing period and billing year."""
    periods = period_hub.select("billing_period_pk", "billing_period_key")
    periods = periods.withColumnRenamed("billing_period_key", "billing_period")
    # Safe to broadcast at any hub size: 10,000 years have only 210,000 valid period strings.
    valid_periods = broadcast(
        payments.with_billing_dates(periods.where(is_period("billing_period")))
    )
    return link.select("pay_pk", "user_pk", "billing_period_pk").join(
        valid_periods, "billing_period_pk"
    )


def get_vault_users(user_hub: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Return the report attributes of the users in the hub, keyed by `user_pk`."""
    users = staged_users.withColumn("registration_year", F.year("registered_at"))
    return users.join(user_hub, "user_pk", "left_semi").select(
        "user_pk", *REPORT_KEY[1:]
    )


def build_vault_detail(
    link: DataFrame, period_hub: DataFrame, satellite: DataFrame, users: DataFrame
) -> DataFrame:
    """Join each pay satellite row to its report attributes from `get_vault_users`."""
    versions = join_lookup(satellite, get_vault_payments(link, period_hub), ["pay_pk"])
    enriched = join_lookup(versions, users, ["user_pk"])
    return enriched.select(
        "pay_pk", *REPORT_KEY, "billing_period", col("sum").alias("payment_sum")
    )


def compute_vault_totals(
    link: DataFrame, period_hub: DataFrame, satellite: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate the pay satellite's `sum` by user_pk, billing year and satellite `group_columns`.

    The satellite key may be binary (see `unhex_columns`) while the link keeps the hex string it is
    bucketed by. Pre-aggregating versions before the join costs a shuffle, so it is only done when
    some payment has a large number of versions.
    """
    amounts = satellite.select(col("pay_pk").alias("paid"), *group_columns, "sum")
    if has_large_group(amounts.select("paid")):
        amounts = amounts.groupBy("paid", *group_columns).agg(F.sum("sum").alias("sum"))
    key_types_match = dict(satellite.dtypes)["pay_pk"] == dict(link.dtypes)["pay_pk"]
    join_key = col("paid") if key_types_match else to_hex("paid")
    joined = amounts.join(
        get_vault_payments(link, period_hub), join_key == col("pay_pk")
    )
    return joined.groupBy("user_pk", "billing_year", *group_columns).agg(
        total("sum").alias("sum")
    )


def vault_report(
    link: DataFrame, period_hub: DataFrame, satellite: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the report from the vault: `build_vault_detail` totals, aggregated before joining."""
    user_totals = compute_vault_totals(link, period_hub, satellite)
    return aggregate_by_report_key(
        user_totals, users, "user_pk", payment_sum=col("sum")
    )


def _sum_measures(
    df: DataFrame, group_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    sums = [
        F.sum(name)
        .cast(TOTAL_TYPE if dtypes[name].startswith("decimal") else "bigint")
        .alias(name)
        for name in measures
    ]
    return df.groupBy(*group_columns).agg(*sums)


def _grouping_sets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]
