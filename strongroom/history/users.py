"""User history tables: attributes, phones, accounts and merges."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    row_number,
    struct,
    when,
)

from strongroom.functions.dates import load_timestamp
from strongroom.operators.graphs import resolve_chain_ends
from strongroom.operators.joins import join_lookup
from strongroom.operators.latest import get_latest_records
from strongroom.operators.ordered import OrderedGroups
from strongroom.operators.rows import drop_null_rows, union_all
from strongroom.sources.payments import get_dated_deliveries
from strongroom.sources.users import (
    CHANGE_ORDER,
    USER_STATE_COLUMNS,
    is_deletion,
    get_user_profiles,
)


def build_attribute_history(master_data: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one versioned row per period of unchanged attributes.

    `valid_from` is null for the master record, which is valid until the first change. `valid_to` is
    exclusive and null for the current row. No row covers a period in which the user was deleted.
    """
    state = struct(*USER_STATE_COLUMNS)
    deduped_changes = get_latest_records(
        changes, ["user_id", "changed_at"], ["change_id"]
    )
    timeline = union_all(
        [
            get_user_profiles(master_data).select("user_id", state.alias("state")),
            deduped_changes.select(
                "user_id", "changed_at", when(~is_deletion(), state).alias("state")
            ),
        ]
    )
    versions = (
        OrderedGroups.of(
            timeline, ["user_id"], ["changed_at"], changes.select("user_id")
        )
        .where_changed("state")
        .with_next("valid_to", col("changed_at"))
        .where(isnotnull("state"))
        .with_row_number("version_no")
    )
    return versions.rows.select(
        "user_id",
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def build_phone_intervals(feed: DataFrame, years: Collection[int]) -> DataFrame:
    """Build contiguous phone intervals per user from the latest delivery of each pay date.

    Rows are deduplicated to one per user and day before windowing, regardless of payment volume.
    """
    deliveries = get_dated_deliveries(feed, years, having=["user_id", "phone"])
    deliveries = deliveries.select("user_id", "pay_date", "received_at", "phone")
    daily_phones = get_latest_records(
        deliveries, ["user_id", "pay_date"], ["received_at", "phone"]
    )

    user_window = Window.partitionBy("user_id")
    date_window = user_window.orderBy("pay_date")
    interval_starts = daily_phones.withColumns(
        {
            "same_phone": lag("phone").over(date_window).eqNullSafe(col("phone")),
            "day_no": row_number().over(date_window),
            "days": count("*").over(user_window),
        }
    ).where(~col("same_phone"))
    next_day_no = coalesce(lead("day_no").over(date_window), col("days") + 1)
    return interval_starts.select(
        "user_id",
        col("pay_date").alias("effective_from"),
        lead("pay_date").over(date_window).alias("effective_to"),
        "phone",
        (next_day_no - col("day_no")).alias("pay_days"),
    )


def build_account_effectivity(
    feed: DataFrame, years: Collection[int], max_gap: int = 180
) -> DataFrame:
    """Sessionize payments by user and account, starting a new span after gaps over `max_gap` days.

    A span is open if its last payment is within `max_gap` days of the end of `years`. Rows are
    deduplicated to one per user, account and day before windowing.
    """
    keys = ["user_id", "account"]
    pay_dates = (
        get_dated_deliveries(feed, years, having=keys)
        .select(*keys, "pay_date")
        .distinct()
    )
    date_window = Window.partitionBy(*keys).orderBy("pay_date")
    spans = pay_dates.withColumn(
        "pause", datediff("pay_date", lag("pay_date").over(date_window))
    )
    spans = spans.withColumn("span", count_if(col("pause") > max_gap).over(date_window))
    period_end = lit(date(max(years), 12, 31))
    return (
        spans.groupBy(*keys, "span")
        .agg(
            F.min("pay_date").alias("first_date"),
            F.max("pay_date").alias("last_date"),
            count("*").alias("pay_days"),
            (datediff(period_end, F.max("pay_date")) <= max_gap).alias("is_open"),
        )
        .drop("span")
    )


def build_point_in_time(
    master_data: DataFrame,
    satellite: DataFrame,
    changes: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Return the satellite row and change in effect for each registered user and yearly snapshot.

    Each history is aggregated to one row per user, with one entry per snapshot, before the join.
    """
    snapshot_times = [load_timestamp(year) for year in years]

    def get_latest_per_snapshot(
        df: DataFrame, order_by: Sequence[str], name: str
    ) -> DataFrame:
        row = struct(*order_by)
        latest_rows = [
            F.max(when(col(order_by[0]) <= as_of, row)) for as_of in snapshot_times
        ]
        return df.groupBy("user_id").agg(array(*latest_rows).alias(name))

    load_order = ["load_date", "effective_from", "phone"]
    users = (
        master_data.select(col("id").alias("user_id"), "registered_at")
        .join(
            get_latest_per_snapshot(satellite, load_order, "loads"), "user_id", "left"
        )
        .join(
            get_latest_per_snapshot(changes, CHANGE_ORDER, "changes"), "user_id", "left"
        )
        .select("*", posexplode(array(*snapshot_times)).alias("stamp_no", "as_of"))
    )
    load, change = (get(name, col("stamp_no")) for name in ("loads", "changes"))
    return users.where(col("registered_at") <= col("as_of")).select(
        "user_id",
        "as_of",
        load["load_date"].alias("phone_load_date"),
        load["phone"].alias("phone"),
        change["change_id"].alias("change_id"),
    )


def resolve_merge_survivors(merges: DataFrame) -> DataFrame:
    """Build the same-as link, mapping each user in a merge to the survivor of their merge chain.

    Only the latest decision per user applies. If merges form a cycle, the user with the smallest
    id in the cycle survives.
    """
    targets = drop_null_rows(merges, ["merged_into"]).select(
        col("merged_into").alias("user_id")
    )
    decisions = get_latest_records(
        union_all([merges, targets]), ["user_id"], ["decided_at", "merged_into"]
    )
    edges = decisions.select("user_id", nullif("merged_into", "user_id")).toDF(
        "node", "next"
    )
    return resolve_chain_ends(edges).select(
        col("node").alias("user_id"),
        col("end").alias("survivor_id"),
        col("hops").cast("int"),
        col("in_cycle").alias("ends_in_cycle"),
    )


def build_merged_profiles(users: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return user profiles with each merged user's attributes replaced by their survivor's.

    If the survivor has no profile, the user keeps their own, so reports do not lose payments.
    """
    merged_users = survivors.where(col("hops") > 0).select("user_id", "survivor_id")
    survivor_profiles = users.withColumnRenamed("user_id", "survivor_id")
    inherited_profiles = join_lookup(
        merged_users, survivor_profiles, ["survivor_id"]
    ).drop("survivor_id")
    return users.join(inherited_profiles, "user_id", "left_anti").unionByName(
        inherited_profiles
    )
