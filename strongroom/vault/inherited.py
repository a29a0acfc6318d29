"""Audit, extend and compact a user satellite inherited from a legacy warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from strongroom.functions.text import clean_text
from strongroom.operators.deltas import compute_satellite_delta, filter_as_of_batch
from strongroom.operators.ordered import OrderedGroups, nulls_last
from strongroom.sources.schemas import USER_SATELLITE_SCHEMA
from strongroom.sources.users import user_shard
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.vault.staging import hashed

INHERITED_SAT_USER = Table(
    "sat_user_inherited", {**USER_SATELLITE_SCHEMA, "shard": "int"}, "shard"
)
COMPACT_SAT_USER = Table(
    "sat_user_compact",
    {
        "user_id": "bigint",
        "version_no": "int",
        "phone": "string",
        "effective_from": "date",
        "load_date": "timestamp_ntz",
        "rows_folded": "bigint",
        "shard": "int",
    },
    "shard",
)

_HISTORY_ORDER = ("load_date", "effective_from", "phone")


def overwrite_sharded_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Fully overwrite a table partitioned by user shard with `df`."""
    warehouse.replace(table, df.withColumn("shard", user_shard("user_id")))


def with_hashdiff(satellite_df: DataFrame) -> DataFrame:
    """Normalise the inherited phones and add the hashdiff, using the same logic as the vault loads."""
    return satellite_df.withColumn("phone", clean_text("phone")).select(
        "*", hashed("user_hashdif")
    )


def compute_cumulative_delta(
    candidates_df: DataFrame, satellite_df: DataFrame
) -> DataFrame:
    """Return a first-generation run's delta, given `build_candidate_phones` for all years up to its own."""
    existing_df = filter_as_of_batch(with_hashdiff(satellite_df), candidates_df)
    return compute_satellite_delta(
        candidates_df, existing_df, ["user_id"], "user_hashdif"
    )


def compact_satellite(satellite_df: DataFrame) -> DataFrame:
    """Collapse each user's consecutive rows with the same phone into one numbered version.

    Each version keeps the dates of its first row, and `rows_folded` counts the rows it replaces.
    """
    history_df = satellite_df.withColumn("phone", clean_text("phone"))
    history_df = history_df.groupBy("user_id", *_HISTORY_ORDER).count()
    order = nulls_last(*_HISTORY_ORDER)
    phone = struct("phone")
    is_new_version = ~phone.eqNullSafe(col("previous"))
    versioned_df = (
        OrderedGroups.of(
            history_df, ["user_id"], order, sized_by=satellite_df.select("user_id")
        )
        .with_previous("previous", phone)
        .with_running_sum("version_no", is_new_version.cast("int"))
        .rows
    )
    return versioned_df.groupBy("user_id", col("version_no").cast("int"), "phone").agg(
        *(
            F.max(when(is_new_version, col(name))).alias(name)
            for name in ("effective_from", "load_date")
        ),
        F.sum("count").alias("rows_folded"),
    )


def audit_satellite(satellite_df: DataFrame, hub_users_df: DataFrame) -> DataFrame:
    """Return data quality issues per user, as a `finding` and the `row_count` of affected rows.

    `hub_users_df` has one `user_id` row per hub user. The checks cover orphaned satellite rows, hub
    rows without satellite rows, duplicate rows, null load dates, and loads with conflicting phones
    for the same user.
    """
    row_counts_df = satellite_df.groupBy(*USER_SATELLITE_SCHEMA).count()
    is_phone_partly_null = count("phone").between(1, count("*") - 1)
    load_stats_df = row_counts_df.groupBy("user_id", "load_date").agg(
        F.sum("count").alias("rows"),
        count("*").alias("distinct_rows"),
        ((F.min("phone") != F.max("phone")) | is_phone_partly_null).alias(
            "phones_differ"
        ),
    )
    row_count = col("rows")
    is_undated = isnull("load_date")
    user_stats_df = load_stats_df.groupBy("user_id").agg(
        F.sum(row_count).alias("rows"),
        F.sum(row_count - col("distinct_rows")).alias("repeated"),
        F.sum(when(is_undated, row_count)).alias("no_load_date"),
        F.sum(when(~is_undated & col("phones_differ"), row_count)).alias(
            "ambiguous_load"
        ),
    )
    user_stats_df = user_stats_df.join(
        hub_users_df.withColumn("in_hub", lit(True)), "user_id", "full"
    ).withColumns(
        {
            "no_hub": when(isnull("in_hub"), row_count),
            "no_satellite": row_count.isNull().cast("bigint"),
        }
    )
    findings = ["no_hub", "no_satellite", "repeated", "no_load_date", "ambiguous_load"]
    return user_stats_df.unpivot("user_id", findings, "finding", "row_count").where(
        col("row_count") > 0
    )
