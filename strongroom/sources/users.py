"""Transformations for user master data and its change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, year

from strongroom.operators.latest import get_latest_records
from strongroom.operators.slices import filter_by_years

SEGMENT_COLUMNS = ("legal_type", "district", "billing_mode")
USER_STATE_COLUMNS = (*SEGMENT_COLUMNS, "is_vip")
CHANGE_ORDER = ("changed_at", "change_id")

_NUM_SHARDS = 256
_SHARD_BITS = 22


def get_user_profiles(
    users: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Return reporting attributes by `user_id`, for all users or those registered in `years`."""
    if years is not None:
        users = filter_by_years(users, "registered_at", years)
    return users.select(
        col("id").alias("user_id"),
        *USER_STATE_COLUMNS,
        year("registered_at").alias("registration_year"),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change by `changed_at`, breaking ties by highest `change_id`."""
    return get_latest_records(changes, ["user_id"], CHANGE_ORDER)


def is_deletion() -> Column:
    """Check whether a change deletes its user. All other operations upsert the full record."""
    return col("op").eqNullSafe("D")


def user_shard(user_id_column: str) -> Column:
    """Compute a user's shard, which is the partition value in per-user tables.

    Adjacent IDs share a shard, so a batch of new users touches few partitions.
    """
    return pmod(shiftright(user_id_column, _SHARD_BITS), lit(_NUM_SHARDS)).cast("int")
