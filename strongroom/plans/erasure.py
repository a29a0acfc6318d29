"""Erase the phone numbers of users who were deleted from master data.

Payment rows are kept with the phone set to null, so totals are unaffected. Satellite rows contain
only the phone and are deleted. Only partitions with data to erase are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from strongroom.functions.amounts import or_zero
from strongroom.ods.files import FILE_PAYMENT
from strongroom.ods.payments import CONSOLIDATED_PAYMENT
from strongroom.ods.tables import ODS_PAYMENT, ODS_PAYMENT_HASHED
from strongroom.ods.validation import CHECKED_PAYMENT
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.session import run_concurrently
from strongroom.sources.users import is_deletion, get_latest_changes
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.streaming.intake import DISTINCT_PAYMENT
from strongroom.streaming.vault import LIVE_SAT_USER, PHONE_SIGHTING
from strongroom.vault.inherited import COMPACT_SAT_USER, INHERITED_SAT_USER
from strongroom.vault.model import SAT_USER
from strongroom.vault.staging import hashed, phone_hashdiff

PAYMENT_TABLES = (
    ODS_PAYMENT,
    ODS_PAYMENT_HASHED,
    CHECKED_PAYMENT,
    CONSOLIDATED_PAYMENT,
    DISTINCT_PAYMENT,
    FILE_PAYMENT,
)
SATELLITES = (
    SAT_USER.table,
    INHERITED_SAT_USER,
    COMPACT_SAT_USER,
    LIVE_SAT_USER,
    PHONE_SIGHTING,
)

_RECEIPT_COLUMNS = ("phones_cleared", "satellite_rows_removed", "payment_rows_kept")


def get_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the `user_id` of each user whose latest change is a deletion."""
    return get_latest_changes(changes).where(is_deletion()).select("user_id")


def erase_phones(
    warehouse: Warehouse,
    users: DataFrame,
    payment_tables: Sequence[Table] = PAYMENT_TABLES,
    satellites: Sequence[Table] = SATELLITES,
) -> DataFrame:
    """Erase the phone numbers of `users` and return an audit summary with one row per user.

    `users` must be unique on `user_id`. The source feed still contains the phone numbers, so rerun
    the erasure after reloading a year.
    """
    users = materialize(users.select("user_id", hashed("user_pk")))

    def erase_from_table(table: Table) -> DataFrame:
        return (_nullify_phones if table in payment_tables else _delete_user_rows)(
            warehouse, table, users
        )

    populated_tables = [
        table for table in (*payment_tables, *satellites) if warehouse.slices(table)
    ]
    zero_counts = users.select(
        "user_id", *(lit(0).alias(name) for name in _RECEIPT_COLUMNS)
    )
    counts = union_all(
        [
            zero_counts,
            *run_concurrently(warehouse.spark, erase_from_table, populated_tables),
        ]
    )
    return counts.groupBy("user_id").agg(
        *(or_zero(F.sum(name)).alias(name) for name in _RECEIPT_COLUMNS)
    )


def _nullify_phones(warehouse: Warehouse, table: Table, users: DataFrame) -> DataFrame:
    count_exprs = {"phones_cleared": count("phone"), "payment_rows_kept": count("*")}
    affected_counts = _count_affected_rows(warehouse, table, users, count_exprs)
    if partitions := table.rows_per_slice(
        affected_counts.where(col("phones_cleared") > 0)
    ):
        join_key = _get_user_key_column(table)
        flagged_users = users.select(join_key, lit(True).alias("erased"))
        df = join_lookup(
            warehouse.read(table, partitions), flagged_users, [join_key], "left"
        )
        df = df.withColumn("phone", when(isnull("erased"), col("phone")))
        # Recompute the hashdiff: there are few enough phone numbers to brute-force the old hash.
        warehouse.replace(
            table, df.withColumn("user_hashdif", phone_hashdiff()), partitions
        )
    return affected_counts


def _delete_user_rows(
    warehouse: Warehouse, table: Table, users: DataFrame
) -> DataFrame:
    affected_counts = _count_affected_rows(
        warehouse, table, users, {"satellite_rows_removed": count("*")}
    )
    if partitions := table.rows_per_slice(affected_counts):
        df = join_lookup(
            warehouse.read(table, partitions),
            users,
            [_get_user_key_column(table)],
            "left_anti",
        )
        warehouse.replace(table, df, partitions)
    return affected_counts


def _count_affected_rows(
    warehouse: Warehouse, table: Table, users: DataFrame, count_exprs: dict[str, Column]
) -> DataFrame:
    """Count the users' rows per user and partition, materializing before the table is modified.

    Aggregating before the join avoids skew from users with many rows.
    """
    join_key = _get_user_key_column(table)
    per_user = warehouse.read(table).groupBy(join_key, table.sliced_by)
    per_user = per_user.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return materialize(per_user.join(users, join_key))


def _get_user_key_column(table: Table) -> str:
    return "user_id" if "user_id" in table.columns else "user_pk"
