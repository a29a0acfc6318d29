"""Incrementally load hubs, a link and a satellite from the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from strongroom.operators.deltas import get_earliest_new_records
from strongroom.operators.joins import join_lookup
from strongroom.operators.latest import MergeSpec, get_latest_records
from strongroom.operators.ordered import OrderedGroups
from strongroom.operators.rows import union_all
from strongroom.session import run_concurrently
from strongroom.sources.payments import clean_deliveries
from strongroom.sources.users import user_shard
from strongroom.storage.batches import Batch, append_new, upsert
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.streaming.running import batch_writer
from strongroom.vault.loads import append_rows
from strongroom.vault.model import (
    HUB_ACCOUNT,
    HUB_USER,
    LINK_USER_ACCOUNT,
    PAYMENT_VAULT,
    Entity,
)
from strongroom.vault.staging import BUSINESS_KEYS, business_key, hashed

_SIGHTING = {"user_id": "bigint", "phone": "string", "load_date": "timestamp_ntz"}

# A late row can split a period with an unchanged phone in two, so every observation must be retained.
PHONE_SIGHTING = Table("phone_sighting", {**_SIGHTING, "load_year": "int"}, "load_year")
# A new observation can only move a user's nth change earlier, so keep the earliest row per version.
LIVE_SAT_USER = Table(
    "sat_user_live",
    {**_SIGHTING, "version_no": "int", "shard": "int"},
    "shard",
    fold=MergeSpec(["user_id", "version_no", "shard"], least=["load_date", "phone"]),
)


def hubs_and_link_job(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain the vault's user hub, account hub and user-account link."""
    return batch_writer(
        warehouse,
        LINK_USER_ACCOUNT.name,
        feed,
        lambda batch_df, _: load_user_account_keys(warehouse, batch_df),
    )


def load_user_account_keys(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Insert new keys into both hubs before loading the link, using arrival time as the load date."""
    key_columns = ("user_id", "account")
    pairs_df = (
        clean_deliveries(payments_df)
        .groupBy(*key_columns)
        .agg(F.min("received_at").alias("load_date"))
    )
    batch = Batch.of(
        pairs_df.select(
            *(business_key(name).alias(BUSINESS_KEYS[name]) for name in key_columns),
            *map(hashed, ("user_pk", "account_pk", "user_account_pk")),
            "load_date",
            lit(PAYMENT_VAULT.record_source).alias("record_source"),
        )
    )

    def load_entity(entity: Entity) -> None:
        existing_df = batch.near(warehouse.read(entity.table), entity.identity)
        append_rows(
            warehouse,
            entity,
            get_earliest_new_records(
                entity.offered(batch.rows), existing_df, entity.identity
            ),
        )

    run_concurrently(warehouse.spark, load_entity, [HUB_USER, HUB_ACCOUNT])
    load_entity(LINK_USER_ACCOUNT)


def user_satellite_job(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain `LIVE_SAT_USER`: one numbered version for each change of a user's phone."""
    return batch_writer(
        warehouse,
        LIVE_SAT_USER.name,
        feed,
        lambda batch_df, _: update_phone_history(warehouse, batch_df),
    )


def update_phone_history(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Merge a batch into the phone history, handling out-of-order records.

    A user's history is unchanged before their earliest row in the batch. From that point it is
    recomputed, with version numbers continuing from the last unchanged row. Only the recomputed
    versions are upserted, and no existing file is rewritten.
    """
    observations_df = clean_deliveries(
        payments_df, having=["user_id", "phone"]
    ).withColumns({"load_date": col("received_at"), "load_year": F.year("received_at")})
    batch = append_new(warehouse, PHONE_SIGHTING, observations_df, list(_SIGHTING))
    if not batch.size:
        return
    affected_years = [
        year for year in warehouse.slices(PHONE_SIGHTING) if year >= min(batch.slices)
    ]
    cutoffs_df = batch.rows.groupBy("user_id").agg(
        F.min("load_date").alias("open_from")
    )
    cutoffs_df = broadcast(cutoffs_df) if batch.is_small else cutoffs_df
    needs_recompute = (col("load_date") >= col("open_from")).eqNullSafe(True)

    history_df = join_lookup(
        warehouse.read_unfolded(LIVE_SAT_USER), cutoffs_df, ["user_id"]
    )
    unchanged_df = LIVE_SAT_USER.fold.apply(
        history_df.where(~needs_recompute).drop("open_from")
    )
    last_unchanged_df = get_latest_records(unchanged_df, ["user_id"], ["version_no"])
    recent_df = warehouse.read(PHONE_SIGHTING, affected_years)
    timeline_df = union_all(
        [
            last_unchanged_df,
            join_lookup(recent_df, cutoffs_df, ["user_id"]).where(needs_recompute),
        ]
    )
    recomputed_df = (
        OrderedGroups.of(
            timeline_df,
            ["user_id"],
            ["load_date", "phone"],
            recent_df.select("user_id"),
        )
        .where_changed("phone")
        .with_running_sum("number", coalesce("version_no", lit(1)))
        .rows.where(needs_recompute)
        .withColumn("version_no", col("number").cast("int"))
    )
    upsert(
        warehouse,
        LIVE_SAT_USER,
        recomputed_df.withColumn("shard", user_shard("user_id")),
    )
