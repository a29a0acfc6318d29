"""Queries that compute individual hubs, links and satellites from a directory of source tables."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from strongroom.functions.dates import load_timestamp
from strongroom.operators.deltas import get_latest_load_rows
from strongroom.operators.rows import union_all
from strongroom.operators.slices import filter_by_years
from strongroom.runs import (
    LAST_RUN_YEAR,
    PAYMENT_YEARS,
    USER_YEARS,
    payment_years_until,
)
from strongroom.sources.payments import PAY_KEY, get_dated_deliveries
from strongroom.sources.schemas import INHERITED_VAULT_SCHEMAS
from strongroom.sources.tables import read_source, read_sources
from strongroom.sources.users import get_user_profiles
from strongroom.storage.scratch import as_table
from strongroom.storage.warehouse import Warehouse
from strongroom.vault import direct, inherited, migration
from strongroom.vault.mapping import load_mapped_source, get_source_table_names
from strongroom.vault.model import (
    LINK_ACCOUNT_BILLING_PAYMENT,
    LINK_ACCOUNT_PAY,
    SAT_PAY,
)
from strongroom.vault.staging import hashed, stage_payments


def payment_hash_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage payments for all runs with business keys, hash keys, hashdiffs and load timestamps."""
    feed_df = read_source(spark, source_dir, "stg_payment")
    return stage_payments(
        filter_by_years(feed_df, "pay_date", PAYMENT_YEARS), "stg_payment"
    )


def hubs_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every user, account and billing period with its hash key and first load date."""
    feed_df = read_source(spark, source_dir, "stg_payment")
    return direct.build_hub_rows(feed_df, PAYMENT_YEARS, "stg_payment")


def hub_user_multi_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the user hub from master data and both feeds, with record source and load date."""
    users_df = get_user_profiles(read_source(spark, source_dir, "mdm_user"), USER_YEARS)
    users_by_source = {"mdm_user": users_df.select("user_id", "registration_year")}
    for name in ("stg_payment", "stg_payment_legacy"):
        payments_df = get_dated_deliveries(
            read_source(spark, source_dir, name), PAYMENT_YEARS, having=["user_id"]
        )
        users_by_source[name] = payments_df.select("user_id", F.year("pay_date"))
    return direct.build_multi_source_user_hub(users_by_source)


def link_user_account_delta(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the user-account pairs first loaded by the run for `year`."""
    feed_df = read_source(spark, source_dir, "stg_payment")
    pairs_df = direct.get_first_load_dates(
        feed_df, payment_years_until(year), ["user_id", "account"]
    )
    hash_keys = map(hashed, ("user_account_pk", "user_pk", "account_pk"))
    new_pairs_df = pairs_df.where(col("load_date") == load_timestamp(year))
    return new_pairs_df.select("user_id", "account", *hash_keys, "load_date")


def sat_user_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the user satellite for all runs, each inserting only new or changed phone numbers."""
    satellite_df = direct.build_user_satellite(
        read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )
    return satellite_df.select(
        "user_id", "phone", "effective_from", "user_hashdif", "load_date"
    )


def sat_payment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the document satellite for all runs, with one row per document, date and amount."""
    return direct.build_document_satellite(
        read_source(spark, source_dir, "stg_payment"), PAYMENT_YEARS
    )


def sat_user_delta(spark: SparkSession, source_dir: str, year: int = 2018) -> DataFrame:
    """Return the rows that a cumulative load adds to the inherited user satellite."""
    feed_df, satellite_df = read_sources(
        spark, source_dir, "stg_payment", "sat_user_stored"
    )
    candidates_df = direct.build_candidate_phones(feed_df, payment_years_until(year))
    return inherited.compute_cumulative_delta(candidates_df, satellite_df).drop(
        "user_hashdif"
    )


def sat_pay_delta(spark: SparkSession, source_dir: str, year: int = 2018) -> DataFrame:
    """Return the rows that a cumulative rerun of an earlier year adds to the pay satellite."""
    feed_df = read_source(spark, source_dir, "stg_payment")
    return direct.compute_cumulative_pay_delta(
        feed_df, PAYMENT_YEARS, rerun=year, stored_before=LAST_RUN_YEAR
    )


def sat_user_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all rows from each user's latest load in the inherited user satellite."""
    return get_latest_load_rows(
        read_source(spark, source_dir, "sat_user_stored"), ["user_id"]
    )


def sat_user_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the inherited user satellite, compacted to one row per phone number change."""
    compacted_df = inherited.compact_satellite(
        read_source(spark, source_dir, "sat_user_stored")
    )
    warehouse = Warehouse.in_scratch(spark)
    inherited.overwrite_sharded_table(
        warehouse, inherited.COMPACT_SAT_USER, compacted_df
    )
    return warehouse.read(inherited.COMPACT_SAT_USER).drop("shard")


def vault_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the inherited user satellite for internal consistency and against the user hub."""
    feed_df, satellite_df = read_sources(
        spark, source_dir, "stg_payment", "sat_user_stored"
    )
    hub_users_df = direct.get_first_load_dates(
        feed_df, PAYMENT_YEARS, ["user_id"]
    ).select("user_id")
    return inherited.audit_satellite(satellite_df, hub_users_df)


def mapped_source_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers, orders and order lines via a mapping, and count rows per table and source."""
    mapping = json.loads(
        resources.files(__package__).joinpath("orders_mapping.json").read_text()
    )
    tables = {
        name: read_source(spark, source_dir, name)
        for name in get_source_table_names(mapping)
    }
    warehouse = Warehouse.in_scratch(spark)
    loaded_df = union_all(
        warehouse.read(entity.table).select(
            lit(entity.name).alias("table_name"), "record_source"
        )
        for entity in load_mapped_source(warehouse, mapping, tables, LAST_RUN_YEAR)
    )
    return loaded_df.groupBy("table_name", "record_source").agg(
        count("*").alias("row_count")
    )


def vault_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the inherited vault for duplicate keys and orphaned references."""
    return migration.find_integrity_violations(_read_old_vault(spark, source_dir))


def inherited_sat_pay_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the inherited pay satellite for every payment year and return the appended rows."""
    feed_df = read_source(spark, source_dir, "stg_payment")
    warehouse = Warehouse.in_scratch(spark)
    migration.import_pay_satellite(warehouse, _read_old_vault(spark, source_dir))
    for year in PAYMENT_YEARS:
        migration.extend_pay_satellite(
            warehouse, feed_df, year, staged=payment_years_until(year - 1)
        )
    appended_df = warehouse.read(migration.INHERITED_SAT_PAY, PAYMENT_YEARS)
    return appended_df.select("run_year", *PAY_KEY, "pay_date", "sum", "load_date")


def _read_old_vault(spark: SparkSession, source_dir: str) -> migration.OldVault:
    return {
        name: read_source(spark, source_dir, name) for name in INHERITED_VAULT_SCHEMAS
    }
