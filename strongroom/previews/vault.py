"""Previews of a run's inserts into each hub, link and satellite, with all earlier runs loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.functions.dates import load_timestamp
from strongroom.operators.deltas import get_earliest_new_records
from strongroom.runs import LAST_RUN_YEAR, payment_years_until
from strongroom.sources.tables import read_source
from strongroom.vault import model
from strongroom.vault.direct import build_candidate_rows, build_entity_rows


def new_users(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the user hub."""
    return _get_inserted_rows(spark, source_dir, model.HUB_USER, year)


def new_accounts(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the account hub."""
    return _get_inserted_rows(spark, source_dir, model.HUB_ACCOUNT, year)


def new_billing_periods(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the billing period hub."""
    return _get_inserted_rows(spark, source_dir, model.HUB_BILLING_PERIOD, year)


def new_user_account_links(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the link between users and accounts."""
    return _get_inserted_rows(spark, source_dir, model.LINK_USER_ACCOUNT, year)


def new_document_links(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the link between accounts, billing periods and documents."""
    return _get_inserted_rows(
        spark, source_dir, model.LINK_ACCOUNT_BILLING_PAYMENT, year
    )


def new_pay_links(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the link between accounts, billing periods and payers."""
    return _get_inserted_rows(spark, source_dir, model.LINK_ACCOUNT_PAY, year)


def new_phones(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the user satellite."""
    return _get_inserted_rows(spark, source_dir, model.SAT_USER, year)


def new_document_versions(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the document satellite."""
    return _get_inserted_rows(spark, source_dir, model.SAT_PAYMENT, year)


def new_pay_versions(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the rows a run inserts into the pay satellite."""
    return _get_inserted_rows(spark, source_dir, model.SAT_PAY, year)


def _get_inserted_rows(
    spark: SparkSession, source_dir: str, entity: model.Entity, year: int
) -> DataFrame:
    feed = read_source(spark, source_dir, "stg_payment")
    if entity.rule is model.LoadRule.KEYS:
        existing_df = build_candidate_rows(feed, entity, payment_years_until(year - 1))
        return get_earliest_new_records(
            build_candidate_rows(feed, entity, [year]), existing_df, entity.identity
        )
    years = (
        [year] if entity.rule is model.LoadRule.VERSIONS else payment_years_until(year)
    )
    return build_entity_rows(feed, entity, years).where(
        col("load_date") == load_timestamp(year)
    )
