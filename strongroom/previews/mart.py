"""Previews of the steps from the vault to the fact table, starting from the inherited dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.hashing import unhex_columns, to_hex
from strongroom.mart import report, star
from strongroom.operators.dimensions import new_members
from strongroom.operators.slices import filter_by_years
from strongroom.runs import LAST_RUN_YEAR, payment_years_until, user_years_until
from strongroom.sources.payments import get_keyed_deliveries, versions
from strongroom.sources.tables import read_source, read_sources
from strongroom.storage.scratch import as_table
from strongroom.vault.staging import hashed, stage_users


def vault_report_rows(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return pay satellite rows joined to their billing year and user via the link and hubs."""
    detail_df = report.build_vault_detail(
        *_build_report_inputs(spark, source_dir, year)
    )
    return detail_df.withColumn("pay_pk", to_hex("pay_pk"))


def vault_report(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the report that a run snapshots, aggregated from the link, hubs and pay satellite."""
    return report.vault_report(*_build_report_inputs(spark, source_dir, year))


def sorted_vault_report(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the vault report sorted for presentation."""
    return report.sort_report(vault_report(spark, source_dir, year))


def new_billing_years(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's new billing year dimension members, with their surrogate keys."""
    return _get_new_members(spark, source_dir, year, ["billing_year"])


def new_legal_types(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's new legal type dimension members, with their surrogate keys."""
    return _get_new_members(spark, source_dir, year, ["legal_type"])


def new_districts(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's new district dimension members, with their surrogate keys."""
    return _get_new_members(spark, source_dir, year, ["district"])


def new_billing_modes(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's new billing mode dimension members, with their surrogate keys."""
    return _get_new_members(spark, source_dir, year, ["billing_mode"])


def new_registration_years(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return a run's new registration year dimension members, with their surrogate keys."""
    return _get_new_members(spark, source_dir, year, ["registration_year"])


def extended_dimensions(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return all five dimensions after a run.

    Existing members keep their surrogate keys, and new members get the next ones in sequence.
    """
    return _extend_dimensions(*_load_report_and_members(spark, source_dir, year))


def fact_of_run(
    spark: SparkSession, source_dir: str, year: int = LAST_RUN_YEAR
) -> DataFrame:
    """Return the fact rows that a run writes after extending the dimensions."""
    report_df, members = _load_report_and_members(spark, source_dir, year)
    return star.fact_rows(report_df, as_table(_extend_dimensions(report_df, members)))


def _build_report_inputs(
    spark: SparkSession, source_dir: str, year: int
) -> list[DataFrame]:
    """Build the report's link, period hub, pay satellite and user inputs from a single feed scan.

    Hash keys are converted to binary with `unhex_columns` because every join shuffles them.
    """
    feed, master_data = read_sources(spark, source_dir, "stg_payment", "mdm_user")
    keys = ["pay_pk", "user_pk", "billing_period_pk"]
    staged = versions(get_keyed_deliveries(feed, payment_years_until(year)))
    staged = as_table(
        unhex_columns(staged.select(*map(hashed, keys), "billing_period", "sum"), *keys)
    )
    periods = staged.select(
        "billing_period_pk", staged.billing_period.alias("billing_period_key")
    )
    users = stage_users(
        filter_by_years(master_data, "registered_at", user_years_until(year))
    )
    return [
        staged.select(*keys).distinct(),
        periods.distinct(),
        staged.select("pay_pk", "sum"),
        report.get_vault_users(
            staged.select("user_pk").distinct(), unhex_columns(users, "user_pk")
        ),
    ]


def _load_report_and_members(
    spark: SparkSession, source_dir: str, year: int
) -> list[DataFrame]:
    report_df = report.report(
        *read_sources(spark, source_dir, "stg_payment", "mdm_user"), year
    )
    return [as_table(report_df), read_source(spark, source_dir, "report_dim_member")]


def _get_new_members(
    spark: SparkSession, source_dir: str, year: int, dimensions: Sequence[str]
) -> DataFrame:
    *sources, members = read_sources(
        spark, source_dir, "stg_payment", "mdm_user", "report_dim_member"
    )
    referenced_members = as_table(
        report.get_dimension_members(*sources, year, dimensions)
    )
    return new_members(referenced_members, members, dimensions)


def _extend_dimensions(report_df: DataFrame, members: DataFrame) -> DataFrame:
    return members.unionByName(new_members(report_df, members, report.DIMENSIONS))
