"""Reload closed years to backfill late-arriving payments and corrections."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, year

from strongroom.functions.amounts import TOTAL_TYPE, sum_or_zero
from strongroom.mart.snapshots import PAY_TOTAL
from strongroom.ods.tables import ODS_PAYMENT
from strongroom.operators.rows import union_all
from strongroom.operators.slices import year_of
from strongroom.plans.progress import noted_years, reopen
from strongroom.plans.yearly import load_payment_years
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.vault.migration import OldVault, migrate
from strongroom.vault.model import LINK_ACCOUNT_PAY, PAYMENT_VAULT, SAT_PAY, Vault


def filter_on_time_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries received by the end of their payment year."""
    return feed.where(year("received_at") <= year_of(feed, "pay_date"))


def reload_years(
    warehouse: Warehouse,
    feed: DataFrame,
    years: Collection[int],
    vault: Vault = PAYMENT_VAULT,
) -> DataFrame:
    """Reload `years` and return a per-year summary of what was added to the stored tables."""
    before = materialize(_summarize_stored_years(warehouse, years)).alias("before")
    load_payment_years(warehouse, feed, years, vault)
    after = _summarize_stored_years(warehouse, years).alias("after")
    return before.join(after, "load_year").select(
        "load_year",
        col("before.ods_rows").alias("ods_rows_before"),
        col("after.ods_rows").alias("ods_rows_after"),
        (col("after.links") - col("before.links")).alias("links_added"),
        (col("after.versions") - col("before.versions")).alias("versions_added"),
        (col("after.sum") - col("before.sum")).cast(TOTAL_TYPE).alias("sum_added"),
    )


def migrate_inherited_vault(warehouse: Warehouse, old_vault: OldVault) -> None:
    """Migrate an old vault into this warehouse, marking every year's mart totals for recomputation."""
    reopen(warehouse, noted_years(warehouse), [PAY_TOTAL])
    migrate(warehouse, old_vault)


def count_rows_by_year(
    warehouse: Warehouse, tables: Sequence[Table], years: Collection[int]
) -> DataFrame:
    """Return the `row_count` for each `table_name` and `load_year`, including zero counts."""
    table_dfs = [
        warehouse.read(table, years).select(
            lit(table.name).alias("table_name"),
            col(table.sliced_by).alias("load_year"),
            lit(True).alias("is_row"),
        )
        for table in tables
    ]
    table_names = explode(lit([table.name for table in tables]))
    all_partitions = _build_years_df(warehouse, years).withColumn(
        "table_name", table_names
    )
    by_partition = union_all([*table_dfs, all_partitions]).groupBy(
        "table_name", "load_year"
    )
    return by_partition.agg(count("is_row").alias("row_count"))


def _summarize_stored_years(warehouse: Warehouse, years: Collection[int]) -> DataFrame:
    deliveries = warehouse.read(ODS_PAYMENT, years).withColumnRenamed(
        "pay_year", "load_year"
    )
    dfs_by_metric = {
        "ods_rows": deliveries.select("load_year"),
        "links": warehouse.read(LINK_ACCOUNT_PAY.table, years).select("load_year"),
        "versions": warehouse.read(SAT_PAY.table, years).select("load_year", "sum"),
    }
    flagged_dfs = [
        df.withColumn(metric, lit(True)) for metric, df in dfs_by_metric.items()
    ]
    by_year = union_all([*flagged_dfs, _build_years_df(warehouse, years)]).groupBy(
        "load_year"
    )
    count_exprs = [count(metric).alias(metric) for metric in dfs_by_metric]
    return by_year.agg(*count_exprs, sum_or_zero("sum").alias("sum"))


def _build_years_df(warehouse: Warehouse, years: Collection[int]) -> DataFrame:
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    return single_row_df.select(explode(lit(list(years))).alias("load_year"))
