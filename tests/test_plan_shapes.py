"""Test the physical plan properties needed to scale, which results on small data cannot verify."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from strongroom.analytics.queries import top_payers
from strongroom.catalogue import discover_queries
from strongroom.mart.queries import payment_report
from strongroom.mart.report import build_vault_detail
from strongroom.operators.deltas import get_latest_load_rows, get_earliest_new_records
from strongroom.operators.joins import join_lookup
from strongroom.previews.ods import payments_of_year, users_of_year
from strongroom.sources.tables import read_source
from strongroom.sources.users import get_user_profiles
from strongroom.storage.batches import Batch
from strongroom.vault.direct import build_candidate_rows
from strongroom.vault.model import LINK_ACCOUNT_PAY, PAYMENT_VAULT
from strongroom.vault.queries import payment_hash_stage
from tests.support import get_executed_plan, make_df, user, make_users_df

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark, configure):
    configure(SKEW_JOIN_CONF)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    columns = {"key": key, "load_date": col("id") % 2, "payload": xxhash64("id")}
    return spark.range(20_000, numPartitions=8).withColumns(columns)


def test_year_filters_are_pushed_down_to_parquet(spark, small_sources):
    assert "StringContains(pay_date,2020-)" in get_executed_plan(
        payments_of_year(spark, small_sources)
    )
    assert "GreaterThanOrEqual(registered_at" in get_executed_plan(
        users_of_year(spark, small_sources)
    )


def test_staging_does_not_shuffle(spark, small_sources):
    assert "Exchange" not in get_executed_plan(payment_hash_stage(spark, small_sources))


def test_report_prunes_unused_columns(spark, small_sources):
    plan = get_executed_plan(payment_report(spark, small_sources))
    assert "phone" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "account_period_totals",
        "district_revenue_growth",
        "hubs_load",
        "layer_reconciliation",
        "payment_report",
        "payment_report_as_was",
        "payment_report_current",
        "report_cube",
    ],
)
def test_query_scans_feed_once_without_python_udfs_or_unscalable_operators(
    spark, small_sources, name
):
    plan = get_executed_plan(discover_queries()[name](spark, small_sources))
    assert len(re.findall(r"FileScan parquet \[[^\]]*pay_date", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_top_payers_applies_window_group_limit_before_shuffle(spark, small_sources):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(top_payers(spark, small_sources)),
    )


def test_join_lookup_uses_skew_join_against_own_aggregate(skewed):
    totals = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(totals, "key"))
    assert "skew=true" in get_executed_plan(join_lookup(skewed, totals, ["key"]))


def test_latest_load_uses_skew_join_instead_of_window(skewed):
    plan = get_executed_plan(get_latest_load_rows(skewed, ["key"]))
    assert "skew=true" in plan and "Window" not in plan


def test_satellite_to_link_join_handles_skewed_payment_key(spark, skewed):
    satellite = skewed.select(col("key").alias("pay_pk"), col("payload").alias("sum"))
    link = satellite.select("pay_pk").distinct()
    link = link.withColumns(
        {"user_pk": col("pay_pk"), "billing_period_pk": col("pay_pk") % 2}
    )
    period_schema = {"billing_period_pk": "bigint", "billing_period_key": "string"}
    period_hub = make_df(spark, period_schema, [(0, "2019-05"), (1, "2019-06")])
    users = get_user_profiles(make_users_df(spark, user(0))).withColumnRenamed(
        "user_id", "user_pk"
    )
    plan = get_executed_plan(build_vault_detail(link, period_hub, satellite, users))
    assert re.search(r"skew=true\) \[coalesce\(pay_pk", plan)


@pytest.mark.parametrize(
    "entity", PAYMENT_VAULT.entities, ids=lambda entity: entity.name
)
def test_new_record_detection_avoids_sort_aggregate(
    spark, warehouse, small_sources, entity
):
    candidates = build_candidate_rows(
        read_source(spark, small_sources, "stg_payment"), entity, [2019]
    )
    plan = get_executed_plan(
        get_earliest_new_records(
            candidates, warehouse.read(entity.table), entity.identity
        )
    )
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_report_preview_does_not_rescan_feed_after_staging(spark, small_sources):
    plan = get_executed_plan(discover_queries()["vault_report"](spark, small_sources))
    assert "stg_payment" not in plan and "SortAggregate" not in plan


def test_batch_is_broadcast_only_within_key_limit(spark, configure):
    batch = Batch.of(spark.range(10))
    existing_df = spark.range(100)
    configure({"spark.strongroom.maxBroadcastKeys": "10"})
    assert "BroadcastHashJoin" in get_executed_plan(batch.near(existing_df, ["id"]))
    configure({"spark.strongroom.maxBroadcastKeys": "9"})
    assert "Broadcast" not in get_executed_plan(batch.near(existing_df, ["id"]))
