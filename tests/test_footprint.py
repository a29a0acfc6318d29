"""Tests for the shuffles and writes that determine the disk usage of each load."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom import storage
from strongroom.ods import payments
from strongroom.plans.backout import roll_back_year
from strongroom.previews.mart import vault_report_rows
from strongroom.sources.schemas import INHERITED_VAULT_SCHEMAS
from strongroom.sources.tables import read_source
from strongroom.vault import migration, queries
from strongroom.vault.model import LINK_ACCOUNT_PAY, PAYMENT_VAULT, SAT_PAY
from strongroom.vault.staging import HASHDIFFS, HASH_KEYS
from tests.support import (
    to_multiset,
    make_delivery,
    get_executed_plan,
    make_feed_df,
    make_df,
)

HEX_DIGEST_COLUMNS = {(name, "string") for name in (*HASH_KEYS, *HASHDIFFS)}
YEARS = [2013, 2014]


def get_shuffle_schemas(df):
    """Return a set of (column name, type) pairs for each shuffle in the physical plan."""

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk(node):
        if node.nodeName() == "Exchange":
            columns = to_list(node.output())
            yield {
                (column.name().lstrip("_"), column.dataType().typeName())
                for column in columns
            }
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.initialPlan())
        if node.nodeName() == "InMemoryTableScan":
            yield from walk(node.relation().cachedPlan())
        for child in to_list(node.children()):
            yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan()))


def find_hex_digest_columns(shuffle_schemas):
    return HEX_DIGEST_COLUMNS & set().union(*shuffle_schemas)


def open_parquet_files(warehouse, table):
    return [
        pq.ParquetFile(file) for file in Path(warehouse.root, table).rglob("part-*")
    ]


@pytest.fixture
def feed(spark):
    rows = [
        make_delivery(f"{year}-05-01", user_id=user_id)
        for year in YEARS
        for user_id in (2, 1)
    ]
    return make_feed_df(spark, *rows, *rows)


@pytest.fixture
def old_vault(spark, odd_sources):
    return {
        name: read_source(spark, odd_sources, name) for name in INHERITED_VAULT_SCHEMAS
    }


@pytest.fixture
def shuffled(monkeypatch, as_if_large):
    """Record the shuffle schemas of every write, keyed by table name."""
    schemas_by_table = defaultdict(list)
    original_insert = storage.warehouse._insert

    def insert_spy(target, df):
        schemas_by_table[target.split("`")[3]] += get_shuffle_schemas(df)
        original_insert(target, df)

    monkeypatch.setattr(storage.warehouse, "_insert", insert_spy)
    return schemas_by_table


def test_cumulative_runs_extend_inherited_satellite_without_shuffle(
    warehouse, feed, old_vault, shuffled
):
    migration.import_pay_satellite(warehouse, old_vault)
    shuffled.clear()
    migration.extend_pay_satellite(warehouse, feed, 2014)
    assert shuffled["sat_pay_inherited"] == []
    migration.extend_pay_satellite(warehouse, feed, 2015, staged=YEARS)
    superseded = warehouse.read(migration.INHERITED_SAT_PAY, [2015]).collect()
    assert [row.pay_date.year for row in superseded] == [2013, 2013]


def test_stored_payments_are_clustered_by_user_id(spark, warehouse):
    feed_df = make_feed_df(
        spark, *(make_delivery(user_id=i % 7, pay_doc_num=i) for i in range(70))
    )
    payments.replace_payment_years(warehouse, feed_df, [2019])
    payments.hash_payment_years(warehouse, "test", [2019])
    for table in ("ods_payment", "ods_payment_hashed"):
        (file,) = open_parquet_files(warehouse, table)
        assert file.read()["user_id"].to_pylist() == [i // 10 for i in range(70)]


@pytest.mark.parametrize(("keys", "tasks"), [(40, 2), (400, 17)])
def test_integrity_check_partitions_scale_with_reference_count(
    spark, old_vault, configure, keys, tasks
):
    configure({"spark.strongroom.maxGroupRows": "10"})
    for offset, name in enumerate([migration.OLD_PAY_LINK, migration.OLD_SAT_PAY]):
        rows = [{"pay_pk": key + offset} for key in range(keys)]
        old_vault[name] = make_df(spark, INHERITED_VAULT_SCHEMAS[name], rows)
    violations_df = migration.find_integrity_violations(old_vault).where(
        "column_name = 'pay_pk'"
    )
    plan = get_executed_plan(violations_df)
    assert (
        re.search(rf"hashpartitioning\(pay_pk#\w+, {tasks}\)", plan)
        and "Join" not in plan
    )
    assert to_multiset(violations_df, "finding", "key_value") == to_multiset(
        [("missing_parent", str(keys))]
    )


def test_report_joins_do_not_shuffle_hex_digests(spark, odd_sources, as_if_large):
    report_df = vault_report_rows(spark, odd_sources)
    assert get_shuffle_schemas(report_df) and not find_hex_digest_columns(
        get_shuffle_schemas(report_df)
    )
    assert {len(row.pay_pk) for row in report_df.collect()} == {32}
