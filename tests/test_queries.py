"""Test each query against its reference SQL, where one exists."""

from __future__ import annotations

import pytest

from strongroom.catalogue import discover_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Queries that use a different code path for large groups or batches.
SIZE_DEPENDENT_QUERIES = [
    "payment_amount_outliers",
    "payment_corrections",
    "payment_upsert",
    "sat_user_compaction",
    "stream_feed_match",
    "stream_ods_load",
    "stream_payment_report",
    "stream_sat_user",
    "stream_user_segments",
    "suspected_double_payments",
    "user_attribute_history",
]
# Queries that still return rows, or need special handling, when the input is empty.
EMPTY_CASE_QUERIES = [
    "batch_load_bound",
    "merged_user_survivors",
    "payer_groups",
    "report_cube",
    "source_profile",
    "stream_payment_report",
    "stream_sat_user",
]
REPORT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("payment_report", "report_fact"))
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_sources(spark, odd_sources, name):
    rows = assert_matches_sql(
        QUERIES[name](spark, odd_sources), QUERIES[name], odd_sources
    )
    assert rows, "the odd sources should give every query something to find"


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_matches_sql_on_realistic_sources(spark, small_sources, name):
    assert_matches_sql(
        QUERIES[name](spark, small_sources), QUERIES[name], small_sources
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_large_data_code_paths(spark, odd_sources, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_sources), QUERIES[name], odd_sources)


@pytest.mark.parametrize("name", EMPTY_CASE_QUERIES)
def test_matches_sql_on_empty_sources(spark, empty_sources, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_sources), QUERIES[name], empty_sources
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_estimates_and_models_return_no_rows_on_empty_sources(
    spark, empty_sources, name
):
    assert QUERIES[name](spark, empty_sources).collect() == []
