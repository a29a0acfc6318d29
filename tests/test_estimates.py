"""Tests that compare approximate queries with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import col, when

from strongroom.analytics.queries import approx_district_payers
from strongroom.quality.profiles import QUANTILES, find_hot_keys
from strongroom.quality.queries import (
    approx_hot_keys,
    approx_payment_quantiles,
    audit_sample,
)
from strongroom.runs import PAYMENT_YEARS
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    clean_deliveries,
    get_dated_deliveries,
)
from strongroom.sources.tables import read_source


@pytest.fixture(params=["odd_sources", "medium_sources"])
def sources(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(spark, sources):
    return read_source(spark, sources, "stg_payment")


def test_payer_estimates_are_within_five_percent(spark, sources, feed):
    district_by_user = dict(
        read_source(spark, sources, "mdm_user").select("id", "district").collect()
    )
    payers = defaultdict(list)
    for row in get_dated_deliveries(feed, PAYMENT_YEARS).collect():
        if row.user_id in district_by_user:
            payers[district_by_user[row.user_id], row.pay_date.year].append(row.user_id)

    estimates = approx_district_payers(spark, sources).collect()
    assert len(estimates) == len(payers)
    for district, year, row_count, yearly_estimate, cumulative_estimate in estimates:
        cumulative_payers = {
            payer
            for pay_year in range(2013, year + 1)
            for payer in payers[district, pay_year]
        }
        assert row_count == len(payers[district, year])
        assert yearly_estimate == pytest.approx(
            len(set(payers[district, year])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_payers), rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_rank_error(spark, sources, feed):
    groups = defaultdict(list)
    for row in get_dated_deliveries(feed, having=["sum"]).collect():
        groups[row.pay_date.year, row.pay_doc_type].append(row.sum)

    estimates = approx_payment_quantiles(spark, sources).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts, n = sorted(groups[row.pay_year, row.pay_doc_type]), row.row_count
        assert n == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, probability in QUANTILES.items():
            estimate = row[name]
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)


def test_finds_all_hot_keys_and_excludes_infrequent_keys(spark, sources, feed):
    rows = (
        clean_deliveries(feed)
        .select(col("user_id").cast("string"), "account", "phone")
        .collect()
    )
    counts = Counter(
        item for row in rows for item in row.asDict().items() if item[1] is not None
    )
    hot_keys = {
        (row[0], row[1]): row for row in approx_hot_keys(spark, sources).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(rows)} <= set(
        hot_keys
    )
    for key, row in hot_keys.items():
        assert row.total_rows == len(rows) and counts[key] >= 0.004 * len(rows)
        assert abs(row.estimated_rows - counts[key]) <= 0.001 * len(rows)


def test_hot_keys_remain_accurate_when_sketches_overflow(spark):
    bucket = col("id") % 10_000
    key = when(bucket < 50, -1).when(bucket < 89, -2).when(bucket > 3000, col("id"))
    keys_df = spark.range(400_000, numPartitions=7).select(key.alias("key"))
    [row] = find_hot_keys(keys_df, ["key"]).collect()
    assert (row.key_value, row.total_rows) == ("-1", 400_000)
    assert row.estimated_rows == pytest.approx(2000, abs=400)


def test_audit_sample_is_unbiased_with_exact_size_per_stratum(spark, sources, feed):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for row in get_dated_deliveries(feed, PAYMENT_YEARS, having=DOCUMENT_KEY).collect():
        strata[row.pay_date.year, row.pay_doc_type].add(row.pay_doc_num)
    sample_rows = audit_sample(spark, sources).collect()
    for year, doc_type, doc_num, stratum_size in sample_rows:
        assert doc_num in strata[year, doc_type] and stratum_size == len(
            strata[year, doc_type]
        )
        sampled[year, doc_type].append(doc_num)

    bias = 0
    for stratum, doc_nums in strata.items():
        assert (
            len(set(sampled[stratum]))
            == len(sampled[stratum])
            == math.ceil(len(doc_nums) / 100)
        )
        median_doc_num = median(doc_nums)
        bias += sum(
            (doc_num > median_doc_num) - (doc_num < median_doc_num)
            for doc_num in sampled[stratum]
        )
    assert abs(bias) <= 5 * math.sqrt(len(sample_rows))
