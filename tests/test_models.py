"""Tests for the models: out-of-sample accuracy, data leakage and edge-case handling."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from strongroom.functions.text import clean_text
from strongroom.history.users import resolve_merge_survivors
from strongroom.models import (
    anomalies,
    duplicates,
    forecast,
    lapse,
    legal_type,
    queries,
    segments,
)
from strongroom.operators.slices import exclude_years
from strongroom.runs import PAYMENT_YEARS
from strongroom.sources.payments import get_current_payments, get_dated_deliveries
from strongroom.sources.tables import read_source, read_sources
from strongroom.sources.users import get_user_profiles
from tests.support import (
    to_multiset,
    make_delivery,
    make_feed_df,
    make_df,
    user,
    make_users_df,
)


def get_last_pay_dates(feed, year):
    payments = get_dated_deliveries(feed, [year], having=["user_id"])
    return dict(payments.groupBy("user_id").agg(F.max("pay_date")).collect())


def test_lapse_scores_have_high_auc_and_match_lapse_rate(spark, medium_sources):
    feed = read_source(spark, medium_sources, "stg_payment")
    rows = queries.payer_lapse_model(spark, medium_sources).collect()
    assert {row.user_id: row.last_pay_date for row in rows} == get_last_pay_dates(
        feed, 2019
    )

    retained_payers = get_last_pay_dates(feed, 2020)
    scores = np.array([row.lapse_score for row in rows])
    lapsed = np.array([row.user_id not in retained_payers for row in rows])
    auc = (scores[lapsed][:, None] > scores[~lapsed]).mean()
    assert auc >= 0.8
    assert scores.mean() == pytest.approx(lapsed.mean(), abs=0.06)


def test_target_year_does_not_leak_into_lapse_scores(spark, odd_sources):
    feed, master_data = read_sources(spark, odd_sources, "stg_payment", "mdm_user")
    with_future, without_future = (
        dict(
            lapse.score_lapse_risk(df, get_user_profiles(master_data), 2019)
            .drop("last_pay_date")
            .collect()
        )
        for df in (feed, exclude_years(feed, "pay_date", [2020, 2021]))
    )
    assert with_future == pytest.approx(without_future)
    assert with_future and all(0 <= score <= 1 for score in with_future.values())


def test_lapse_score_defaults_to_half_without_history(spark):
    scores = lapse.score_lapse_risk(
        make_feed_df(spark, make_delivery()),
        get_user_profiles(make_users_df(spark)),
        2019,
    )
    assert to_multiset(scores, "user_id", "lapse_score") == to_multiset([(1, 0.5)])


def test_lapse_model_trains_on_history_before_first_run(spark):
    feed = make_feed_df(spark, make_delivery(), make_delivery("2012-12-30", user_id=2))
    scores = lapse.score_lapse_risk(feed, get_user_profiles(make_users_df(spark)), 2019)
    assert to_multiset(scores, "user_id", "lapse_score") == to_multiset([(1, 2 / 3)])


def test_legal_type_model_beats_majority_class_baseline(spark, medium_sources):
    rows = queries.legal_type_model(spark, medium_sources).collect()
    labelled = [row for row in rows if row.known_type]
    [(_, majority_count)] = Counter(row.known_type for row in labelled).most_common(1)
    error_count = sum(row.predicted_type != row.known_type for row in labelled)
    assert error_count <= 0.7 * (len(labelled) - majority_count)


def test_legal_type_label_does_not_leak_into_prediction(spark, odd_sources):
    feed, master_data = read_sources(spark, odd_sources, "stg_payment", "mdm_user")
    training_label = when(F.year("registered_at") < 2016, col("legal_type"))
    unmasked, masked = (
        to_multiset(
            legal_type.predict_legal_types(feed, users, 2016).drop("known_type")
        )
        for users in (master_data, master_data.withColumn("legal_type", training_label))
    )
    assert unmasked and unmasked == masked
    assert all(
        label in ("individual", "company") and 0 <= confidence <= 1
        for _, label, confidence in unmasked
    )


@pytest.mark.parametrize(("label", "expected"), [(" Company", "company"), (" ", None)])
def test_legal_type_model_handles_zero_or_one_class(spark, label, expected):
    master_data = make_users_df(spark, user(1, legal_type=label), user(2, "2019-01-01"))
    feed = make_feed_df(
        spark, make_delivery(), make_delivery(user_id=2, sum=None, pay_date="n/a")
    )
    predicted = legal_type.predict_legal_types(feed, master_data, 2018).where(
        "user_id = 2"
    )
    assert to_multiset(predicted, "known_type", "predicted_type") == to_multiset(
        [("individual", expected)]
    )


@pytest.mark.parametrize("types_per_pass", [1000, 12])
def test_legal_type_model_handles_many_classes(spark, monkeypatch, types_per_pass):
    monkeypatch.setattr(legal_type, "_TYPES_PER_PASS", types_per_pass)
    labelled = [user(user_id, legal_type=f"type {user_id}") for user_id in range(30)]
    master_data = make_users_df(
        spark, *labelled, *(user(user_id, "2019-01-01") for user_id in range(30, 60))
    )
    feed = make_feed_df(
        spark,
        *(
            make_delivery(user_id=user_id, sum=str(2 ** (user_id % 30)))
            for user_id in range(60)
        ),
    )
    predicted = legal_type.predict_legal_types(feed, master_data, 2018).drop(
        "known_type"
    )
    assert to_multiset(predicted) == to_multiset(
        (user_id + 30, f"type {user_id}", 1.0) for user_id in range(30)
    )


def test_segments_have_low_within_cluster_variance(spark, medium_sources):
    pdf = queries.payer_segments(spark, medium_sources).toPandas()
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.payments), np.log(pdf.mean_sum)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize(("other_sum", "segment_count"), [("100", 1), ("900", 2)])
def test_payers_with_identical_rfm_share_a_segment(spark, other_sum, segment_count):
    double_payments = [
        make_delivery("2020-12-30", pay_doc_num=doc_num) for doc_num in (1, 2)
    ]
    other_payments = [
        make_delivery(sum="-5"),
        make_delivery("n/a"),
        make_delivery("2020-12-30", other_sum, user_id=2),
    ]
    rfm_df = segments.compute_payer_rfm(
        make_feed_df(spark, *double_payments, *other_payments), PAYMENT_YEARS
    )
    assert to_multiset(rfm_df) == to_multiset(
        [(1, 1, 1, 100.0), (2, 1, 1, float(other_sum))]
    )
    assert len(to_multiset(segments.with_segments(rfm_df), "segment")) == segment_count


@pytest.mark.parametrize("year", [2019, 2020])
def test_forecast_beats_seasonal_naive_baseline(spark, medium_sources, year):
    feed, master_data = read_sources(spark, medium_sources, "stg_payment", "mdm_user")
    revenue_df = forecast.compute_monthly_revenue(
        feed, get_user_profiles(master_data), range(year - 1, year + 1)
    )
    actuals = Counter(
        {
            (district, month): float(revenue)
            for district, month, revenue in revenue_df.collect()
        }
    )

    model_error = naive_error = 0.0
    for row in queries.district_revenue_forecast(spark, medium_sources, year).collect():
        assert (
            float(row.last_year_sum) == actuals[row.district, row.pay_month.month - 1]
        )
        actual = actuals[row.district, row.pay_month.month + 11]
        model_error += abs(row.forecast_sum - actual)
        naive_error += abs(float(row.last_year_sum) - actual)
    assert 0 < model_error <= 0.9 * naive_error


def test_forecast_is_finite_and_has_no_target_year_leakage(spark, odd_sources):
    feed, master_data = read_sources(spark, odd_sources, "stg_payment", "mdm_user")
    with_future, without_future = (
        to_multiset(
            forecast.forecast_district_revenue(df, get_user_profiles(master_data), 2020)
        )
        for df in (feed, exclude_years(feed, "pay_date", [2020, 2021]))
    )
    assert with_future and with_future == without_future
    assert all(math.isfinite(row[-1]) for row in with_future)


def test_first_year_revenue_affects_forecast(spark, small_sources):
    feed, master_data = read_sources(spark, small_sources, "stg_payment", "mdm_user")
    with_first_year, without_first_year = (
        to_multiset(
            forecast.forecast_district_revenue(df, get_user_profiles(master_data), 2020)
        )
        for df in (feed, exclude_years(feed, "pay_date", [2013]))
    )
    assert with_first_year != without_first_year


def test_seasonal_trend_fit_is_robust_to_outlier():
    months = np.arange(60)
    expected = (1000 + 20 * months) * (1 + 0.1 * np.cos(months * np.pi / 6))
    observed = np.where(months == 40, 10 * expected, expected)[:48]
    assert forecast.fit_seasonal_trend(observed)[48:] == pytest.approx(
        expected[48:], rel=0.03
    )


def test_per_payer_anomalies_rank_first(spark):
    def make_monthly_payments(user_id, amount, **overrides):
        return [
            make_delivery(
                f"2019-{month:02}-20", str(amount + month), user_id=user_id, **overrides
            )
            | {"pay_doc_num": month, "billing_period": f"2019-{month}"}
            for month in range(1, 13)
        ]

    normal_payments = [
        row for payer in (1, 2, 3) for row in make_monthly_payments(payer, 100)
    ]
    normal_large_payments = make_monthly_payments(4, 10_000, pay_doc_type="TRANSFER")
    injected_anomalies = {
        "amount": make_delivery(sum="10000", pay_doc_num=91),
        "timing": make_delivery("2020-11-20", user_id=2, pay_doc_num=92),
        "document": make_delivery(user_id=3, pay_doc_type="CASH", pay_doc_num=93),
    }
    payments = get_current_payments(
        make_feed_df(
            spark,
            *normal_payments,
            *normal_large_payments,
            *injected_anomalies.values(),
        )
    )
    scores = anomalies.score_anomalies(
        payments, get_user_profiles(make_users_df(spark, user(1), user(2)))
    )
    top_ranked = anomalies.with_review_rank(scores).where("review_rank <= 3")
    assert to_multiset(top_ranked, "reason", "pay_doc_num") == to_multiset(
        (reason, row["pay_doc_num"]) for reason, row in injected_anomalies.items()
    )


def test_every_payment_has_finite_score_and_unique_rank(spark, odd_sources):
    rows = (
        queries.payment_anomaly_scores(spark, odd_sources)
        .orderBy("review_rank")
        .collect()
    )
    payment_count = get_current_payments(
        read_source(spark, odd_sources, "stg_payment")
    ).count()
    assert [row.review_rank for row in rows] == list(range(1, payment_count + 1))
    scores = [row.anomaly_score for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_matching_weights_identifiers_by_rarity_and_skips_merged_pairs(spark):
    # The phone numbers are synthetic test data.
    identifiers_by_user = {
        1: ("+999 (000) 11-11", "A"),
        2: ("+9990001111", "A"),
        3: ("unknown", "FAMILY"),
        4: ("unknown", "FAMILY"),
        5: ("+9990005555", "B"),
        6: ("+9990005555", "C"),
        **dict.fromkeys(range(10, 40), ("", "CASH DESK")),
    }
    rows = [
        make_delivery(user_id=user_id, phone=phone, account=account)
        for user_id, (phone, account) in identifiers_by_user.items()
    ]
    survivors = make_df(
        spark, {"user_id": "bigint", "survivor_id": "bigint"}, [(5, 6), (6, 6)]
    )
    users = get_user_profiles(make_users_df(spark, *map(user, identifiers_by_user)))
    proposals = duplicates.propose_merges(
        make_feed_df(spark, *rows), users, survivors
    ).collect()

    scores = {(row.user_id, row.match_id): row.match_score for row in proposals}
    cash_desk_pairs = {
        (user_id, match_id)
        for user_id in range(11, 40)
        for match_id in range(10, user_id)
    }
    assert set(scores) == {(2, 1), (4, 3), *cash_desk_pairs}
    assert scores[2, 1] > 0.9 > 0.5 > scores[4, 3] > 0.1 > scores[11, 10]


def test_matching_finds_similar_users_when_neither_is_first_in_a_block(spark):
    # The short phone number is synthetic test data.
    rows = [
        make_delivery(user_id=user_id, phone=None, account="SHOP")
        for user_id in range(1, 20)
    ]
    rows += [
        make_delivery(user_id=user_id, phone="12-34", account=None)
        for user_id in (0, 7, 15)
    ]
    empty_survivors = make_df(spark, {"user_id": "bigint", "survivor_id": "bigint"}, [])
    users = get_user_profiles(make_users_df(spark, *map(user, range(20))))
    proposals = duplicates.propose_merges(
        make_feed_df(spark, *rows), users, empty_survivors
    )
    assert proposals.orderBy(desc("match_score")).first()[:4] == (15, 7, 1, 1)


def compute_brute_force_scores(identifiers_by_user, attributes):
    """Score every pair of users that share a (kind, identifier) by brute force."""
    user_counts = Counter(
        key for identifiers in identifiers_by_user.values() for key in identifiers
    )
    scores = {}
    for match_id, user_id in combinations(sorted(identifiers_by_user), 2):
        if shared := identifiers_by_user[user_id] & identifiers_by_user[match_id]:
            log_odds = duplicates.PRIOR_LOG_ODDS
            for kind, weight in duplicates.IDENTIFIER_WEIGHTS.items():
                rarity = sum(
                    1 / (user_counts[key] - 1) for key in shared if key[0] == kind
                )
                log_odds += weight * math.log2(1 + rarity)
            for name, (
                match_weight,
                mismatch_weight,
            ) in duplicates.ATTRIBUTE_WEIGHTS.items():
                values = {attributes[user_id][name], attributes[match_id][name]}
                log_odds += (
                    0
                    if None in values
                    else match_weight if len(values) == 1 else mismatch_weight
                )
            scores[user_id, match_id] = round(1 / (1 + math.exp(-log_odds)), 6)
    return scores


def collect_match_scores(proposals):
    return {(row.user_id, row.match_id): row.match_score for row in proposals.collect()}


@pytest.mark.parametrize("min_score", [0.0, 0.1, 0.5])
def test_proposals_match_brute_force_pairs_meeting_min_score(
    spark, as_if_large, min_score
):
    # The short phone numbers are synthetic test data.
    rng = random.Random(0)
    rows = []
    identifiers_by_user = defaultdict(set)
    for user_id in [*range(60)] * 5:
        phone, account = (str(int(rng.expovariate(rate))) for rate in (0.03, 0.15))
        rows.append(make_delivery(user_id=user_id, phone=phone, account=account))
        identifiers_by_user[user_id] |= {("phone", phone), ("account", account)}
    schema = {
        "user_id": "bigint",
        **dict.fromkeys(duplicates.ATTRIBUTE_WEIGHTS, "string"),
    }
    users = make_df(
        spark,
        schema,
        [
            (user_id, *rng.choices(["A", "A", "B", None], k=3))
            for user_id in identifiers_by_user
        ],
    )
    empty_survivors = make_df(spark, {"user_id": "bigint", "survivor_id": "bigint"}, [])

    scores = compute_brute_force_scores(
        identifiers_by_user, {row.user_id: row for row in users.collect()}
    )
    expected = {pair: score for pair, score in scores.items() if score >= min_score}
    proposals = duplicates.propose_merges(
        make_feed_df(spark, *rows), users, empty_survivors, min_score
    )
    assert len(expected) > 5 and collect_match_scores(proposals) == pytest.approx(
        expected, abs=2e-6
    )


def test_matching_query_returns_all_pairs_meeting_review_threshold(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = read_sources(
        spark, source_dir, "stg_payment", "mdm_user", "mdm_user_merge"
    )
    feed, master_data, merges = tables
    cleaned_columns = {name: clean_text(name) for name in duplicates.ATTRIBUTE_WEIGHTS}
    users = {
        row.user_id: row
        for row in get_user_profiles(master_data).withColumns(cleaned_columns).collect()
    }
    survivors = dict(
        resolve_merge_survivors(merges).select("user_id", "survivor_id").collect()
    )
    identifiers_by_user = defaultdict(set)
    for user_id, *identifier in duplicates.extract_identifiers(feed).collect():
        if (survivor_id := survivors.get(user_id, user_id)) in users:
            identifiers_by_user[survivor_id].add(tuple(identifier))

    scores = compute_brute_force_scores(identifiers_by_user, users)
    expected = {pair: score for pair, score in scores.items() if score >= 0.1}
    actual = collect_match_scores(queries.duplicate_user_matching(spark, source_dir))
    assert expected and not expected.keys() - actual.keys()
    assert actual == pytest.approx(expected, abs=2e-6)


def test_shared_identifier_counts_match_set_intersections(spark, odd_sources):
    feed, master_data = read_sources(spark, odd_sources, "stg_payment", "mdm_user")
    phones = defaultdict(set)
    accounts = defaultdict(set)
    for row in feed.collect():
        phones[row.user_id] |= {"".join(filter(str.isdigit, row.phone or ""))} - {""}
        accounts[row.user_id] |= {(row.account or "").strip(" ").upper()} - {""}

    empty_survivors = make_df(spark, {"user_id": "bigint", "survivor_id": "bigint"}, [])
    proposals = duplicates.propose_merges(
        feed, get_user_profiles(master_data), empty_survivors
    ).collect()
    assert len(proposals) > 20
    for user_id, match_id, *shared_counts in (row[:4] for row in proposals):
        assert shared_counts == [
            len(identifiers[user_id] & identifiers[match_id])
            for identifiers in (phones, accounts)
        ]


def test_proposed_pairs_are_unique_on_edge_case_sources(spark, odd_sources):
    pairs = to_multiset(
        queries.duplicate_user_matching(spark, odd_sources), "user_id", "match_id"
    )
    assert set(pairs.values()) == {1} and all(
        match_id < user_id for user_id, match_id in pairs
    )
