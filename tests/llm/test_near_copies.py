from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import greatest, least, lit

from strongroom.llm import metric_join
from strongroom.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_pairs,
    find_near_duplicates,
)
from strongroom.llm.queries import near_copy_groups
from strongroom.llm.regions import find_similar_pairs, find_spanning_pairs
from strongroom.storage.scratch import as_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
    run_reference_sql,
)
from tests.support import to_multiset


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent=75):
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    }


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts(seed, num_clusters, cluster_size):
    """Generate clusters by repeatedly mutating base texts, some of which share half their words."""
    rng, texts = random.Random(seed), []
    for cluster in range(num_clusters):
        members = [
            f"{random_text(cluster // 2, 30)} {random_text(f'own {cluster}', 30)}".split()
        ]
        while len(members) < cluster_size:
            words = list(rng.choice(members))
            pos = rng.randrange(55)
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng.random(), rng.randint(1, 3)
            ).split()
            members.append(words)
        texts += map(" ".join, members)
    return texts


def test_query_matches_reference_sql(spark, medium_sources):
    result = near_copy_groups(spark, medium_sources)
    assert to_multiset(result) == run_reference_sql(near_copy_groups, medium_sources)


@pytest.mark.parametrize("task_load", [1_000_000, 12_000])
def test_components_match_brute_force(spark, task_load):
    threshold_texts = ["a b c d e f g h", "A b\tc  d e\nf g", "a b c d e f"]
    short_texts = ["one two", "One  Two", "one two three", "Ä", "ä"]
    texts = [
        *make_near_duplicate_texts(1, 4, 40),
        *threshold_texts,
        *short_texts,
        *short_texts[:1],
    ]
    sets = [shingles(text) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_components(len(sets), brute_force_similar_pairs(sets)),
    )
    result = find_near_duplicates(
        make_numbered_documents(spark, texts), SimilarityConfig(task_load=task_load)
    )
    assert to_multiset(result, "doc_id", "n_shingles", "component_id") == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(task_load=15_000), SimilarityConfig(2, percent=40)]
)
def test_each_similar_pair_is_returned_once(spark, similarity):
    texts = make_near_duplicate_texts(2, 4, 25)
    pairs, members = find_jaccard_pairs(
        make_numbered_documents(spark, [*texts, texts[0]]), similarity
    )
    sets = [shingles(text, similarity.width) for text in texts]
    assert to_multiset(
        pairs, least("doc_a", "doc_b"), greatest("doc_a", "doc_b"), "jaccard"
    ) == to_multiset(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, similarity.percent)
    )
    assert members.count() == len(texts) + 1


def test_pivot_partitioning_splits_large_region_without_losing_pairs(
    spark, monkeypatch
):
    sets = [shingles(text) for text in make_near_duplicate_texts(3, 10, 20)]
    shingle_ids = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    rows = [
        (i, len(shingle_set), sorted(map(shingle_ids.get, shingle_set)))
        for i, shingle_set in enumerate(sets)
    ]
    sets_df = as_table(
        spark.createDataFrame(rows, "set_id long, size long, hashes array<long>")
    )
    original_fn = metric_join._thinned_out
    split_results = []

    def record_splits(*args):
        split_results.append(original_fn(*args))
        return split_results[-1]

    monkeypatch.setattr(metric_join, "_thinned_out", record_splits)
    region_df = sets_df.withColumns(
        {"region": lit(0).cast("long"), "centrality": lit(1.0)}
    )
    pairs = metric_join.metric_join(sets_df, region_df, 75, 50_000, False, as_table)
    assert set(to_multiset(pairs)) == brute_force_similar_pairs(sets)
    assert split_results[0].count() == 1


@settings(deadline=None, max_examples=30)
@given(
    st.integers(0, 10_000), st.sampled_from([50, 75, 90]), st.sampled_from([0.0, 0.4])
)
def test_local_join_finds_each_pair_once_and_skips_replica_only_pairs(
    seed, percent, replica_fraction
):
    sets = [shingles(text) for text in make_near_duplicate_texts(seed, 8, 12)]
    is_replica = np.random.default_rng(seed).random(len(sets)) < replica_fraction
    pairs = find_similar_pairs(
        [np.array(sorted(map(hash, shingle_set))) for shingle_set in sets],
        is_replica,
        percent,
    )
    expected = {
        (a, b)
        for a, b in brute_force_similar_pairs(sets, percent)
        if not (is_replica[a] and is_replica[b])
    }
    assert to_multiset(np.sort(pairs).tolist()) == to_multiset(expected)
    spanning_pairs = find_spanning_pairs(pairs, len(sets)).tolist()
    assert reference_components(len(sets), spanning_pairs) == reference_components(
        len(sets), expected
    )


def test_handles_edge_case_rows(spark):
    duplicate_text = random_text("twice", 30)
    actual = to_multiset(
        find_near_duplicates(make_edge_case_documents(spark)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == to_multiset(
        (doc_id, len(shingles(text)), 5 if text == duplicate_text else doc_id)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduped_df.columns == make_edge_case_documents(spark).columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        {row[:2] for row in EDGE_CASE_ROWS} - {(None, duplicate_text)}
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
