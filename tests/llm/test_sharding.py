from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from strongroom.llm.queries import shard_assignment
from strongroom.llm.sharding import (
    assign_balanced_shards,
    build_edges_by_key,
    write_shards,
)
from strongroom.sources.tables import read_source
from tests.llm.support import (
    EDGE_CASE_ROWS,
    max_task_share,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    collect_with_task_id,
)
from tests.support import to_multiset, get_executed_plan, make_df


def make_edges_df(spark, pairs):
    return make_df(spark, {"a": "bigint", "b": "bigint"}, pairs)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_duplicates_are_colocated_and_shards_are_balanced(spark, medium_sources):
    texts = dict(
        read_source(spark, medium_sources, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sharded_df = shard_assignment(spark, medium_sources)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert "Python" not in get_executed_plan(sharded_df)


def test_communities_are_colocated_even_when_all_rows_have_edges(spark):
    rng = random.Random(0)
    pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if a % 40 == b % 40 and rng.random() < 0.6
    ]
    docs = make_numbered_documents(spark, [""] * 400)
    edges = make_edges_df(spark, pairs)

    def edge_cut_ratio(passes):
        rows = assign_balanced_shards(docs, edges, 4, passes=passes).collect()
        assert_shards_balanced_and_contiguous(rows, 4)
        shard_by_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_id[a] != shard_by_id[b] for a, b in pairs) / len(pairs)

    assert edge_cut_ratio(0) > 0.7 and edge_cut_ratio(6) < 0.2


def test_oversized_group_fills_a_shard_and_assignment_is_deterministic(
    spark, configure
):
    docs = make_numbered_documents(
        spark, ["hot" if i % 3 == 0 else str(i) for i in range(203)]
    )
    edges = build_edges_by_key(docs, col("text"))
    rows = assign_balanced_shards(docs, edges, 10).collect()
    assert_shards_balanced_and_contiguous(rows, 10)
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) >= 20

    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        assign_balanced_shards(docs.repartition(5), edges, 10)
    ) == to_multiset(rows)


def test_skew_handling_spreads_identical_rows_without_changing_result(spark, request):
    docs = documents(spark, [(None, None)] * 900 + [(i, str(i)) for i in range(100)])
    edges = make_edges_df(spark, [(1, 2), (1, 3), (4, 5)])
    expected = to_multiset(assign_balanced_shards(docs, edges, 7, passes=0))

    request.getfixturevalue("as_if_large")
    rows = collect_with_task_id(assign_balanced_shards(docs, edges, 7, passes=0))
    assert_shards_balanced_and_contiguous(rows, 7)
    assert to_multiset(row[:-1] for row in rows) == expected
    assert max_task_share(rows) < 0.3


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_edge_case_inputs_round_trip_through_parquet(spark, tmp_path, shards):
    edges = make_edges_df(spark, [(5, 2), (2, 5), (5, 5), (None, 1), (3, 777)])
    sharded_df = assign_balanced_shards(make_edge_case_documents(spark), edges, shards)
    assert sharded_df.columns == make_edge_case_documents(spark).columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_shards_balanced_and_contiguous(rows, shards)
    assert to_multiset(row[:4] for row in rows) == to_multiset(EDGE_CASE_ROWS)


def test_empty_input_returns_empty_result(spark):
    assert assign_balanced_shards(
        documents(spark, []), make_edges_df(spark, []), 40
    ).isEmpty()
