from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from strongroom.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from strongroom.llm.queries import exact_copy_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support import to_multiset, get_executed_plan


def max_id_by_text(rows):
    ids_by_text = {text or "": [] for _, text, *_ in rows}
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    return {text: max(doc_ids, default=None) for text, doc_ids in ids_by_text.items()}


def test_query_matches_reference_sql(spark, medium_sources):
    result = exact_copy_groups(spark, medium_sources)
    assert to_multiset(result) == run_reference_sql(exact_copy_groups, medium_sources)
    assert "Python" not in get_executed_plan(result)


@pytest.mark.parametrize("heavy_share", [0.001, 0.2, 1.0])
def test_broadcast_and_shuffle_paths_agree_on_edge_case_rows(spark, heavy_share):
    max_ids = max_id_by_text(EDGE_CASE_ROWS)
    group_sizes = Counter(text or "" for _, text, *_ in EDGE_CASE_ROWS)
    result = find_exact_duplicates(make_edge_case_documents(spark), heavy_share)
    assert to_multiset(result.drop("kept")) == to_multiset(
        (
            doc_id,
            max_ids[text or ""],
            group_sizes[text or ""],
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert to_multiset(result.where("kept"), "doc_id") == to_multiset(
        (doc_id,) for doc_id in max_ids.values()
    )

    deduped_df = drop_exact_duplicates(make_edge_case_documents(spark), heavy_share)
    assert deduped_df.columns == make_edge_case_documents(spark).columns
    assert to_multiset(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == to_multiset(max_ids.items())


def test_misra_gries_finds_all_heavy_hitters_across_partitions(spark):
    texts = ["hot"] * 330 + ["warm"] * 101 + [f"rare {i}" for i in range(569)]
    candidates = to_multiset(
        misra_gries(make_numbered_documents(spark, texts).repartition(7), "text", 0.1)
    )
    assert {("hot",), ("warm",)} <= set(candidates) and len(candidates) <= 10


def test_heavy_hitter_duplicates_are_removed_before_shuffle(spark):
    plan = get_executed_plan(
        find_exact_duplicates(make_numbered_documents(spark, ["hot"] * 50 + ["a", "b"]))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "LeftAnti" in plan.split("Exchange hashpartitioning")[1]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
