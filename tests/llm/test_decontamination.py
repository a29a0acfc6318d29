from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.decontamination import drop_contaminated, with_leaks
from strongroom.llm.edit_matching import PigeonholeMatcher, find_best_match
from strongroom.llm.queries import benchmark_leaks
from strongroom.llm.words import TokenizedTexts
from strongroom.sources.tables import read_sources
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset, make_df


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of the text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_token != text_token),
                )
            )
    return min(row)


def sequence_strategy(max_size):
    return st.lists(st.sampled_from("abc"), max_size=max_size)


def make_items_df(spark, rows):
    return make_df(spark, {"item_id": "bigint", "text": "string"}, rows)


@given(sequence_strategy(90), sequence_strategy(120))
def test_bit_parallel_distance_matches_dp_reference(pattern, text):
    assert find_best_match(pattern, text)[0] == min_substring_edit_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(sequence_strategy(14), max_size=4),
    st.lists(sequence_strategy(40), min_size=1),
    st.integers(0, 99),
)
def test_pigeonhole_matcher_finds_all_matches_within_edit_threshold(
    items, texts, percent
):
    def to_text_array(rows):
        return pa.array(map(" ".join, rows), pa.string())

    results = PigeonholeMatcher(
        range(len(items)), to_text_array(items), percent
    ).matches(to_text_array(texts))
    for text, matches in zip(texts, results):
        distances = [
            (i, min_substring_edit_distance(item, text))
            for i, item in enumerate(items)
            if item
        ]
        expected = [
            (i, edits)
            for i, edits in distances
            if 100 * edits <= percent * len(items[i])
        ]
        assert [match[:2] for match in matches] == expected


@given(st.lists(st.text("aAbé1 ,\n字😀", max_size=12), min_size=1))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    token_lists = [re.findall("字|[abé1]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(pa.array(texts))
    all_tokens = [token for tokens in token_lists for token in tokens]
    assert tokenized.owner.tolist() == [
        i for i, tokens in enumerate(token_lists) for _ in tokens
    ]
    assert (
        len({*zip(all_tokens, tokenized.hashes())})
        == len({*all_tokens})
        == len({*tokenized.hashes()})
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_sources):
    docs, items = (
        df.collect()
        for df in read_sources(spark, medium_sources, "documents", "benchmark")
    )
    expected = [
        (doc.doc_id, any(item.text in doc.text for item in items)) for doc in docs
    ]
    assert to_multiset(
        benchmark_leaks(spark, medium_sources), "doc_id", "contaminated"
    ) == to_multiset(expected)
    assert any(contaminated for _, contaminated in expected)


@pytest.mark.parametrize("block_characters", [100, 10_000])
def test_locates_edited_items_at_end_of_long_texts(spark, block_characters):
    items = [random_text(f"item {i}", 20) for i in range(3)]
    words = items[1].split()
    prefix = f"😀 {random_text('lead', 60_000)} "
    edited_item = ",\n".join(
        [*words[:3], "new", *words[3:9], *words[10:15], "x", "y", *words[17:]]
    ).upper()
    texts = [f"{prefix}{edited_item}.", " ".join(words[:15]), f"{items[2]} {items[0]}"]
    leaks_df = with_leaks(
        make_numbered_documents(spark, texts),
        make_items_df(spark, enumerate(items)),
        20,
        block_characters,
    )
    assert [row.leaks for row in leaks_df.orderBy("doc_id").collect()] == [
        [(1, 4, len(prefix), len(prefix) + len(edited_item))],
        [],
        [(0, 0, len(items[2]) + 1, len(texts[2])), (2, 0, 0, len(items[2]))],
    ]


def test_handles_edge_case_rows_and_items(spark):
    duplicate_text = random_text("twice", 30)
    docs = make_edge_case_documents(spark)
    items = make_items_df(
        spark,
        [(None, duplicate_text), (None, duplicate_text), (1, None), (2, ""), (3, "?!")],
    )
    rows = with_leaks(docs, items).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    assert all(
        row.leaks == [(None, 0, 0, len(duplicate_text))] * (row.text == duplicate_text)
        for row in rows
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        row for row in docs.collect() if row.text != duplicate_text
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_numbered_documents(spark, ["a"]), make_items_df(spark, [])
        ).count()
        == 1
    )
    assert (
        with_leaks(documents(spark, []), make_items_df(spark, [(1, "a")])).collect()
        == []
    )
