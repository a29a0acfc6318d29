from __future__ import annotations

import pytest

import corpus_pipeline
from strongroom.sources.tables import read_sources
from strongroom.storage import scratch
from strongroom.storage.scratch import as_table
from tests.llm.support import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.llm.test_mixing import expected_word_targets, words_by_source
from tests.llm.test_near_copies import (
    brute_force_similar_pairs,
    reference_components,
    shingles,
)
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import to_multiset, get_executed_plan


def test_each_stage_processes_previous_stage_output(spark, small_sources):
    docs, benchmark = read_sources(spark, small_sources, "documents", "benchmark")
    docs = docs.union(documents(spark, [(-1, "1 2 3", "en", "src0")]))
    results = [docs.sort("doc_id").collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = as_table(stage(spark, docs, small_sources))
        results.append(docs.sort("doc_id").collect())
    raw, lang_filtered, deduped, decontaminated, mixed, sharded = results

    assert set(lang_filtered) <= set(raw[1:]) and len(lang_filtered) >= 0.97 * len(raw)
    components = reference_components(
        len(lang_filtered),
        brute_force_similar_pairs([shingles(doc.text) for doc in lang_filtered]),
    )
    assert (
        deduped
        == [lang_filtered[root] for root in sorted(set(components))]
        != lang_filtered
    )
    items = [item.text for item in benchmark.collect()]
    expected_decontaminated = [
        doc for doc in deduped if not any(item in doc.text for item in items)
    ]
    assert decontaminated == expected_decontaminated != deduped
    assert words_by_source(mixed) == pytest.approx(
        expected_word_targets(words_by_source(decontaminated)), abs=0.5
    )
    assert to_multiset(row[:5] for row in sharded) == to_multiset(mixed)
    assert_shards_balanced_and_contiguous(sharded, 40)
    assert to_multiset(corpus_pipeline.run(spark, small_sources)) == to_multiset(
        sharded
    )


def test_sharding_colocates_duplicates_but_not_texts_sharing_only_a_heading(
    spark, small_sources
):
    # The texts and their heading are synthetic.
    same_heading_texts = [
        f"Accept all cookies\n{random_text(i, 10)}" for i in range(10)
    ]
    duplicates = [f"Accept all cookies\n{random_text('copied', 10)}"] * 3
    docs = make_numbered_documents(
        spark,
        [
            *same_heading_texts,
            *duplicates,
            *(random_text(i, 10) for i in range(13, 800)),
        ],
    )
    sharded = (
        corpus_pipeline.assign_shards(spark, docs, small_sources)
        .sort("doc_id")
        .collect()
    )
    assert len({row.shard for row in sharded[:10]}) > 5
    assert len({row.shard for row in sharded[10:13]}) == 1
    assert_shards_balanced_and_contiguous(sharded, 40)


def test_sharding_colocates_similar_texts_below_near_duplicate_threshold(
    spark, small_sources
):
    # Synthetic pairs of texts that share 80% of their words.
    texts = [
        f"{random_text(f'shared {i // 2}', 80)} {random_text(i, 20)}"
        for i in range(200)
    ]
    docs = make_numbered_documents(
        spark, [*texts, *(random_text(i, 10) for i in range(200, 800))]
    )
    assert (
        len(
            set(
                reference_components(
                    200, brute_force_similar_pairs([shingles(text) for text in texts])
                )
            )
        )
        == 200
    )
    sharded = (
        corpus_pipeline.assign_shards(spark, docs, small_sources)
        .sort("doc_id")
        .collect()
    )
    assert sum(sharded[i].shard == sharded[i + 1].shard for i in range(0, 200, 2)) > 25
    assert_shards_balanced_and_contiguous(sharded, 40)


def test_sharding_does_not_run_python_on_executors(spark, small_sources, monkeypatch):
    plans, original_write = [], scratch._written

    def record_plan_and_write(df, path):
        plans.append(get_executed_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", record_plan_and_write)
    docs = make_numbered_documents(
        spark, [random_text(i % 190, 10) for i in range(200)]
    )
    sharded_df = corpus_pipeline.assign_shards(spark, docs, small_sources)
    assert plans
    for plan in [*plans, get_executed_plan(sharded_df)]:
        assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_sources, stage):
    result = stage(spark, make_edge_case_documents(spark), small_sources)
    assert result.dtypes[:5] == documents(spark, []).dtypes and result.collect()
    assert stage(spark, documents(spark, []), small_sources).collect() == []
