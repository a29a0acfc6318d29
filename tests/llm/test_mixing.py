from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from strongroom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mix_plan,
    mix_documents,
)
from strongroom.llm.queries import source_mix
from strongroom.sources.tables import read_source
from tests.llm.support import (
    EDGE_CASE_ROWS,
    max_task_share,
    documents,
    make_edge_case_documents,
    random_text,
    collect_with_task_id,
)
from tests.support import to_multiset, get_executed_plan, make_df


def size(text):
    return len((text or "").encode().split())


def words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += size(row.text)
    return word_counts


def expected_word_targets(sizes):
    """Allocate all words by cyclic weights 5, 2, 1, redistributing any excess over 3 epochs."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def make_weights_df(spark, **weights):
    return make_df(spark, {"source": "string", "weight": "double"}, weights.items())


def test_each_source_meets_its_word_target(spark, medium_sources):
    docs = read_source(spark, medium_sources, "documents").collect()
    sizes = words_by_source(docs)
    plan = source_mix(spark, medium_sources)
    rows = plan.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc.doc_id, size(doc.text)) for doc in docs
    )
    for source, target in expected_word_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        epochs = [row.taken / row.size for row in source_rows]
        assert max(epochs) - min(epochs) <= 1 and max(epochs) <= 3
    assert "Python" not in get_executed_plan(
        plan
    ) and "SinglePartition" not in get_executed_plan(plan)


def test_sampling_follows_hash_order_regardless_of_partitioning(spark, configure):
    docs = documents(
        spark, [(i, random_text(i, 1 + i % 9), "en", "web") for i in range(300)]
    )
    config = MixConfig(make_weights_df(spark, web=1), share=0.4)
    rows = build_mix_plan(docs, config).orderBy("draw").collect()
    remaining_words = round(rows[0].target)
    for row in rows:
        assert row.taken == min(remaining_words, row.size)
        remaining_words -= row.taken

    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(build_mix_plan(docs.repartition(5), config)) == to_multiset(rows)


def test_edge_case_rows_are_mixed_as_planned(spark):
    docs = make_edge_case_documents(spark)
    config = MixConfig(assign_cyclic_weights(docs, [5, 2, 1]))
    assert to_multiset(build_mix_plan(docs, config), "doc_id", "size") == to_multiset(
        (doc_id, size(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    mixed = mix_documents(docs, config)
    assert mixed.columns == docs.columns
    assert words_by_source(mixed.collect()) == pytest.approx(
        expected_word_targets(words_by_source(docs.collect()))
    )


def test_cutoff_within_duplicate_rows_truncates_only_one(spark):
    docs = documents(
        spark, [(1, " a\tb  c d ", "en", "web")] * 3 + [(2, "unwanted", "en", "spam")]
    )
    mixed = mix_documents(docs, MixConfig(make_weights_df(spark, web=2), share=19 / 13))
    full_text = " a\tb  c d "
    assert to_multiset(mixed, "epoch", "text") == to_multiset(
        [(0, full_text)] * 3 + [(1, full_text), (1, " a\tb  c")]
    )


def test_identical_rows_do_not_cause_task_skew(spark, as_if_large):
    docs = documents(spark, [(None, "a b c d", "en", None)] * 1000)
    weights = make_df(spark, {"source": "string", "weight": "double"}, [(None, 1.0)])
    config = MixConfig(weights, share=2402 / 4000)
    plan = build_mix_plan(docs, config).collect()
    mixed = collect_with_task_id(mix_documents(docs, config))
    assert Counter(row.taken for row in plan) == {4: 600, 2: 1, 0: 399}
    assert Counter(row.text for row in mixed) == {"a b c d": 600, "a b": 1}
    assert max_task_share(mixed) < 0.3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    config = MixConfig(assign_cyclic_weights(docs, [1]))
    assert to_multiset(build_mix_plan(docs, config), "target", "taken") == to_multiset(
        [(0.0, 0)] * len(rows)
    )
    assert mix_documents(docs, config).isEmpty()
