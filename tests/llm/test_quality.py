from __future__ import annotations

import numpy as np
import pytest

from strongroom.llm.quality import CoTrainingConfig, score_with_model, score_quality
from strongroom.llm.queries import quality_scores
from strongroom.sources.tables import read_source, read_sources
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import to_multiset, make_df


def make_labels_df(spark, rows):
    return make_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sources):
    docs, labels = read_sources(spark, large_sources, "documents", "labels")
    scores, model = score_quality(docs, labels.where("doc_id % 5 > 0"))
    held_out = labels.where("doc_id % 5 = 0").withColumnRenamed("quality", "truth")
    eval_pdf = scores.join(held_out, "doc_id").toPandas()
    assert (eval_pdf.keep == eval_pdf.truth).mean() > 0.97
    assert (eval_pdf.metadata_quality.round() == eval_pdf.truth).mean() > 0.93
    assert eval_pdf.quality.mean() == pytest.approx(eval_pdf.truth.mean(), abs=0.02)
    assert all(
        classifier.examples > labels.count()
        for classifier in model.classifiers.values()
    )


def test_co_training_extends_metadata_classifier_to_unlabeled_sources(
    spark, medium_sources
):
    docs, labels = read_sources(spark, medium_sources, "documents", "labels")
    high_quality_df = docs.join(labels.where("quality = 1"), "doc_id")
    texts = [row.text for row in high_quality_df.sort("doc_id").take(300)]
    # Uppercasing simulates low quality without changing length, line count or compression ratio.
    rows = [
        (
            i,
            text if i % 2 else text.upper(),
            "en",
            f"{'old' if i < 150 else 'new'} {i % 2}",
        )
        for i, text in enumerate(texts)
    ]

    def accuracy_on_new_sources(num_rounds):
        train_labels = make_labels_df(spark, [(i, i % 2) for i in range(150)])
        scores, _ = score_quality(
            documents(spark, rows), train_labels, CoTrainingConfig(exchanges=num_rounds)
        )
        new_source_rows = scores.where("doc_id >= 150").collect()
        return np.mean(
            [round(row.metadata_quality) == row.doc_id % 2 for row in new_source_rows]
        )

    assert accuracy_on_new_sources(0) < 0.75 and accuracy_on_new_sources(2) > 0.9


def test_trained_model_reproduces_scores_and_handles_edge_case_rows(
    spark, small_sources
):
    docs, labels = read_sources(spark, small_sources, "documents", "labels")
    scores, model = score_quality(
        docs, labels, CoTrainingConfig(attributes=("source",), exchanges=1)
    )
    assert to_multiset(score_with_model(docs.drop("lang"), model)) == to_multiset(
        scores
    )
    edge_case_scores = score_with_model(make_edge_case_documents(spark), model).where(
        "quality between 0 and 1"
    )
    assert to_multiset(edge_case_scores, "doc_id") == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert score_with_model(documents(spark, []), model).collect() == []


def test_query_scores_every_document(spark, small_sources):
    docs = read_source(spark, small_sources, "documents")
    assert to_multiset(quality_scores(spark, small_sources), "doc_id") == to_multiset(
        docs, "doc_id"
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0), (2, 0), (3, 0), (5, 1), (5, 1), (4, 0), (4, 1), (None, 1), (9, None)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    rows = score_quality(
        make_edge_case_documents(spark), make_labels_df(spark, labels)
    )[0].collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for row in rows for score in row[2:])
    assert labels or {row[1:] for row in rows} == {(True, 0.5, 0.5, 0.5)}


def test_empty_input_returns_empty_result(spark):
    assert (
        score_quality(documents(spark, []), make_labels_df(spark, [(1, 1)]))[
            0
        ].collect()
        == []
    )
