from __future__ import annotations

import numpy as np
import pytest

from strongroom.llm.ordinal import SparseBinaryMatrix, fit_ordinal
from strongroom.llm.queries import toxicity_severity
from strongroom.llm.toxicity import train_severity_model, with_severity
from strongroom.sources.tables import read_sources
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset, make_df

# Synthetic placeholder words for insults, keyed by severity grade.
INSULTS = {0: "", 1: "zurvy", 2: "quaxter", 5: "wryxous"}


def make_labels_df(spark, rows):
    return make_df(spark, {"doc_id": "bigint", "grade": "int"}, rows)


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [0, 1, 2.5]
    thresholds = [-0.5, 1.5, 3]
    features = rng.random((20_000, 3)) < 0.4
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseBinaryMatrix(*np.nonzero(features), features.shape), ranks, penalty=0
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_severity_matches_expected_grade_regardless_of_insult_position(spark):
    grades = list(INSULTS) * 60
    docs_df = make_numbered_documents(
        spark,
        [f"{random_text(i, 20)} {INSULTS[grade]}" for i, grade in enumerate(grades)],
    )
    model = train_severity_model(
        docs_df, make_labels_df(spark, enumerate(grades)), "grade"
    )
    test_df = make_numbered_documents(
        spark,
        [
            f"{random_text('new', 30_000, 'rstu')} {word.upper()}!"
            for word in INSULTS.values()
        ],
    )
    rows = with_severity(test_df, model).orderBy("doc_id").collect()
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in INSULTS
    ]
    assert [row.severity for row in rows] == pytest.approx(list(INSULTS), abs=0.25)


@pytest.mark.parametrize("room", [{}, {"shared_slots": 16}])
def test_detects_insults_outside_top_features(spark, room):
    # Synthetic placeholder words that simulate a large vocabulary of insults.
    insults = [random_text(i, 4, "qrstuvwxyz").replace(" ", "") for i in range(40)]
    suffixes = insults * 10 + [""] * 800
    docs_df = make_numbered_documents(
        spark, [f"{random_text(i, 20)} {word}" for i, word in enumerate(suffixes)]
    )
    labels_df = make_labels_df(
        spark, [(i, int(bool(word))) for i, word in enumerate(suffixes)]
    )
    model = train_severity_model(docs_df, labels_df, "grade", max_features=8, **room)

    test_df = make_numbered_documents(
        spark, [f"{random_text('new', 2000)} {word}" for word in ["", *insults]]
    )
    rows = with_severity(test_df, model).orderBy("doc_id").collect()
    assert [row.toxic for row in rows] == [False] + [True] * len(insults)
    assert len(model.weights) <= 2 * (8 + room.get("shared_slots", 2048))


def test_high_recall_and_specificity_on_holdout_set(spark, large_sources):
    docs_df, labels_df = read_sources(spark, large_sources, "documents", "labels")
    model = train_severity_model(
        docs_df, labels_df.where("doc_id % 5 > 0"), "toxic", split_into=3
    )
    holdout_df = docs_df.join(
        labels_df.where("doc_id % 5 = 0").withColumnRenamed("toxic", "truth"), "doc_id"
    )
    confusion_matrix = to_multiset(with_severity(holdout_df, model), "truth", "toxic")
    assert len(model.thresholds) == 3
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 99 * confusion_matrix[0, True]


def test_toxicity_severity_grades_every_document(spark, small_sources):
    rows = toxicity_severity(spark, small_sources).collect()
    [docs_df] = read_sources(spark, small_sources, "documents")
    assert to_multiset(row[:1] for row in rows) == to_multiset(docs_df, "doc_id")
    assert all(0 <= row.severity <= 3 and row.toxic == (row.grade > 0) for row in rows)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(5, 1)],
        [(1, 1), (2, 0), (5, 1), (5, 1), (4, 0), (4, 1), (None, 1), (9, None)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    model = train_severity_model(
        make_edge_case_documents(spark), make_labels_df(spark, labels), "grade", 3
    )
    rows = with_severity(make_edge_case_documents(spark), model).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    assert {row.severity for row in rows if not row.text} == {
        min(row.severity for row in rows)
    }
    assert len(labels) > 1 or not any(row.toxic for row in rows)


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    model = train_severity_model(empty_df, make_labels_df(spark, [(1, 1)]), "grade")
    assert with_severity(empty_df, model).isEmpty()
