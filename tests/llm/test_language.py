from __future__ import annotations

import zlib

import numpy as np
import pytest

from strongroom.llm.byte_network import ByteNetwork
from strongroom.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)
from strongroom.llm.queries import language_predictions
from strongroom.sources.tables import read_source
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset

ALPHABETS = {"latin": "abcdefghijklmnop", "cyrillic": "абвгдежзик", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_text(i, 40, ALPHABETS[lang]), lang)
        for i in range(20)
        for lang in ALPHABETS
    ]
    return train_language_model(documents(spark, rows), steps=150)


def test_predicts_language_of_held_out_documents(spark, medium_sources):
    lang_by_id = dict(
        read_source(spark, medium_sources, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = language_predictions(spark, medium_sources).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in lang_by_id
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (2, 3), 4, rng)
    windows = rng.integers(200, size=(5, 9))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        max_grad_idx = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_grad_idx] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_grad_idx], rel=0.05
        )
        parameter.flat[max_grad_idx] -= 1e-3


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{random_text(1, 5_000)} {random_text(2, 20_000, ALPHABETS['greek'])}"
    row = with_language(make_numbered_documents(spark, [text]), model).first()
    assert row.lang_pred == "greek" and 0.8 < row.score < 0.95


def test_filter_drops_texts_without_allowed_dominant_language(spark, model):
    texts = [random_text(7, 60, alphabet) for alphabet in ALPHABETS.values()]
    docs = make_numbered_documents(spark, [*texts, " ".join(texts), "1 + 1", None])
    assert to_multiset(filter_by_language(docs, model), "doc_id") == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert to_multiset(
        filter_by_language(docs, model, ["greek"]), "doc_id"
    ) == to_multiset([(2,)])


def test_training_and_prediction_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = with_language(docs, train_language_model(docs, steps=20)).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("en", "fr") if has_letter else ("und",))
        assert (0 < row.score <= 1) if has_letter else row.score == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert (
        with_language(empty_df, model).isEmpty()
        and filter_by_language(empty_df, model).isEmpty()
    )
    predictions = with_language(make_numbered_documents(spark, ["a"]), model)
    assert to_multiset(predictions, "lang_pred", "score") == to_multiset([("und", 0.0)])
