"""All credentials and digests in these tests are random, synthetic values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from strongroom.llm.secret_scan import (
    find_common_words,
    scan_secrets,
    find_secret_candidates,
    train_secret_model,
)
from tests.llm.support import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import to_multiset

PLACEHOLDER_WORDS = [
    "your",
    "value",
    "goes",
    "here",
    "sample",
    "insert",
    "change",
    "later",
]


def make_snippets(spark, seed):
    """Generate secrets (even IDs), each paired with a false positive that differs in one feature."""
    rng, rows = random.Random(seed), []

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(40):
        hex_digits = "0123456789abcdef"
        for secret, false_positive, path in [
            (
                f"token = {random_string(hex_digits, 40)}",
                f"commit {random_string(hex_digits, 40)}",
                "src/app",
            ),
            (
                f"token = {random_string(hex_digits, 40)}",
                f"token = {random_string(hex_digits, 40)}",
                "tests/fixtures",
            ),
            (
                f"password={random_string('aeghilnorstuv', 20)}",
                f"password={random_string(PLACEHOLDER_WORDS, 4)}",
                "src/app",
            ),
            (
                f"key: {random_string('abc123', 24)}",
                f"key: {random_string('abc', 12)}{random_string('123', 12)}",
                "src/app",
            ),
        ]:
            rows += [
                (len(rows), secret, "en", "src/app"),
                (len(rows) + 1, false_positive, "en", path),
            ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    findings = find_secret_candidates(make_snippets(spark, "training"), "source")
    return train_secret_model(
        findings.withColumn("is_secret", col("doc_id") % 2 == 0),
        frozenset(PLACEHOLDER_WORDS),
    )


def test_random_forest_rejects_held_out_false_positives(spark, model):
    rows = scan_secrets(make_snippets(spark, "held out"), model, "source").collect()
    assert len(rows) == 320
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in rows) >= 0.97 * len(
        rows
    )


def test_random_forest_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        scan_secrets(make_snippets(spark, "held out"), model, "source")
        .where("is_secret")
        .count()
    )


def test_locates_all_candidate_kinds_in_long_texts(spark):
    cases = {
        "assigned": ('"PAYMENT_GATEWAY_API_KEY": "', "hunter22", '"'),
        "url_password": ("db://root:", "s3cr3t", "@host"),
        "long_token": ("é ", "AKIA" + "Q7" * 8, "."),
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "QUJD\nREVG==",
            "\n-----END",
        ),
    }
    text = " ".join([random_text("lead", 60_000), *map("".join, cases.values())])
    rows = find_secret_candidates(
        make_numbered_documents(spark, [text]), "source"
    ).collect()
    assert [(row.kind, row.value) for row in rows] == [
        (kind, parts[1]) for kind, parts in cases.items()
    ]
    assert all(text[row.start : row.stop] == row.value for row in rows)


def test_extracts_full_private_key_body_from_pem_and_pgp_formats(spark):
    keys = [
        (
            "RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES,0A\r\n\r\n",
            "QUJD\r\nRA==",
        ),
        ("PGP PRIVATE KEY BLOCK-----\nVersion: 2\n\n", "QUJD\nRA==\n=c3Vt"),
        (r"PRIVATE KEY-----\n", r"QUJD\nRA=="),
        (r"EC PRIVATE KEY-----\r\nProc-Type: 4,ENCRYPTED\r\n\r\n", r"QUJD\r\nRA=="),
    ]
    docs = make_numbered_documents(
        spark, [f"-----BEGIN {header}{body}\n-----END" for header, body in keys]
    )
    assert to_multiset(
        find_secret_candidates(docs, "source"), "doc_id", "kind", "value"
    ) == to_multiset((i, "private_key", body) for i, (_, body) in enumerate(keys))


def test_long_whitespace_after_key_header_does_not_hang_scan(spark):
    text = f"-----BEGIN PRIVATE KEY-----{' ' * 500_000}! pwd=abc123"
    assert to_multiset(
        find_secret_candidates(make_numbered_documents(spark, [text]), "source"),
        "value",
    ) == to_multiset([("abc123",)])


def test_finds_most_common_words_across_documents(spark):
    docs = make_numbered_documents(
        spark, ["The cat and the dog", None, "", "THE end and 123 123 123 a a a a"]
    )
    assert find_common_words(docs, size=2) == {"the", "and"}


def test_scan_handles_edge_case_rows_and_redacts_values(spark, model):
    findings = scan_secrets(make_edge_case_documents(spark), model, "source")
    assert to_multiset(findings, "doc_id", "start", "stop", "preview") == to_multiset(
        [(9, 0, 300_000, "xxxx")]
    )
    null_id_duplicates = documents(spark, [(None, "pwd=abc123")] * 2)
    assert to_multiset(
        scan_secrets(null_id_duplicates, model, "source"), "doc_id", "preview"
    ) == to_multiset([(None, "a")] * 2)
    assert scan_secrets(documents(spark, []), model, "source").collect() == []


@pytest.mark.parametrize(
    ("label", "verdict"), [(None, True), (True, True), (False, False)]
)
def test_training_handles_single_class_or_unlabeled_findings(spark, label, verdict):
    docs = make_numbered_documents(spark, ["pwd=abc123", "pwd=xyz789"])
    findings = find_secret_candidates(docs, "source").withColumn(
        "is_secret", lit(label)
    )
    result = scan_secrets(
        docs, train_secret_model(findings, frozenset(), trees=5), "source"
    )
    assert to_multiset(result, "is_secret") == to_multiset([(verdict,)] * 2)
