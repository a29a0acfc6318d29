"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from importlib import resources

from pyspark.sql.functions import length, lit, spark_partition_id

from tests.support import to_multiset, connect_duckdb, make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """
    before content count cut digest draw entry epoch first grade group hashes identity key label
    lang_pred leaks place range row rows score set_id shard size slot start text_key text_sha256
    toxic value weight winner words
""".split()


def random_text(seed, word_count, letters="abcdefghijklmnop"):
    """Generate `word_count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(word_count)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n", "en", None),
    (4, "12 34 !?", None, "web"),
    (5, random_text("twice", 30), "en", "web"),
    (5, random_text("twice", 30), "en", "web"),
    (5, random_text("another text under that id", 30), "en", "books"),
    (None, random_text("twice", 30), "en", "books"),
    (None, random_text("nameless", 30), "fr", None),
    (None, None, None, None),
    (-(2**63), "Ünï 文字化け \x00 😀 x", "fr", "Ж"),
    (2**63 - 1, random_text("very long", 120_000), "en", "web"),
    (9, "x" * 300_000, "en", "books"),
]


def documents(spark, rows):
    """Create a document DataFrame with `n_chars` added. Rows may omit trailing columns."""
    docs_df = make_df(spark, DOCUMENT_SCHEMA, list(rows))
    return docs_df.withColumn("n_chars", length("text").cast("bigint"))


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_colliding_columns(df):
    return df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMN_NAMES, "dotted.name"], lit("kept"))
    )


def make_edge_case_documents(spark):
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


def collect_with_task_id(df):
    """Collect the rows, adding each row's Spark partition ID as `task`."""
    return df.withColumn("task", spark_partition_id()).collect()


def max_task_share(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


def run_reference_sql(query, source_dir):
    """Run the query's reference SQL file in DuckDB and return the rows as a multiset."""
    statement = (
        resources.files("strongroom.llm").joinpath(f"{query.__name__}.sql").read_text()
    )
    return to_multiset(connect_duckdb(source_dir).sql(statement).fetchall())
