"""Skew-aware exact deduplication that avoids shuffling duplicates of the most frequent texts.

A Misra-Gries sketch finds candidate heavy-hitter digests. These are counted exactly and their
surviving rows are broadcast, so their duplicates are resolved map-side. Every other digest accounts
for less than `heavy_share` of the rows and is deduplicated with a regular shuffle.

Texts are compared by SHA-256, with null treated as an empty string. The row with the largest
`doc_id` is kept; null ids rank last. Among identical rows, exactly one is kept. Other columns are
ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)

from strongroom.llm.columns import text_or_empty
from strongroom.storage.scratch import as_table, working_tables

HEAVY_HITTER_SHARE = 1 / 4096


def find_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 per row, reading the texts once."""
    digests = as_table(_compute_digests(docs))
    heavy_hitters = broadcast(_find_heavy_hitters(digests, heavy_share))
    digest_window = Window.partitionBy("text_sha256")
    long_tail = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "winner": F.max("entry").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return long_tail.unionByName(digests.join(heavy_hitters, "text_sha256")).select(
        "entry.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("entry.row") == col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    with working_tables(docs.sparkSession) as materialize:
        heavy_hitters = broadcast(
            _find_heavy_hitters(materialize(_compute_digests(docs)), heavy_share)
        )
    joined = docs.select(struct("*").alias("row"), _text_digest()).join(
        heavy_hitters, "text_sha256", "left"
    )
    is_candidate = isnull("winner") | col("row.doc_id").eqNullSafe(col("winner.doc_id"))
    rank = row_number().over(
        Window.partitionBy("text_sha256").orderBy(desc("row.doc_id"))
    )
    return (
        joined.where(is_candidate)
        .withColumn("place", rank)
        .where("place = 1")
        .select("row.*")
    )


def misra_gries(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return at most 1 / `support` values, including all with a relative frequency over `support`.

    `freqItems` is Spark's Misra-Gries aggregate. Each task keeps 1 / `support` counters and
    decrements them all when none is free for a new value. Only these summaries are shuffled, and
    they are merged the same way. Spark's minimum support of 0.0001 caps the result at 10,000 rows.
    """
    summary = df.freqItems([column], support).toDF("values")
    return summary.select(explode("values").alias(column))


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return digests with unique row ids. The ids are nondeterministic: materialize before reuse."""
    entry = struct("doc_id", monotonically_increasing_id().alias("row"))
    return docs.select(entry.alias("entry"), _text_digest())


def _find_heavy_hitters(digests: DataFrame, support: float) -> DataFrame:
    """Return the surviving row and size of each group whose exact frequency exceeds `support`."""
    candidates = broadcast(misra_gries(digests, "text_sha256", support))
    groups = digests.join(candidates, "text_sha256", "left_semi").groupBy("text_sha256")
    group_stats = groups.agg(
        F.max("entry").alias("winner"), count("*").alias("group_size")
    )
    return as_table(
        group_stats.where(col("group_size") > max(1, support * digests.count()))
    )
