"""Corpus operators with their production settings, applied to the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, md5, size, unhex

from strongroom.llm.columns import text_or_empty
from strongroom.llm.decontamination import with_leaks
from strongroom.llm.exact_copies import find_exact_duplicates
from strongroom.llm.language import train_language_model, with_language
from strongroom.llm.mixing import MixConfig, assign_cyclic_weights, build_mix_plan
from strongroom.llm.near_copies import find_near_duplicates
from strongroom.llm.quality import score_quality
from strongroom.llm.sharding import assign_balanced_shards, build_edges_by_key
from strongroom.llm.style_tree import extract_main_texts
from strongroom.llm.toxicity import train_severity_model, with_severity
from strongroom.sources.tables import read_source, read_sources
from strongroom.storage.scratch import as_table

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
NUM_TOXIC_GRADES = 3


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_texts(read_source(spark, source_dir, "pages"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_source(spark, source_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = with_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, by content and by metadata."""
    scores, _ = score_quality(*read_sources(spark, source_dir, "documents", "labels"))
    return scores


def toxicity_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's expected toxicity grade, from 0 (non-toxic) to 3."""
    docs, labels = read_sources(spark, source_dir, "documents", "labels")
    model = train_severity_model(docs, labels, "toxic", split_into=NUM_TOXIC_GRADES)
    return with_severity(docs, model).select(
        "doc_id", "toxic", "severity", "grade", "p_toxic"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark test items, listing the items and their positions."""
    docs_with_leaks = with_leaks(
        *read_sources(spark, source_dir, "documents", "benchmark")
    )
    return docs_with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_source(spark, source_dir, "documents"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicates(read_source(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_source(spark, source_dir, "documents")
    plan = build_mix_plan(docs, MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    text_bytes = text_or_empty().cast("binary")
    docs = as_table(
        read_source(spark, source_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(md5(text_bytes)).alias("digest"),
        )
    )
    sharded_docs = assign_balanced_shards(
        docs, build_edges_by_key(docs, col("digest")), NUM_SHARDS, "digest"
    )
    return sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
