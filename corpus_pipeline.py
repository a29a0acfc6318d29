"""Pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the `documents` schema. The first stage drops null and empty texts, but every stage
accepts them, as well as null ids, duplicate rows, extra columns and empty tables. See each stage's
operator for how these cases are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.language import filter_by_language, train_language_model
from strongroom.llm.mixing import MixConfig, assign_cyclic_weights, mix_documents
from strongroom.llm.near_copies import drop_near_duplicates
from strongroom.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from strongroom.llm.sharding import (
    assign_balanced_shards,
    build_edges_by_key,
    write_shards,
)
from strongroom.llm.shingles import shingle_sketch
from strongroom.session import build_session
from strongroom.sources.tables import read_source
from strongroom.storage.scratch import as_table, working_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHINGLE_WORDS = 5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the `benchmark` table."""
    benchmark = read_source(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents keep their original ids."""
    mixed = mix_documents(docs, MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    return mixed.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, co-locating documents with high text overlap.

    Duplicates have already been removed, so exact matching would produce no edges. Instead,
    documents are linked when their two smallest shingle hashes match. Identical texts always match;
    others match with a probability of roughly their Jaccard similarity squared, so a shared line of
    boilerplate rarely creates an edge.
    """
    sketch = xxhash64(shingle_sketch(SHINGLE_WORDS, 2)).alias("sketch")
    edges = build_edges_by_key(as_table(docs.select("doc_id", sketch)), col("sketch"))
    return assign_balanced_shards(docs.select(*DOCUMENT_COLUMNS), edges, NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_source(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialise:
        for _, stage in upstream_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return as_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.source), args.output)


if __name__ == "__main__":
    main()
