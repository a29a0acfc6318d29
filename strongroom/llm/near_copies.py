"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Matching pairs are found by `metric_join`. Pivots cannot separate unrelated texts, which all lie at
distance 1 from every pivot. The join therefore starts from regions of texts that share a rare
shingle, chosen so that every matching pair shares a region. There is no sampling or capping; only a
64-bit shingle hash collision could affect a similarity score.

Null and blank texts have no shingles and never match, even with each other. Every row is treated as
a document, even if its id is null or duplicated. Identical texts are deduplicated before the join.
Other columns do not affect matching, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from strongroom.llm.columns import text_or_empty, with_struct_fields
from strongroom.llm.metric_join import metric_join
from strongroom.llm.shingles import shingle_set
from strongroom.operators.graphs import connected_components
from strongroom.operators.joins import join_lookup
from strongroom.storage.scratch import Materializer, as_table, working_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`width`) and minimum Jaccard similarity for a match (`percent`).

    `task_load` is the approximate maximum number of shingles a task compares at once. It does not
    affect the result.
    """

    width: int = 5
    percent: int = 75
    task_load: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, text_key, n_shingles, component_id, first) per row.

    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    `first` flags the document with that id and its duplicate rows; ties are broken by text digest.
    """
    with working_tables(docs.sparkSession) as materialize:
        df, shingle_sets, pairs = _similarity_join(
            docs, config, materialize, spanning=True
        )
        components = connected_components(pairs).toDF("set_id", "component")
        text_components = shingle_sets.join(components, "set_id").select(
            "text_key", "component"
        )
        unmatched_key = when(isnull("component"), col("text_key")).alias("text_key")
        blank_doc_id = when(col("n_shingles") == 0, col("doc_id")).alias("doc_id")
        df = join_lookup(df, text_components, ["text_key"], "left")
        df = materialize(
            df.withColumn("group", struct("component", unmatched_key, blank_doc_id))
        )

        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key")
        representatives = df.groupBy("group").agg(F.min(sort_key).alias("head"))
        labelled_df = join_lookup(df, representatives, ["group"]).withColumns(
            {"component_id": col("head.doc_id"), "first": sort_key == col("head")}
        )
        return as_table(
            labelled_df.select(
                "doc_id", "text_key", "n_shingles", "component_id", "first"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of the `first` document in each component, preserving all columns."""
    representative_keys = (
        find_near_duplicates(docs, config)
        .where("first")
        .select(_doc_key(col("text_key")))
    )
    return _select_rows_by_key(docs, representative_keys)


def find_jaccard_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a document-to-text mapping.

    Each pair appears once as (text_a, text_b, doc_a, doc_b, jaccard), using each text's smallest
    id. The mapping is (doc_id, text_key, n_shingles). The number of pairs is quadratic in cluster
    size; `find_near_duplicates` avoids enumerating them.
    """
    with working_tables(docs.sparkSession) as materialize:
        df, shingle_sets, pairs = _similarity_join(
            docs, config, materialize, spanning=False
        )
        matches, shingle_sets = pairs.distinct(), shingle_sets.select(
            "set_id", "text_key", "doc_id", "hashes"
        )
        for side in "ab":
            matches = join_lookup(
                matches,
                shingle_sets.toDF(side, f"text_{side}", f"doc_{side}", f"set_{side}"),
                [side],
            )
        overlap = F.size(array_intersect("set_a", "set_b"))
        jaccard = (overlap / (F.size("set_a") + F.size("set_b") - overlap)).alias(
            "jaccard"
        )
        return as_table(
            matches.select("text_a", "text_b", "doc_a", "doc_b", jaccard)
        ), as_table(df)


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256)).substr(1, 16).alias("text_key")


def _doc_key(text_key: Column) -> Column:
    return struct("doc_id", text_key.alias("text_key")).alias("identity")


def _select_rows_by_key(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Select one row per (id, text) key. Duplicate texts differ in id, which avoids hot keys."""
    keyed_docs = docs.select(_doc_key(_text_key()), struct("*").alias("row"))
    return (
        keyed_docs.join(doc_keys, "identity", "semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def _similarity_join(
    docs: DataFrame, config: SimilarityConfig, materialize: Materializer, spanning: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, the shingle sets of distinct candidate texts, and matching set_id pairs."""
    docs = docs.select("doc_id", "text")
    flagged_docs = _prefilter_candidates(docs, config, materialize)
    candidates = (
        flagged_docs.where("may_link")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidate_docs = _select_rows_by_key(
        docs, candidates.select(_doc_key(col("text_key")))
    )
    shingle_sets = materialize(
        _build_shingle_sets(candidate_docs, shingle_set(config.width))
    )
    regions = materialize(
        _assign_initial_regions(shingle_sets, config.percent, materialize)
    )
    pairs = metric_join(
        shingle_sets, regions, config.percent, config.task_load, spanning, materialize
    )
    return flagged_docs.drop("may_link"), shingle_sets, pairs


def _build_shingle_sets(docs: DataFrame, shingles: Column) -> DataFrame:
    shingle_sets = with_struct_fields(docs, shingles, ["size", "hashes"])
    set_id = monotonically_increasing_id().alias("set_id")
    return shingle_sets.select(set_id, "doc_id", _text_key(), "size", "hashes")


def _prefilter_candidates(
    docs: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Flag match candidates, returning (doc_id, text_key, n_shingles, may_link) for each row.

    At a 75% threshold, a text cannot match if over 25% of its shingles are unique to it. Counting
    shingles in 1.5 times that fraction of the hash range is enough to rule out most texts.
    """
    max_unique_pct = 100 - config.percent
    with working_tables(docs.sparkSession) as materialize_temp:
        sampled_shingles = shingle_set(
            config.width, share=min(1.0, max(0.05, 1.5 * max_unique_pct / 100))
        )
        shingle_sets = materialize_temp(_build_shingle_sets(docs, sampled_shingles))
        unique_counts = (
            shingle_sets.select("set_id", explode("hashes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), count("*").alias("texts"))
            .where("texts = 1")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        size = col("size")
        num_unique = coalesce("own", lit(0))
        is_candidate = ((size > 0) & (100 * num_unique <= max_unique_pct * size)).alias(
            "may_link"
        )
        joined_df = shingle_sets.join(unique_counts, "set_id", "left")
        return materialize(
            joined_df.select(
                "doc_id", "text_key", size.alias("n_shingles"), is_candidate
            )
        )


def _assign_initial_regions(
    shingle_sets: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Return (region, set_id, size, centrality) such that every matching pair shares a region.

    A shingle's region is the smallest set_id with that shingle in its prefix, so shingles shared by
    the same texts map to one region. A positional filter excludes a set if it has too few shingles
    from that position onward to match even the smallest set with that prefix shingle.
    """
    prefix_shingles = materialize(_select_prefix_shingles(shingle_sets, threshold_pct))
    regions = prefix_shingles.groupBy("shingle").agg(
        F.min("set_id").alias("region"),
        F.min("size").alias("least"),
        count("*").alias("sets"),
    )
    can_match = (100 + threshold_pct) * col("left") >= threshold_pct * (
        col("size") + col("least")
    )
    members = join_lookup(
        prefix_shingles, regions.where("sets > 1"), ["shingle"]
    ).where(can_match)
    return members.select("region", "set_id", "size", "centrality").distinct()


def _select_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest one shared with a match.

    In ascending frequency order, these are the shared shingles at which at least `threshold_pct`
    percent of the set remains (`left`). Centrality is the mean number of sets sharing each shingle.
    """
    shingles = shingle_sets.select("set_id", "size", explode("hashes").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").count().where("count > 1")
    sorted_sets = (
        join_lookup(shingles, shingle_counts, ["shingle"])
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            count("*").alias("n_shared"),
            (F.sum("count") / col("size")).alias("centrality"),
        )
    )
    prefix_length = (
        col("n_shared") - ceil(col("size") * threshold_pct / 100) + 1
    ).cast("int")
    exploded_prefix = posexplode(F.slice("shared", 1, prefix_length)).alias(
        "place", "shingle"
    )
    prefix_shingles = sorted_sets.where(prefix_length > 0).select(
        "set_id", "size", "centrality", "n_shared", exploded_prefix
    )
    return prefix_shingles.withColumn("left", col("n_shared") - col("place")).drop(
        "n_shared", "place"
    )
