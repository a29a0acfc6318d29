"""Mix data sources according to target weights, with exact word counts.

Each source is assigned a word budget and repeated for as many full epochs as the budget allows. For
the final partial epoch, its documents are sorted by hash and selected by cumulative word count. The
document that reaches the budget is truncated to fit.

A null source is treated as a separate source. Null and blank texts have size 0 and are excluded, as
are sources without a positive weight. Duplicate rows and rows with a null id are treated like any
other row. Extra columns do not affect the selection, and empty input produces empty output. The
result is deterministic for given rows and seed, regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from strongroom.llm.columns import first_words, unpack_row, word_count
from strongroom.llm.prefix_sums import has_skewed_id, with_prefix_sum
from strongroom.operators.joins import join_lookup
from strongroom.operators.ranks import with_global_row_number
from strongroom.storage.scratch import as_table


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` has the columns source and weight; multiple rows for a source are summed. The output
    has `share` times the total input word count, or less if every source hits its epoch limit. Any
    budget a source cannot fill within `max_epochs` is redistributed to the others by weight.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered_sources = with_global_row_number(
        sources, [asc_nulls_last("source")], "number"
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words each row contributes. Scans the text once and never shuffles it.

    Columns: doc_id, source, size, draw (sort key), the per-source values source_size, target and
    epochs (full epochs only), extra (words in the partial epoch) and taken (words in all epochs).
    """
    size = word_count(col("text")).alias("size")
    doc_sizes = as_table(
        docs.select("doc_id", "source", size, _random_sort_key(config))
    )
    prefix_sums = with_prefix_sum(
        doc_sizes, ["source"], col("size"), crowded=has_skewed_id(doc_sizes)
    )
    partial_words = greatest(lit(0), least("size", col("rest") - col("before")))
    return (
        join_lookup(prefix_sums, _budgets(doc_sizes, config), ["source"])
        .withColumns(
            {
                "extra": partial_words,
                "taken": col("epochs") * col("size") + partial_words,
            }
        )
        .drop("before", "rest")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with one copy of a row per zero-based `epoch` that includes it.

    At most one text per source is truncated. An existing epoch column is overwritten. The plan is
    reduced to one hash cutoff per source, so rows are filtered by hash without sorting the text.
    """
    partial_epoch_key = when(col("extra") > 0, col("draw"))
    cutoffs = (
        build_mix_plan(docs, config)
        .groupBy("source", "epochs", "draw")
        .agg(F.sum("extra").alias("extra"))
        .groupBy("source", "epochs")
        .agg(
            F.max(partial_epoch_key).alias("cut"),
            max_by("extra", partial_epoch_key).alias("words"),
        )
    )
    df = docs.where(col("text").rlike(r"\S"))
    df = df.select(struct("*").alias("row"), "source", _random_sort_key(config))
    df = join_lookup(df, as_table(cutoffs), ["source"])

    num_copies = col("epochs") + when(col("draw") < col("cut"), 1).otherwise(0)
    full_docs = df.where(num_copies > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_copies - 1))
    )
    boundary_docs = _truncate_boundary_rows(df.where("draw = cut"), has_skewed_id(docs))
    mixed_docs = full_docs.select("row", "epoch").union(
        boundary_docs.select("row", "epochs")
    )
    return unpack_row(mixed_docs, epoch=col("epoch"))


def _random_sort_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text").alias("draw")


def _truncate_boundary_rows(df: DataFrame, is_skewed: bool) -> DataFrame:
    """Truncate the row at each source's cutoff, and its duplicates, to the remaining budget."""
    text = col("row.text")
    size = word_count(col("row.text"))
    if is_skewed:
        df = with_prefix_sum(df, ["source"], lit(1), crowded=True)
        num_preceding = col("before")
    else:
        num_preceding = (
            row_number().over(Window.partitionBy("source").orderBy("draw")) - 1
        )
    df = df.withColumn("words", col("words") - num_preceding * size).where("words > 0")
    truncated_text = when(
        col("words") < size, first_words(text, col("words"))
    ).otherwise(text)
    return df.withColumn("row", col("row").withField("text", truncated_text))


def _budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word target, split into full `epochs` and remaining words (`rest`)."""
    weights = config.weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = {
        "weight": greatest("weight", lit(0.0)),
        "most": col("source_size") * config.max_epochs,
    }
    sources = as_table(
        join_lookup(source_sizes, weights, ["source"], "left").withColumns(limits)
    )
    target = least(
        "most", col("weight") * _solve_words_per_weight(sources, config.share)
    )
    budget = F.round(target).cast("bigint")
    size = greatest("source_size", lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        ((budget - budget % size) / size).cast("int").alias("epochs"),
        (budget % size).alias("rest"),
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Find words per unit weight by water-filling, so uncapped sources cover any shortfall."""
    words_per_weight = 0.0
    while True:
        is_capped = col("most") <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
