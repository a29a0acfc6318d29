"""Benchmark decontamination: find documents that contain exact or near matches of test items.

Texts are compared word by word, ignoring case, punctuation and whitespace. An item of n words has
leaked if its word-level edit distance (insertions, deletions and substitutions) to some span of a
document is at most `error_percent` of n. `edit_matching` finds every such span in the full texts.

Null and empty documents are clean, and items without words match nothing. Very short items match
wherever their words occur, so exclude them. Duplicate items count once, and a null item id is
reported as null. If several matches of an item tie, the first is reported. Results depend only on
the text, so null ids and duplicate rows pass through. With an empty benchmark all documents are
clean, and empty input produces an empty result.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from strongroom.llm.batches import apply_text_udf
from strongroom.llm.columns import text_or_empty, unpack_row
from strongroom.llm.edit_matching import PigeonholeMatcher
from strongroom.llm.prefix_sums import with_prefix_sum
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.storage.scratch import as_table

MAX_ERROR_PERCENT = 20
BLOCK_CHARACTERS = 8_000_000

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "edits": pa.int32(),
    "start": pa.int32(),
    "stop": pa.int32(),
}
_LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int, start: int, stop: int>>"


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_ERROR_PERCENT,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add or replace a `leaks` column listing matches of the benchmark items (item_id, text).

    Each leak has the item_id, the edit count, and zero-based start and stop character offsets.
    Items are sent to tasks in blocks of at most `block_characters` plus one item; a larger
    benchmark requires one pass over the documents per block.
    """
    annotated_docs = _search_for_leaks(docs, benchmark, error_percent, block_characters)
    return unpack_row(annotated_docs, leaks=sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_ERROR_PERCENT,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows in which `with_leaks` finds a match, leaving the rest unchanged."""
    annotated_docs = _search_for_leaks(docs, benchmark, error_percent, block_characters)
    return annotated_docs.where(size("leaks") == 0).select("row.*")


def _search_for_leaks(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_characters: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    first_block, *extra_blocks = _split_benchmark(benchmark, block_characters)
    digest = sha2(text_or_empty(), 256).alias("digest")
    first_pass = docs.select(
        struct("*").alias("row"), digest, _match_block(first_block, error_percent)
    )
    if not extra_blocks:
        return first_pass
    extra_passes = (
        docs.select(digest, _match_block(block, error_percent))
        for block in extra_blocks
    )
    matches = (
        df.select("digest", explode_outer("leaks")).dropna().distinct()
        for df in extra_passes
    )
    extra_leaks = (
        union_all(map(as_table, matches))
        .groupBy("digest")
        .agg(collect_list("col").alias("more"))
    )
    leaks = coalesce(concat("leaks", "more"), col("leaks"))
    return join_lookup(first_pass, extra_leaks, ["digest"], "left").withColumn(
        "leaks", leaks
    )


def _split_benchmark(benchmark: DataFrame, block_characters: int) -> list[DataFrame]:
    text = make_valid_utf8(text_or_empty()).alias("text")
    items = (
        benchmark.select(col("item_id").cast("bigint"), text)
        .where("text != ''")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_characters
    )
    if num_blocks == 1:
        return [items]
    hashed_items = items.withColumns(
        {"whole": lit(0), "draw": xxhash64("item_id", "text")}
    )
    with_offsets = as_table(with_prefix_sum(hashed_items, ["whole"], length("text")))
    return [
        with_offsets.where(floor(col("before") / block_characters) == block)
        for block in range(num_blocks)
    ]


def _match_block(block: DataFrame, error_percent: int) -> Column:
    items = block.select("item_id", "text").toArrow()
    ids = items["item_id"].to_pylist()
    texts = items["text"].combine_chunks()
    matcher = PigeonholeMatcher(ids, texts, error_percent)

    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.matches(texts), pa.list_(pa.struct(_LEAK_FIELDS)))

    return apply_text_udf(find_leaks, _LEAKS_SCHEMA).alias("leaks")
