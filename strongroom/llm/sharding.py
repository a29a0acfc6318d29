"""Equal-sized shards that co-locate linked documents, using balanced label propagation.

Linked documents are initially hash-partitioned. In each pass, every document proposes a move to the
shard with most of its neighbours, and the highest-gain moves are accepted subject to quotas
(Ugander and Backstrom, 2013). Unlinked documents then fill the remaining slots.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from strongroom.llm.columns import hash_uniform, unpack_row
from strongroom.llm.prefix_sums import has_skewed_id, with_prefix_sum
from strongroom.operators.joins import join_lookup
from strongroom.storage.scratch import Materializer, as_table, working_tables


def build_edges_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Build edges (a, b) from each document to the smallest id with its `key`, ignoring nulls."""
    keyed_docs = docs.select(col("doc_id").alias("a"), key.alias("key")).dropna()
    id_bounds = keyed_docs.groupBy("key").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    return (
        join_lookup(keyed_docs, id_bounds.where("b < last"), ["key"])
        .where("a != b")
        .select("a", "b")
    )


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    content_col: str = "text",
    passes: int = 10,
    slack: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and `slot`, both contiguous from 0, cutting few `links` (a, b).

    Shard row counts differ by at most one, so a group larger than a shard is split. When nearly all
    rows are linked, a shard may exceed the mean size by the fraction `slack` during propagation;
    its lowest-degree rows are then reassigned. Propagation stops after `passes` iterations, or when
    no document moves.

    Rows with the same id move together, and each takes its own slot. Rows with a null id have no
    links. `content_col`, which may hold null or empty values, is only a tiebreaker for duplicate
    and null ids. Links are deduplicated; self-loops and links to null or unknown ids are ignored.
    Existing shard and slot columns are overwritten, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total_rows = docs.count()
    target_sizes = [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]
    with working_tables(docs.sparkSession) as materialize:
        edges = materialize(_symmetrize_edges(links))
        labels = materialize(_assign_initial_shards(docs, edges, num_shards, seed))
        loads = _count_rows_per_shard(labels, num_shards)
        capacity = max(
            min(target_sizes), math.ceil(sum(loads) / num_shards * (1 + slack))
        )
        for iteration in range(passes):
            free_capacity = lit([max(0, capacity - load) for load in loads])
            moves = _select_moves_within_quota(
                materialize(
                    _propose_moves(labels, edges, free_capacity, iteration, seed)
                ),
                free_capacity,
                materialize,
            )
            if moves.isEmpty():
                break
            labels_with_moves = labels.join(moves, "doc_id", "left")
            labels = materialize(
                labels_with_moves.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                )
            )
            loads = _count_rows_per_shard(labels, num_shards)
        labels = as_table(labels)

    sort_hash = xxhash64(lit(seed), "doc_id", content_col).alias("draw")
    packed_docs = docs.select(struct("*").alias("row"), "doc_id", sort_hash)
    return _assign_slots(
        join_lookup(packed_docs, labels, ["doc_id"], "left"),
        loads,
        target_sizes,
        has_skewed_id(docs),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    links = links.where("a != b")
    return (
        links.select("a", "b")
        .union(links.select("b", "a"))
        .toDF("doc_id", "other")
        .distinct()
    )


def _assign_initial_shards(
    docs: DataFrame, edges: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    nodes = docs.groupBy("doc_id").agg(count("*").alias("rows")).join(degrees, "doc_id")
    return nodes.withColumn(
        "shard", pmod(xxhash64(lit(seed), "doc_id"), num_shards).cast("int")
    )


def _count_rows_per_shard(labels: DataFrame, num_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("rows")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _log2_bucket(col_name: str) -> Column:
    return floor(log2(col_name))


def _propose_moves(
    labels: DataFrame,
    edges: DataFrame,
    free_capacity: Column,
    iteration: int,
    seed: int,
) -> DataFrame:
    """Return documents that would have more neighbours in a `target` shard, with that `gain`.

    To stop neighbours from swapping shards indefinitely, a document only moves towards a
    higher-ranked one. Rank favours documents in shards with free capacity, then high degree (first
    iteration only), with a pseudorandom tiebreaker.
    """
    hash_cols = [lit(seed), lit(iteration), "doc_id"]
    rank = when(free_capacity[col("shard")] > 0, 64).otherwise(0) + hash_uniform(
        *hash_cols
    )
    labels = labels.withColumn(
        "rank", rank + _log2_bucket("degree") if iteration == 0 else rank
    )
    neighbours = labels.select("doc_id", "shard", "rank").toDF(
        "other", "target", "rank"
    )
    votes = (
        join_lookup(edges, neighbours, ["other"])
        .groupBy("doc_id", "target")
        .agg(count("*").alias("votes"), F.max("rank").alias("top_rank"))
    )
    is_current_shard = col("target") == col("shard")
    eligible_votes = when(
        ~is_current_shard & (col("top_rank") > col("rank")), col("votes")
    )
    gain = F.max(eligible_votes) - F.sum(
        when(is_current_shard, col("votes")).otherwise(0)
    )
    target = max_by("target", eligible_votes + hash_uniform(*hash_cols, "target"))
    return (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "shard", "rows")
        .agg(target.alias("target"), gain.alias("gain"))
        .where("gain > 0")
        .withColumn("draw", xxhash64(*hash_cols))
    )


def _select_moves_within_quota(
    proposals: DataFrame, free_capacity: Column, materialize: Materializer
) -> DataFrame:
    """Return (doc_id, target) for moves within each shard pair's quota, favouring large gains."""
    if proposals.isEmpty():
        return proposals.select("doc_id", "target")
    quota_keys = ["shard", "target"]
    ranked_moves = with_prefix_sum(
        proposals, quota_keys, col("rows"), tiers=[-_log2_bucket("gain")]
    )
    accepted_moves = join_lookup(
        ranked_moves, _compute_move_quotas(proposals, free_capacity), quota_keys
    ).where("before + rows <= quota")
    return materialize(accepted_moves.select("doc_id", "target"))


def _compute_move_quotas(proposals: DataFrame, free_capacity: Column) -> DataFrame:
    """Compute row quotas per (shard, target): swaps plus a share of the target's free capacity."""
    demand = proposals.groupBy("shard", "target").agg(F.sum("rows").alias("asked"))
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swapped_rows = when(
        count("*").over(pair_window) == 2, F.min("asked").over(pair_window)
    ).otherwise(0)
    unmet_demand = col("asked") - col("traded")
    prior_demand = (
        F.sum(unmet_demand).over(Window.partitionBy("target").orderBy("shard"))
        - unmet_demand
    )
    extra_rows = greatest(
        lit(0), least(unmet_demand, free_capacity[col("target")] - prior_demand)
    )
    quota = (col("traded") + extra_rows).alias("quota")
    return demand.withColumn("traded", swapped_rows).select("shard", "target", quota)


def _assign_slots(
    df: DataFrame, loads: list[int], target_sizes: list[int], is_skewed: bool
) -> DataFrame:
    """Assign labelled rows to their shard's first slots, then fill the free slots with the rest.

    The remaining rows form a single queue: unlabelled rows first, then each shard's overflow.
    """
    occupied = [min(load, size) for load, size in zip(loads, target_sizes)]
    overflow = [load - used_slots for load, used_slots in zip(loads, occupied)]
    free_slots = [size - used_slots for size, used_slots in zip(target_sizes, occupied)]
    overflow_offsets = lit(
        list(accumulate(overflow, initial=sum(target_sizes) - sum(loads)))
    )
    fill_offsets = list(accumulate(free_slots[:-1], initial=0))

    shard = col("shard")
    position = col("before")
    used_slots = lit(occupied)
    queue_position = when(shard.isNull(), position).when(
        position >= used_slots[shard],
        overflow_offsets[shard] + position - used_slots[shard],
    )
    df = with_prefix_sum(df, ["shard"], lit(1), [-_log2_bucket("degree")], is_skewed)
    df = df.withColumn("in_line", queue_position)
    fill_shard = when(
        isnotnull("in_line"), _binary_search_floor(fill_offsets, col("in_line"))
    )
    df = df.withColumn("shard", coalesce(fill_shard, shard))
    slot = coalesce(
        used_slots[shard] + col("in_line") - lit(fill_offsets)[shard], position
    )
    return unpack_row(df, shard=shard, slot=slot)


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Binary search for the index of the last element less than or equal to `value`."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lit(sorted_values), index + step) <= value, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
