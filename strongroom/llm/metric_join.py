"""Exact set similarity join using metric space partitioning on Jaccard distance.

A few pivots partition a region into Voronoi cells, and each set is a *host* (primary member) in its
nearest pivot's cell. If x is within r of a set in the cell of pivot q, and p is the pivot nearest to
x, the triangle inequality gives d(x, q) - d(x, p) <= 2r. Sets in this window are replicated to q's
cell as *guests*. Guests are never compared with each other, and hosts are replicated only to
higher-numbered cells, so each matching pair is compared in one cell. The cells are then partitioned
recursively (Jacox and Samet, 2008; Silva and Reed, 2012).

Spark partitions regions until each fits in a task, which continues the recursion locally. A large
region that pivots cannot split effectively, such as a cluster of near-duplicates, falls back to a
block nested-loop join. A task holds at most about `task_load` elements, or a few very large sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from strongroom.llm.regions import (
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    find_similar_pairs,
    find_spanning_pairs,
    window_width,
)
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.storage.scratch import Materializer

# A set's load is its size plus this fixed overhead, which also bounds the number of sets per task.
_PER_SET_LOAD = 1000
_MEMBER_COLUMNS = ["region", "set_id", "load", "centrality", "guest"]


def metric_join(
    sets: DataFrame,
    regions: DataFrame,
    percent: int,
    task_load: int,
    spanning: bool,
    materialize: Materializer,
) -> DataFrame:
    """Return pairs (a, b) of sets in the same region with Jaccard similarity of at least `percent`%.

    `sets` has set_id and a sorted, non-empty `hashes` array. `regions` has region, set_id, size and
    centrality, which determines each region's first pivot. Regions may overlap, so the result may
    contain duplicate pairs. With `spanning`, the result is a subset of pairs with the same connected
    components, and grows linearly rather than quadratically with the number of sets.
    """
    members = regions.withColumns(
        {"load": col("size") + _PER_SET_LOAD, "guest": lit(False)}
    )
    members = members.select(*_MEMBER_COLUMNS)
    leaf_regions = []
    pivot_pairs = []
    fits_in_task = (col("total") <= task_load) | (col("sets") == 2)
    while True:
        region_stats = materialize(
            _aggregate_member_stats(members, "region").where("hosts > 0 and sets > 1")
        )
        leaf_regions.append(
            _filter_to_regions(members, region_stats.where(fits_in_task))
        )
        oversized = region_stats.where(~fits_in_task)
        if oversized.isEmpty():
            break
        distances = materialize(
            _compute_pivot_distances(
                _filter_to_regions(members, oversized), sets, percent
            )
        )
        cells = materialize(_assign_voronoi_cells(distances, percent))
        splittable = materialize(_thinned_out(oversized, cells))
        members = _filter_to_regions(cells, splittable).withColumn(
            "region", xxhash64("region", "cell")
        )
        members = members.select(*_MEMBER_COLUMNS)

        dense_members = join_lookup(
            distances.where("cell = 0"), splittable, ["region"], "left_anti"
        )
        dense_members = dense_members.withColumn("core", col("linked") & lit(spanning))
        pivot_pairs.append(
            dense_members.where("core").select("pivot_id", "set_id").toDF("a", "b")
        )
        leaf_regions.append(_split_into_block_pairs(dense_members, task_load))

    task_inputs = join_lookup(
        union_all(leaf_regions), sets.select("set_id", "hashes"), ["set_id"]
    )
    return union_all(
        [_join_within_regions(task_inputs, percent, spanning), *pivot_pairs]
    )


def _aggregate_member_stats(members: DataFrame, *key: str) -> DataFrame:
    return members.groupBy(*key).agg(
        count("*").alias("sets"),
        count_if(~col("guest")).alias("hosts"),
        F.sum("load").alias("total"),
    )


def _filter_to_regions(members: DataFrame, regions: DataFrame) -> DataFrame:
    return join_lookup(members, regions.select("region"), ["region"], "left_semi")


def _compute_pivot_distances(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compute member distances to each region's pivots: its most central set and sampled hosts."""
    region_window = Window.partitionBy("region")
    centrality_rank = row_number().over(
        region_window.orderBy(desc("centrality"), "set_id")
    )
    hash_rank = row_number().over(
        region_window.orderBy("guest", xxhash64("region", "set_id"))
    )
    central_pivots = members.withColumn("cell", centrality_rank).where("cell = 1")
    sampled_pivots = members.withColumn("cell", hash_rank).where(
        col("cell") < NUM_PIVOTS
    )
    sets = sets.select("set_id", "hashes")
    pivots = (
        central_pivots.withColumn("cell", lit(0))
        .union(sampled_pivots)
        .join(sets, "set_id")
    )
    pivots = pivots.select("region", "cell", "set_id", "hashes")
    pivots = pivots.toDF("region", "cell", "pivot_id", "pivot")

    pairs = join_lookup(join_lookup(members, sets, ["set_id"]), pivots, ["region"])
    intersection_size = col("shared").cast("bigint")
    union_size = size("hashes") - intersection_size + size("pivot")
    return pairs.withColumn("shared", size(array_intersect("hashes", "pivot"))).select(
        *_MEMBER_COLUMNS,
        "cell",
        "pivot_id",
        (1 - intersection_size / union_size).alias("distance"),
        (100 * intersection_size >= percent * union_size).alias("linked"),
    )


def _assign_voronoi_cells(distances: DataFrame, percent: int) -> DataFrame:
    """Assign members to their nearest pivot's cell, and as guests to cells within the window."""
    nearest = F.min(struct("distance", "cell")).over(
        Window.partitionBy("region", "set_id")
    )
    cell = col("cell")
    nearest_cell = col("nearest.cell")
    is_guest = col("guest")
    in_window = col("distance") - col("nearest.distance") <= window_width(percent)
    assignments = distances.withColumn("nearest", nearest).where(
        in_window & (is_guest | (cell >= nearest_cell))
    )
    return assignments.withColumn("guest", is_guest | (cell != nearest_cell)).select(
        *_MEMBER_COLUMNS, "cell"
    )


def _thinned_out(crowded: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the regions where splitting saves enough comparisons. This also ensures termination."""
    comparisons = col("hosts").cast("double") * col("sets")
    split_costs = (
        _aggregate_member_stats(cells, "region", "cell")
        .groupBy("region")
        .agg(F.sum(comparisons).alias("left"))
    )
    should_split = col("left") <= MAX_SPLIT_COST_RATIO * comparisons
    return crowded.join(split_costs, "region").where(should_split).select("region")


def _split_into_block_pairs(dense_members: DataFrame, task_load: int) -> DataFrame:
    """Create a region for each pair of blocks, skipping pairs of two `core` blocks.

    Core sets match the central pivot, so they are already connected. Core blocks are numbered last.
    """
    is_core, block_load = col("core"), task_load / 2
    block_counts = dense_members.groupBy("region").agg(
        ceil(F.sum(when(is_core, 0).otherwise(col("load"))) / block_load).alias(
            "outer_blocks"
        ),
        ceil(F.sum(when(is_core, col("load")).otherwise(0)) / block_load).alias(
            "core_blocks"
        ),
    )
    num_outer = col("outer_blocks")
    num_core = col("core_blocks")
    id_hash = xxhash64("set_id")
    block = when(is_core, num_outer + pmod(id_hash, num_core)).otherwise(
        pmod(id_hash, num_outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_core, num_outer).otherwise(num_outer + num_core) - 1
    )
    assignments = join_lookup(
        dense_members, block_counts.where(num_outer > 0), ["region"]
    )
    assignments = assignments.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    pair_id = xxhash64(
        "region", least("block", "partner"), greatest("block", "partner")
    )
    return assignments.withColumn("region", pair_id).select(*_MEMBER_COLUMNS)


def _join_within_regions(members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        ids = region["set_id"].to_numpy()
        order = ids.argsort()
        sets = list(region["hashes"].to_numpy()[order])
        pairs = find_similar_pairs(sets, region["guest"].to_numpy()[order], percent)
        pairs = (
            find_spanning_pairs(pairs, len(ids)) if spanning else np.sort(pairs, axis=1)
        )
        return pa.table({"a": ids[order[pairs[:, 0]]], "b": ids[order[pairs[:, 1]]]})

    regions = members.select("region", "set_id", "guest", "hashes").groupBy("region")
    return regions.applyInArrow(join_region, "a bigint, b bigint")
