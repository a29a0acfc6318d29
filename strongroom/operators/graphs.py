"""Graph algorithms on edge lists, with an iteration count logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.storage.scratch import as_table, working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another node by an edge (a, b).

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node is replaced by the neighbour with the lowest hash, which shrinks the
    graph by a constant fraction per iteration regardless of its topology.
    """
    with working_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_normalize_edges(edges, "a", "b"))
        contractions = []
        while not (contractions and edges.isEmpty()):
            contractions.append(
                checkpoint(_select_representatives(edges, seed=len(contractions)))
            )
            for end in ("a", "b"):
                representatives = contractions[-1].toDF(end, f"{end}_leader")
                edges = join_lookup(edges, representatives, [end])
            edges = checkpoint(_normalize_edges(edges, "a_leader", "b_leader"))

        components = contractions.pop()
        for representatives in reversed(contractions):
            merged = join_lookup(
                representatives, components.toDF("leader", "final"), ["leader"], "left"
            )
            components = merged.select("node", coalesce("final", "leader"))
        return as_table(components.toDF("node", "component"))


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = least(src, dst).alias("a"), greatest(src, dst).alias("b")
    return edges.where(col(src) != col(dst)).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(node, lit(seed))

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Return the terminal node of each node's chain as (node, end, hops, in_cycle).

    `pointers` has one row (node, next) per node, with a null `next` for terminal nodes. A chain
    that enters a cycle ends at the cycle's smallest node.

    Uses pointer jumping: each iteration doubles the length of a walk. Walks also track the smallest
    node visited. Once no walk finds a smaller one, every cycle has been traversed, and the node
    that equals its own minimum becomes the cycle's end. Unresolved walks are then restarted.
    """
    with working_tables(pointers.sparkSession) as checkpoint:
        walks = checkpoint(_init_walks(pointers, in_cycle=False))
        completed: list[DataFrame] = []
        while _has_matching_rows(walks, ~col("arrived") & col("met_smaller")):
            walks = checkpoint(_double_walks(walks, completed))

        completed.append(walks.where("arrived"))
        acyclic_next = when(col("smallest") != col("node"), col("next")).alias("next")
        walks = _init_walks(
            walks.where("not arrived").select("node", acyclic_next), in_cycle=True
        )
        while _has_matching_rows(walks, ~col("arrived")):
            walks = checkpoint(_double_walks(walks, completed))

        chain_ends = union_all([*completed, walks]).withColumnRenamed("at", "end")
        return as_table(chain_ends.select("node", "end", "hops", "in_cycle"))


def _init_walks(pointers: DataFrame, in_cycle: bool) -> DataFrame:
    is_terminal = isnull("next")
    current_node = coalesce("next", "node")
    return pointers.select("node", "next").withColumns(
        {
            "at": current_node,
            "hops": (~is_terminal).cast("bigint"),
            "arrived": is_terminal,
            "in_cycle": lit(in_cycle),
            "smallest": current_node,
            "met_smaller": lit(True),
        }
    )


def _double_walks(walks: DataFrame, completed: list[DataFrame]) -> DataFrame:
    """Extend each active walk by its current node's walk; append finished walks to `completed`."""
    continuations = (
        union_all([*completed, walks]).select("node", struct("*")).toDF("at", "on")
    )
    completed.append(walks.where("arrived"))
    extended = join_lookup(
        walks.where("not arrived"), continuations, ["at"]
    ).withColumns(
        {
            "at": col("on.at"),
            "hops": col("hops") + col("on.hops"),
            "arrived": col("on.arrived"),
            "in_cycle": col("on.in_cycle"),
            "smallest": least("smallest", "on.smallest"),
            "met_smaller": col("on.smallest") < col("smallest"),
        }
    )
    return extended.drop("on")


def _has_matching_rows(df: DataFrame, condition: Column) -> bool:
    return not df.where(condition).isEmpty()
