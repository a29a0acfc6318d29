"""Test the generic operators against plain Python references on random data with one hot key."""

from __future__ import annotations

import math
import random
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from strongroom.operators import deltas
from strongroom.operators.graphs import resolve_chain_ends, connected_components
from strongroom.operators.latest import get_earliest_records, get_latest_records
from strongroom.operators.ordered import OrderedGroups, has_large_group
from strongroom.operators.ranks import (
    compute_lower_medians,
    stratified_sample,
    with_global_row_number,
)
from tests.support import at, to_multiset, make_df

SATELLITE_SCHEMA = {"key": "int", "hashdiff": "string", "load_date": "timestamp_ntz"}
GROUPED_SCHEMA = {"group": "string", "place": "int", "value": "int"}
PAIRS_SCHEMA = {"a": "bigint", "b": "bigint"}


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def generate_grouped_rows():
    rng = random.Random(1)
    group_sizes = {None: 30, "a": 1, "hot": 400, "x": 70, "y": 2}
    return [
        (group, position, rng.randrange(5) if rng.random() < 0.02 else None)
        for group, size in group_sizes.items()
        for position in range(size)
    ]


def test_latest_and_earliest_sort_nulls_lowest_and_break_ties_on_other_columns(spark):
    df = make_df(
        spark,
        GROUPED_SCHEMA,
        [("a", None, 9), ("a", 2, None), ("a", 2, 1), (None, 1, 1)],
    )
    assert to_multiset(get_latest_records(df, ["group"], ["place"])) == to_multiset(
        [("a", 2, 1), (None, 1, 1)]
    )
    assert to_multiset(get_earliest_records(df, ["group"], ["place"])) == to_multiset(
        [("a", None, 9), (None, 1, 1)]
    )


def test_ordered_groups_work_across_partition_boundaries(spark, any_size):
    rows, expected = generate_grouped_rows(), []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        for position, row in enumerate(group_rows):
            preceding = [
                value for *_, value in group_rows[:position] if value is not None
            ]
            following = [
                value for *_, value in group_rows[position + 1 :] if value is not None
            ]
            expected.append(
                (*row, [None, *preceding][-1], [*following, None][0], position + 1)
            )

    result = (
        OrderedGroups.of(make_df(spark, GROUPED_SCHEMA, rows), ["group"], ["place"])
        .with_previous("before", col("value"))
        .with_next("after", col("value"))
        .with_row_number("number")
    )
    assert to_multiset(result.rows) == to_multiset(expected)


def test_large_group_is_split_across_partitions(spark, as_if_large):
    groups = OrderedGroups.of(
        make_df(spark, GROUPED_SCHEMA, generate_grouped_rows()), ["group"], ["place"]
    )
    df = groups.with_row_number("number").rows.withColumn("task", spark_partition_id())
    hot_rows_per_partition = to_multiset(
        (row.task,) for row in df.collect() if row.group == "hot"
    )
    assert max(hot_rows_per_partition.values()) < 100


def test_sampling_distinguishes_large_and_small_groups(spark, configure):
    configure({"spark.strongroom.maxGroupRows": "10000"})
    assert has_large_group(spark.range(100_000).select(col("id") % 5).toDF("key"))
    assert not has_large_group(spark.range(100_000).select(col("id") % 20).toDF("key"))


def test_global_row_numbers_are_consecutive_across_partitions(spark, any_size):
    rng = random.Random(7)
    rows = [(rng.choice([0, 0, rng.randrange(50)]), i) for i in range(500)]
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    numbered_df = with_global_row_number(
        make_df(spark, PAIRS_SCHEMA, rows), [desc("a"), "b"], "place"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    )


def test_medians_are_exact(spark, any_size):
    rng = random.Random(2)
    rows = [
        (group, position, rng.randrange(90))
        for group, position, _ in generate_grouped_rows()
    ]
    expected = []
    for group, group_rows in groupby(rows, key=lambda row: row[0]):
        values = sorted(value for *_, value in group_rows)
        expected.append((group, len(values), values[math.ceil(len(values) / 2) - 1]))
    medians = compute_lower_medians(
        make_df(spark, GROUPED_SCHEMA, rows), ["group"], "value"
    )
    assert to_multiset(medians, "group", "n", "median") == to_multiset(expected)


def test_stratified_sample_has_exact_sizes_and_ignores_order_and_duplicates(spark):
    rows = generate_grouped_rows()
    sample = to_multiset(
        stratified_sample(
            make_df(spark, GROUPED_SCHEMA, rows), ["group"], "place", one_in=10
        )
    )
    sample_counts = to_multiset((group, size) for group, _, size in sample)
    assert sample_counts == {
        (None, 30): 3,
        ("a", 1): 1,
        ("hot", 400): 40,
        ("x", 70): 7,
        ("y", 2): 1,
    }
    reordered_df = make_df(spark, GROUPED_SCHEMA, rows[::-1] + rows[:99]).repartition(5)
    assert (
        to_multiset(stratified_sample(reordered_df, ["group"], "place", one_in=10))
        == sample
    )


def test_latest_load_keeps_ties_and_treats_null_date_as_latest(spark):
    old_date = at("2013-01-01")
    new_date = at("2014-01-01")
    latest_rows = [
        (1, "B", new_date),
        (1, "C", new_date),
        (1, "C", new_date),
        (2, "B", None),
    ]
    existing_df = make_df(
        spark, SATELLITE_SCHEMA, [(1, "A", old_date), (2, "A", new_date), *latest_rows]
    )
    assert to_multiset(
        deltas.get_latest_load_rows(existing_df, ["key"])
    ) == to_multiset(latest_rows)


def test_superseded_or_null_hashdiff_counts_as_changed(spark):
    old_date, new_date, batch_date = (
        datetime(year, 1, 1) for year in (2013, 2014, 2015)
    )
    existing_df = make_df(
        spark,
        SATELLITE_SCHEMA,
        [(1, "A", old_date), (1, "B", new_date), (2, None, new_date)],
    )
    changes = [(1, "A", batch_date), (2, None, batch_date), (3, "B", batch_date)]
    incoming_df = make_df(
        spark, SATELLITE_SCHEMA, [(1, "B", batch_date), *changes, *changes]
    )
    assert to_multiset(
        deltas.compute_satellite_delta(incoming_df, existing_df, ["key"], "hashdiff")
    ) == to_multiset(changes)


def test_empty_batch_filters_out_all_existing_rows(spark):
    existing_df = make_df(spark, SATELLITE_SCHEMA, [(1, "A", at("2013-01-01"))])
    assert deltas.filter_as_of_batch(existing_df, existing_df).count() == 1
    assert (
        deltas.filter_as_of_batch(
            existing_df, make_df(spark, SATELLITE_SCHEMA, [])
        ).count()
        == 0
    )


def test_multi_run_deltas_match_sequential_loads(spark):
    rng, years = random.Random(3), range(2010, 2022)
    existing_rows = [(key, rng.choice("ABC"), at("2009-01-01")) for key in range(20)]
    incoming_rows = [
        (rng.randrange(40), rng.choice("ABC"), datetime(rng.choice(years), 1, 1))
        for _ in range(600)
    ]
    latest_hashdiffs, expected = {
        key: {hashdiff} for key, hashdiff, _ in existing_rows
    }, set()
    for year in years:
        delta = {
            row
            for row in incoming_rows
            if row[2].year == year and row[1] not in latest_hashdiffs.get(row[0], ())
        }
        latest_hashdiffs |= {
            key: {row[1] for row in delta if row[0] == key} for key, *_ in delta
        }
        expected |= delta

    dfs = [
        make_df(spark, SATELLITE_SCHEMA, rows)
        for rows in (incoming_rows, existing_rows)
    ]
    assert to_multiset(
        deltas.deltas_of_runs(*dfs, ["key"], "hashdiff", years)
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1000, 1200)
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)]
    expected = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, {a}) | expected.get(b, {b})
            expected |= dict.fromkeys(merged, merged)

    component_ids = dict(
        connected_components(make_df(spark, PAIRS_SCHEMA, edges)).collect()
    )
    assert {
        n: {m for m in component_ids if component_ids[m] == component_ids[n]}
        for n in component_ids
    } == expected


@pytest.mark.parametrize("seed", [5, 6])
def test_chains_resolve_to_terminal_node_or_smallest_node_in_cycle(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(1000), 400)
    pointers = {node: rng.choice(nodes[:100]) for node in nodes[:100]}
    for start, end, cycle_start in [
        (100, 200, None),
        (200, 300, 230),
        (300, 316, 300),
        (316, 400, 398),
    ]:
        pointers |= dict(
            zip(
                nodes[start:end],
                [*nodes[start + 1 : end], cycle_start and nodes[cycle_start]],
            )
        )

    def resolve_chain(node):
        path = [node]
        while (next_node := pointers[path[-1]]) is not None and next_node not in path:
            path.append(next_node)
        end = path[-1] if next_node is None else min(path[path.index(next_node) :])
        return node, end, path.index(end), next_node is not None

    df = make_df(spark, {"node": "bigint", "next": "bigint"}, list(pointers.items()))
    assert to_multiset(resolve_chain_ends(df)) == to_multiset(
        map(resolve_chain, pointers)
    )
