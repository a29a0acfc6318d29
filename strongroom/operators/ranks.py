"""Exact ranks, medians and exact-size samples for tables and groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from strongroom.operators.joins import join_lookup
from strongroom.operators.ordered import OrderedGroups
from strongroom.storage.scratch import as_table

_BAND_BITS = 12


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by `order`, using a single distributed sort.

    Each partition is numbered independently. Only one row per partition is sent to a single task
    to compute the offsets.
    """
    position_cols = {
        "_task": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize before two query plans depend on them.
    sorted_df = as_table(df.orderBy(*order).withColumns(position_cols))
    task_stats = sorted_df.groupBy("_task").agg(
        count("*").alias("rows"), F.max(output_col).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_task")) - col("last")
    numbered = sorted_df.join(
        broadcast(task_stats.select("_task", offset.alias("_offset"))), "_task"
    )
    return numbered.select(
        *df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )


def compute_lower_medians(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each group's row count `n` and lower `median`, the ceil(n/2)-th smallest value.

    See `OrderedGroups.of` for `sized_by`.
    """
    value_counts = OrderedGroups.of(
        df.groupBy(*group, value_col).count(), group, [value_col], sized_by
    )
    running_counts = value_counts.with_running_sum("up_to", col("count")).rows
    group_sizes = value_counts.rows.groupBy(*group).agg(F.sum("count").alias("n"))
    upper_half = join_lookup(running_counts, group_sizes, group).where(
        2 * col("up_to") >= col("n")
    )
    return upper_half.groupBy(*group, "n").agg(F.min(value_col).alias("median"))


def stratified_sample(
    df: DataFrame,
    stratum_cols: Sequence[str],
    item_col: str,
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n distinct items, with n as `stratum_size`.

    The items with the lowest hashes are selected, so the sample depends only on the items and the
    seed. Item counts per hash bucket (`band`) identify the buckets that contain the sample. Only
    those are ranked, each independently, which avoids sorting an entire stratum.
    """
    item_hash = xxhash64(lit(seed), *stratum_cols, item_col)
    items = df.select(*stratum_cols, item_col).distinct()
    items = items.withColumn("band", shiftright(item_hash, 64 - _BAND_BITS))

    stratum_window = Window.partitionBy(*stratum_cols)
    band_counts = items.groupBy(*stratum_cols, "band").count()
    band_counts = band_counts.withColumns(
        {
            "stratum_size": F.sum("count").over(stratum_window),
            "items_before": F.sum("count").over(stratum_window.orderBy("band"))
            - col("count"),
        }
    )
    in_sample = col("items_before") * one_in < col("stratum_size")
    rank_in_band = row_number().over(
        Window.partitionBy(*stratum_cols, "band").orderBy(item_hash, item_col)
    )
    return (
        join_lookup(items, band_counts.where(in_sample), [*stratum_cols, "band"])
        .withColumn("items_before", col("items_before") + rank_in_band - 1)
        .where(in_sample)
        .select(*stratum_cols, item_col, "stratum_size")
    )
