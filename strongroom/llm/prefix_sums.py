"""Distributed prefix sums over groups of any size, for rows ordered by a random sort key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from strongroom.operators.ordered import has_large_group
from strongroom.storage.scratch import as_table


def has_skewed_id(docs: DataFrame) -> bool:
    """Return whether any id, including null, has enough rows for sort key ties to overload a task."""
    return has_large_group(docs.select("doc_id"))


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    tiers: Sequence[Column] = (),
    crowded: bool = False,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per group, ordered by `tiers` then `draw`.

    `draw` must hold uniformly distributed 64-bit hashes, and `tiers` must have low cardinality. The
    leading hash bits split each group into more ranges than there are tasks. Each task sorts and
    sums one range at a time. Range offsets come from the range totals, which are in turn summed in
    bands. Boundaries are not sampled, so a retried task sees the same rows.

    Ties on `draw` are ordered arbitrarily. If `draw` may be heavily skewed, set `crowded` to salt
    the rows across all tasks, at the cost of materializing them. This does not affect the sums.
    """
    range_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    if crowded:
        return _with_salted_prefix_sum(
            df, group_cols, value, tiers, salts=1 << range_bits
        )
    sort_cols = [*tiers, shiftright("draw", 64 - range_bits // 2)]
    band_order = struct(*(col.alias(f"step{i}") for i, col in enumerate(sort_cols)))
    band_key = struct(struct(*group_cols).alias("group"), band_order.alias("place"))
    range_id = shiftright("draw", 64 - range_bits)
    df = df.withColumn(
        "range", struct(band_key.alias("band"), range_id.alias("number"))
    )

    ranges = (
        df.groupBy("range").agg(F.sum(value).alias("total")).select("*", "range.band")
    )
    bands = ranges.groupBy("band").agg(F.sum("total").alias("total"))
    total = F.col("total")
    bands = bands.select(
        "band", _sum_preceding(total, "band.group", "band.place").alias("before")
    )
    offset = F.col("before") + _sum_preceding(
        total, within="band", order="range.number"
    )
    offsets = ranges.join(bands, "band").select("range", offset.alias("before"))
    prefix_sum = F.col("before") + _sum_preceding(value, within="range", order="draw")
    return df.join(offsets, "range").withColumn("before", prefix_sum).drop("range")


def _with_salted_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    tiers: Sequence[Column],
    salts: int,
) -> DataFrame:
    """Split rows with the same `draw` into salted buckets and derive offsets from bucket totals.

    The salts and the order of tied buckets are nondeterministic, so both are materialized to keep
    them stable across task retries.
    """
    tier_cols = {f"tier{i}": tier for i, tier in enumerate(tiers)}
    salt = pmod(xxhash64(monotonically_increasing_id()), salts).alias("salt")
    salted_key = struct(
        *group_cols,
        *(tier.alias(name) for name, tier in tier_cols.items()),
        "draw",
        salt,
    )
    df = as_table(df.withColumn("part", salted_key))
    bucket_totals = (
        df.groupBy("part").agg(F.sum(value).alias("amount")).select("*", "part.*")
    )
    bucket_prefix_sums = with_prefix_sum(
        bucket_totals, group_cols, F.col("amount"), [F.col(name) for name in tier_cols]
    )
    offsets = as_table(bucket_prefix_sums.select("part", "before"))
    prefix_sum = F.col("before") + _sum_preceding(value, within="part", order="draw")
    return df.join(offsets, "part").withColumn("before", prefix_sum).drop("part")


def _sum_preceding(value: Column, within: str, order: str) -> Column:
    window = (
        Window.partitionBy(within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
