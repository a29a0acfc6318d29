"""Joins that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    The join is null-safe. Spark broadcasts the lookup table if it is small enough, and otherwise
    splits the skewed partition across tasks. It only splits when both inputs come directly from a
    shuffle, which is not the case when `lookup_df` was just grouped by the join key. Null-safe
    equality makes the join partition by its own expressions, so the split is always possible.
    """
    lookup_df = lookup_df.withColumnsRenamed({name: f"_{name}" for name in on})
    join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in on]
    return df.join(lookup_df, join_conditions, how).drop(*(f"_{name}" for name in on))
