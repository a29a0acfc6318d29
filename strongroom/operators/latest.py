"""Deduplication to one row per key, selected by ordering columns.

Uses aggregates rather than ranking windows, so each task pre-aggregates its rows before the
shuffle and a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from strongroom.operators.rows import all_of


@dataclass(frozen=True)
class MergeSpec:
    """Idempotent, order-independent rules for merging rows that share a `key`.

    The `greatest` columns all come from the row that sorts highest by them, with nulls lowest, and
    the `least` columns from the row that sorts lowest by them. Each `minima` column takes its own
    minimum, and is null only if it is null in every row.
    """

    key: Sequence[str]
    greatest: Sequence[str] = ()
    least: Sequence[str] = ()
    minima: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge `df` into one row per key."""
        agg_specs = {"greatest": (F.max, self.greatest), "least": (F.min, self.least)}
        struct_aggs = {
            name: agg_func(struct(*names))
            for name, (agg_func, names) in agg_specs.items()
            if names
        }
        agg_exprs = struct_aggs | {name: F.min(name) for name in self.minima}
        merged_df = df.groupBy(*self.key).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        flattened_df = merged_df.select(
            *self.key, *self.minima, *(f"{name}.*" for name in struct_aggs)
        )
        return flattened_df.select(*df.columns)

    def news(self, df: DataFrame, stored: DataFrame) -> DataFrame:
        """Drop rows that would be a no-op when merged into some stored row with the same key."""

        def build_struct_pair(names: Sequence[str]) -> list[Column]:
            return [
                struct(*(f"{side}.{name}" for name in names)) for side in ("new", "old")
            ]

        noop_conditions = [
            col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in self.key
        ]
        if self.greatest:
            new, old = build_struct_pair(self.greatest)
            noop_conditions.append(old >= new)
        if self.least:
            new, old = build_struct_pair(self.least)
            noop_conditions.append(old <= new)
        for name in self.minima:
            new = col(f"new.{name}")
            old = col(f"old.{name}")
            noop_conditions.append(new.isNull() | (old <= new))
        return df.alias("new").join(
            stored.alias("old"), all_of(noop_conditions), "left_anti"
        )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`, with nulls first. Other columns break ties."""
    return _select_row_per_key(F.max, df, key, order_by)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`, with nulls first. Other columns break ties."""
    return _select_row_per_key(F.min, df, key, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    selected_df = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *tiebreakers)).alias("picked")
    )
    return selected_df.select(
        *(name if name in key else f"picked.{name}" for name in df.columns)
    )
