"""Skew-tolerant window functions for groups of any size.

A window processes each group in a single task, which fails on a hot key such as one customer with
a third of the rows. When such a group exists, the rows are first range-partitioned by (group,
order) into equally sized *chunks*. Windows then run per group within each chunk. Only the last
group of a chunk can continue into the next, so at most two values per chunk are carried across
chunk boundaries, which is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from strongroom.functions.amounts import or_zero
from strongroom.operators.joins import join_lookup
from strongroom.session import MAX_GROUP_ROWS, get_setting
from strongroom.storage.scratch import materialize

_CHUNK = "_chunk"
_CARRY = "_carry"

# Expected sample rows for a group at the size limit; enough to reliably detect one twice as large.
_SAMPLE_ROWS_AT_LIMIT = 200

_Direction = Callable[[Column | str], Column]
_Aggregate = Callable[..., Column]


def has_large_group(keys_df: DataFrame) -> bool:
    """Estimate from a sample whether any key has more rows than a single task should sort."""
    limit = get_setting(keys_df.sparkSession, MAX_GROUP_ROWS)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max(limit, 1))
    sample_counts = keys_df.sample(fraction, seed=0).groupBy(*keys_df.columns).count()
    return not sample_counts.where(col("count") > limit * fraction).isEmpty()


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations on ordered groups. Create with `of`; read the result from `rows`."""

    chunked: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    cut_groups: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
        may_fold: bool = False,
    ) -> OrderedGroups:
        """Partition rows by `group` and order them ascending by `order`, nulls first.

        Rows with equal group and order values cannot be split across chunks. Deduplicate or
        aggregate them first, or set `may_fold` if duplicate rows can safely be dropped when needed.

        If `df` is expensive to compute, pass `sized_by` to avoid evaluating it just to detect skew.
        It should hold source columns with at least as many identical rows per group as that group
        has rows in `df`.
        """
        if not has_large_group(df.select(*group) if sized_by is None else sized_by):
            return cls(df, group, order, None)
        partitioned = (df.distinct() if may_fold else df).repartitionByRange(
            *group, *order
        )
        # Range boundaries are sampled, so materialize before two query plans depend on them.
        chunked = materialize(partitioned.withColumn(_CHUNK, spark_partition_id()))
        last_groups = chunked.groupBy(_CHUNK).agg(F.max(struct(*group)).alias("last"))
        partitioned_by_chunk = chunked.repartitionById(
            max(chunked.rdd.getNumPartitions(), 1), _CHUNK
        )
        return cls(partitioned_by_chunk, group, order, last_groups.select("last.*"))

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent operations see only the matching rows."""
        return replace(self, chunked=self.chunked.where(condition))

    def where_changed(self, *columns: str, previous: str = "previous") -> OrderedGroups:
        """Keep each group's first row and any row whose `columns` differ from the previous row.

        The comparison is null-safe. The previous values are added as the struct column `previous`,
        which is null for the first row.
        """
        values = struct(*columns)
        return self.with_previous(previous, values).where(
            ~values.eqNullSafe(col(previous))
        )

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null `value` from the group's preceding rows.

        A struct is never null, so pass a struct of columns to get the immediately preceding row.
        """
        return self._with_nearest(output_col, value, asc, max_by)

    def with_next(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null `value` from the group's following rows."""
        return self._with_nearest(output_col, value, desc, min_by)

    def with_running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the running sum of an integer `value` within each group, including the current row."""
        running_window = self._piece(asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.chunked.withColumn(output_col, F.sum(value).over(running_window))
        if self.cut_groups is not None:
            df = self._with_carry(df, F.sum(value), F.sum, asc)
            df = df.withColumn(output_col, col(output_col) + or_zero(_CARRY)).drop(
                _CARRY
            )
        return replace(self, chunked=df)

    def with_row_number(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(output_col, lit(1))

    def _with_nearest(
        self, output_col: str, value: Column, direction: _Direction, agg_by: _Aggregate
    ) -> OrderedGroups:
        last_non_null = partial(last, ignorenulls=True)
        nearest = last_non_null(value).over(
            _preceding_rows_window(self._piece(direction))
        )
        df = self.chunked.withColumn(output_col, nearest)
        if self.cut_groups is not None:
            chunk_agg = agg_by(value, when(value.isNotNull(), struct(*self.order)))
            df = self._with_carry(df, chunk_agg, last_non_null, direction)
            df = df.withColumn(output_col, coalesce(output_col, _CARRY)).drop(_CARRY)
        return replace(self, chunked=df)

    def _piece(self, direction: _Direction) -> WindowSpec:
        partition_cols = (
            self.group if self.cut_groups is None else [_CHUNK, *self.group]
        )
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _with_carry(
        self,
        df: DataFrame,
        chunk_agg: Column,
        merge_func: _Aggregate,
        direction: _Direction,
    ) -> DataFrame:
        """Add the carry column: the group's aggregate over all preceding chunks in `direction`."""
        preceding_chunks = _preceding_rows_window(
            Window.partitionBy(*self.group).orderBy(direction(_CHUNK))
        )
        carry_df = (
            join_lookup(
                self.chunked, broadcast(self.cut_groups), self.group, "left_semi"
            )
            .groupBy(_CHUNK, *self.group)
            .agg(chunk_agg.alias(_CARRY))
            .withColumn(_CARRY, merge_func(_CARRY).over(preceding_chunks))
        )
        return join_lookup(df, broadcast(carry_df), [_CHUNK, *self.group], "left")


def nulls_last(*columns: str) -> list[Column]:
    """Return `OrderedGroups` sort keys that order each column ascending, nulls last."""
    return [sort_key for name in columns for sort_key in (isnull(name), col(name))]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
