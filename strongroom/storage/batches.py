"""Append, upsert or merge a batch into a table that may be far larger than the batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from strongroom.operators.joins import join_lookup
from strongroom.session import MAX_BROADCAST_KEYS, get_setting
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import PartitionValue, Table, Warehouse


@dataclass(frozen=True)
class Batch:
    """A materialized DataFrame with its row count (`size`) and target partitions (`slices`)."""

    rows: DataFrame
    size: int
    slices: list[PartitionValue]

    @classmethod
    def of(cls, df: DataFrame, table: Table | None = None) -> Batch:
        """Materialize and count `df`, recording which partitions of `table` it touches."""
        df = materialize(df)
        if table is None:
            return cls(df, df.count(), [])
        row_counts = table.rows_per_slice(df)
        return cls(df, sum(row_counts.values()), list(row_counts))

    @property
    def is_small(self) -> bool:
        """Whether the batch is small enough to broadcast its key hashes."""
        return self.size <= get_setting(self.rows.sparkSession, MAX_BROADCAST_KEYS)

    def near(self, existing: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return a superset of the existing rows whose key is in the batch.

        A small batch prefilters the table with a broadcast semi join to avoid shuffling all of it.
        A large batch filters nothing and leaves the matching to the downstream join or aggregation.
        """
        return self._by_hash(existing, key, "left_semi") if self.is_small else existing

    def far(self, existing: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the existing rows that `near` excludes."""
        return (
            self._by_hash(existing, key, "left_anti")
            if self.is_small
            else existing.limit(0)
        )

    def _by_hash(self, existing: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        key_hashes = broadcast(self.rows.select(xxhash64(*key).alias("_key_hash")))
        return existing.join(key_hashes, xxhash64(*key) == col("_key_hash"), how)


def append_new(
    warehouse: Warehouse, table: Table, df: DataFrame, key: Sequence[str]
) -> Batch:
    """Idempotently append the distinct rows whose key is not yet in the table.

    Key comparison is null-safe. A key must always map to the same partition.
    """
    batch = Batch.of(df.select(*table.columns).distinct(), table)
    if batch.size:
        existing_keys = batch.near(warehouse.read(table, batch.slices), key).select(
            *key
        )
        warehouse.append(
            table, join_lookup(batch.rows, existing_keys, key, "left_anti")
        )
    return batch


def upsert(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Upsert rows into a merge-on-read table (one with a `fold`) without rewriting any files.

    The rows are reduced by key with `table.fold`, and only those that change the table are appended.
    The write is therefore no larger than the batch, and a rerun writes nothing.
    """
    batch = Batch.of(table.fold.apply(df.select(*table.columns)), table)
    if batch.size:
        existing = _prefilter_by_partition(warehouse, table, batch)
        warehouse.append(
            table, table.packed(table.fold.news(batch.rows, existing), batch.slices)
        )


def merge(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> Batch:
    """Update existing keys and insert new ones, rewriting only the affected partitions.

    `combine` reduces the union of existing and new rows to one row per key. A key must always map
    to the same partition. This suits aggregate tables; for record-level tables, see `upsert`.
    """
    batch = Batch.of(df.select(*table.columns), table)
    if batch.size:
        existing = warehouse.read(table, batch.slices)
        combined = combine(batch.near(existing, key).unionByName(batch.rows))
        if batch.is_small:
            combined = table.packed(combined, batch.slices)
        warehouse.replace(
            table, batch.far(existing, key).unionByName(combined), batch.slices
        )
    return batch


def _prefilter_by_partition(
    warehouse: Warehouse, table: Table, batch: Batch
) -> DataFrame:
    """Read the batch's target partitions and prefilter them by key, as `Batch.near` does.

    A large batch still prefilters the partitions for which it has the fewest rows. Otherwise, a few
    late corrections would cause a full shuffle of every historical partition they touch.
    """
    if batch.is_small:
        return batch.near(warehouse.read_unfolded(table, batch.slices), table.fold.key)
    row_counts = table.rows_per_slice(batch.rows)
    limit = get_setting(warehouse.spark, MAX_BROADCAST_KEYS)
    partitions = sorted(row_counts, key=row_counts.get)
    running_totals = [
        size for size in accumulate(map(row_counts.get, partitions)) if size <= limit
    ]
    small_partitions = partitions[: len(running_totals)]
    large_partitions = partitions[len(running_totals) :]
    existing = warehouse.read_unfolded(table, large_partitions)
    if not small_partitions:
        return existing
    small_batch = Batch(
        batch.rows.where(table.in_slices(small_partitions)),
        running_totals[-1],
        small_partitions,
    )
    return existing.unionByName(_prefilter_by_partition(warehouse, table, small_batch))
