"""The warehouse: a Spark database of partitioned Parquet tables under one root directory.

In this API, a *slice* is one table partition, usually a year. All writes use Spark's native INSERT
statements, so any Parquet reader can read the warehouse, and SQL users can query it by table name.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import threading
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import NumberFormatException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from strongroom.operators.latest import MergeSpec
from strongroom.session import get_bucket_count
from strongroom.sources.schemas import ColumnTypes, to_ddl
from strongroom.sources.tables import enforce_schema
from strongroom.storage.scratch import new_scratch_dir

PartitionValue = int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Snappy cannot compress hex digests. Zstandard halves their size, and does best at its fastest level.
# Parquet v2 stores string lengths separately from the string data and delta-encodes numbers.
_FILE_OPTIONS = (
    "'compression' = 'zstd', 'parquet.compression.codec.zstd.level' = '1', "
    "'parquet.writer.version' = 'v2'"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, and optional partition column and bucketing key.

    Following Spark's convention, the partition column (`sliced_by`) comes last. A table with a merge
    spec (`fold`) is merge-on-read: updates are appended, and reads merge them into one row per key.
    """

    name: str
    columns: ColumnTypes
    sliced_by: str | None = None
    bucketed_by: str | None = None
    fold: MergeSpec | None = None

    def __post_init__(self) -> None:
        if self.sliced_by not in (None, list(self.columns)[-1]):
            raise ValueError(f"{self.name}: {self.sliced_by} must be the last column")

    def in_slices(self, slices: Collection[PartitionValue]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        non_null_filter = col(self.sliced_by).isin(
            [value for value in slices if value is not None]
        )
        return (
            non_null_filter | isnull(self.sliced_by)
            if None in slices
            else non_null_filter
        )

    def slice_named(self, partition_dir: str) -> PartitionValue:
        """Parse the partition value from a directory name such as `pay_year=2019`."""
        value = unquote(partition_dir.partition("=")[2])
        if value == _NULL_PARTITION:
            return None
        return value if self.columns[self.sliced_by] == "string" else int(value)

    def rows_per_slice(self, rows: DataFrame) -> dict[PartitionValue, int]:
        """Count rows per partition. Partitions are years or shards, so the result is safe to collect."""
        return dict(rows.groupBy(self.sliced_by).count().collect())

    def packed(
        self, rows: DataFrame, slices: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Rebalance rows so that each partition is written as a few evenly sized files.

        Otherwise each task writes a file for every partition it has rows for, which late payments
        extend to all partitions. Spark splits large partitions by its advisory partition size.
        """
        is_single_partition = slices is not None and len(slices) == 1
        return (
            rows.hint("rebalance")
            if is_single_partition
            else rows.hint("rebalance", self.sliced_by)
        )


def marker_table(name: str, marker_column: str, kind: str) -> Table:
    """Define an empty table that stores metadata as partition values, added by `Warehouse.mark`."""
    return Table(name, {"unused": "boolean", marker_column: kind}, marker_column)


_LAYOUT_TABLE = marker_table("warehouse_layout", "buckets", "int")


class Warehouse:
    """The tables under `root`, registered in the session catalog on first use.

    Each table supports one writer at a time; different tables can be written concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if urlparse(root).scheme else os.path.abspath(root)
        self.database = (
            database or f"strongroom_{hashlib.sha1(self.root.encode()).hexdigest()}"
        )
        self._declared: set[str] = set()
        self._declaring = threading.RLock()
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :root"
        spark.sql(statement, {"root": self.root})
        if database:
            self._check_location()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_dir(spark))

    @cached_property
    def buckets(self) -> int:
        """The bucket count, persisted on first use because existing files depend on it."""
        return self.settle(_LAYOUT_TABLE, get_bucket_count(self.spark))

    def slices(
        self, table: Table, candidates: Collection[PartitionValue] | None = None
    ) -> list[PartitionValue]:
        """List existing partition values, optionally limited to `candidates`, without scanning data."""
        return list(self._folders(table, candidates))

    def read(
        self, table: Table, slices: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. The result is empty if nothing has been written."""
        df = self.read_unfolded(table, slices)
        return table.fold.apply(df) if table.fold else df

    def read_unfolded(
        self, table: Table, slices: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read rows without applying the merge spec, so callers can filter by key before merging."""
        df = self._rows(table)
        # An explicit partition filter, even on all partitions, makes the optimizer use their actual size.
        return (
            df.where(table.in_slices(self.slices(table, slices)))
            if table.sliced_by
            else df
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        # A unique attempt ID prevents this job from committing files left behind by a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        _insert(
            f"INTO {self._name(table)} WITH ({attempt_option})",
            self._laid_out(table, rows),
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        slices: Collection[PartitionValue] | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with `rows`, which must belong to them.

        Target partitions with no new rows are truncated; other partitions are unchanged. Spark
        commits the new files only after all are written, so `rows` may be derived from the table
        itself, and a failed job leaves the table unchanged.
        """
        old_files = self._one_file_each(table, slices)
        target = (
            f"OVERWRITE {self._name(table)} WITH ('partitionOverwriteMode' = 'dynamic')"
        )
        _insert(target, self._laid_out(table, rows))
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        self.empty(
            table,
            [value for value, file in old_files.items() if self._files.exists(file)],
        )

    def compact(
        self, table: Table, slices: Collection[PartitionValue] | None = None
    ) -> None:
        """Compact the small files left by repeated appends, without changing read results."""
        df = self.read(table, slices)
        self.replace(table, table.packed(df), slices)

    def empty(self, table: Table, slices: Collection[PartitionValue]) -> None:
        """Truncate the given partitions by overwriting them with an empty DataFrame."""
        for value in slices:
            empty_df = self.spark.createDataFrame([], to_ddl(table.columns)).drop(
                table.sliced_by
            )
            target = f"OVERWRITE {self._name(table)} {_partition_clause(table, value)}"
            try:
                _insert(target, empty_df.limit(0))
            except NumberFormatException:
                # Spark 4.1 truncates a numeric column's null partition, then fails to parse its name.
                if value is not None or self._one_file_each(table, [None]):
                    raise

    def mark(self, table: Table, slices: Collection[PartitionValue]) -> None:
        """Add empty marker partitions that schedulers can wait for. This runs no Spark job."""
        if partitions := " ".join(_partition_clause(table, value) for value in slices):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {partitions}"
            )

    def settle(self, table: Table, default: PartitionValue) -> PartitionValue:
        """Return the table's write-once marker value, initialising it to `default` if unset."""
        if existing := self.slices(table):
            return existing[0]
        self.mark(table, [default])
        return default

    def in_buckets(
        self, table: Table, rows: DataFrame, key: Column | None = None
    ) -> DataFrame:
        """Repartition rows to one task, and thus one file, per bucket if the table is bucketed.

        If the rows lack the bucketing column, pass the expression that will populate it as `key`.
        """
        if table.bucketed_by and self.buckets:
            return rows.repartition(
                self.buckets, table.bucketed_by if key is None else key
            )
        return rows

    def _check_location(self) -> None:
        """Verify that the database is located at `root`, since existing tables keep their locations."""
        expected = urlparse(self.root)
        actual = urlparse(
            unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        )
        if actual.path.rstrip("/") != expected.path or expected.netloc not in (
            "",
            actual.netloc,
        ):
            raise ValueError(f"the database {self.database} is at {actual.geturl()}")

    def _folders(
        self, table: Table, candidates: Collection[PartitionValue] | None
    ) -> dict[PartitionValue, str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        dirs = {
            table.slice_named(partition_dir): partition_dir
            for (partition_dir,) in partitions
        }
        return {
            value: dirs[value]
            for value in dirs
            if candidates is None or value in candidates
        }

    def _path(self, *parts: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    @cached_property
    def _files(self) -> JavaObject:
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _one_file_each(
        self, table: Table, slices: Collection[PartitionValue] | None
    ) -> dict[PartitionValue, JavaObject]:
        """Sample one file per non-empty partition. An overwrite replaces all of its files or none."""
        sample_files = {}
        for value, partition_dir in self._folders(table, slices).items():
            path = self._path(table.name, partition_dir)
            files = (
                self._files.listStatusIterator(path)
                if self._files.exists(path)
                else None
            )
            if files is not None and files.hasNext():
                sample_files[value] = files.next().getPath()
        return sample_files

    def _rows(self, table: Table) -> DataFrame:
        name = self._name(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.in_buckets(table, enforce_schema(rows, table.columns, table.name))

    def _name(self, table: Table) -> str:
        name = f"`{self.database}`.`{table.name}`"
        with self._declaring:
            if table.name not in self._declared:
                self._declare(table, name)
                self._declared.add(table.name)
        return name

    def _declare(self, table: Table, name: str) -> None:
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) USING parquet"
        ]
        clauses.append(f"OPTIONS ({_FILE_OPTIONS})")
        if table.sliced_by:
            clauses.append(f"PARTITIONED BY ({table.sliced_by})")
        if table.bucketed_by and self.buckets:
            clauses.append(
                f"CLUSTERED BY ({table.bucketed_by}) INTO {self.buckets} BUCKETS"
            )
        self.spark.sql(
            f"{' '.join(clauses)} LOCATION :path", {"path": f"{self.root}/{table.name}"}
        )
        if table.sliced_by:
            self._find_slices(name)

    def _find_slices(self, name: str) -> None:
        try:
            self.spark.catalog.recoverPartitions(name)
        except Py4JJavaError as error:
            # A table that has never been written has no directory yet.
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise


def _partition_clause(table: Table, value: PartitionValue) -> str:
    return f"PARTITION ({table.sliced_by} = {'NULL' if value is None else repr(value)})"


def _insert(target: str, rows: DataFrame) -> None:
    rows.sparkSession.sql(f"INSERT {target} SELECT * FROM {{rows}}", rows=rows)
