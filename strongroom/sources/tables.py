"""Read source tables from a directory with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.schemas import SOURCE_SCHEMAS, ColumnTypes, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{source_dir}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table and validate it against its declared schema, if it has one.

    Reading Parquet with an explicit schema would silently fill a missing column with nulls, so the
    stored schema is read and compared instead.
    """
    df = spark.read.parquet(source_path(source_dir, name))
    return (
        enforce_schema(df, SOURCE_SCHEMAS[name], name) if name in SOURCE_SCHEMAS else df
    )


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the order given."""
    return [read_source(spark, source_dir, name) for name in names]


def stream_source(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a source table as a file stream with its declared schema.

    Subdirectories are included. A backlog is processed in micro-batches of about `batch_bytes`.
    """
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[name]))
    reader = reader.options(maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True)
    return reader.parquet(source_path(source_dir, name))


def enforce_schema(df: DataFrame, schema: ColumnTypes, table_name: str) -> DataFrame:
    """Validate and select the columns of `schema`, in order. Fails before any row is read."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return df if list(actual_types) == list(schema) else df.select(*schema)
