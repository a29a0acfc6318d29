"""Text column expressions and helpers for adding result columns to DataFrames of any schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    split,
    xxhash64,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)).cast(
        "bigint"
    )


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after `count` words, preserving the original whitespace."""
    words = split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct, in which operators pack input columns to avoid name collisions.

    The `results` are added as columns, replacing any with the same name.
    """
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of `struct_col` as columns, replacing any with the same name."""
    return df.withColumns({name: struct_col[name] for name in names})
