"""Helpers for hash keys and hashdiffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    md5,
    octet_length,
    sha2,
    unhex,
)

HASH_FUNCTIONS = {"md5": md5, "sha256": lambda text: sha2(text, 256)}


def hash_columns(*cols: Column | str, algorithm: str = "md5") -> Column:
    """Hash the columns into a non-null hex digest, using an unambiguous encoding.

    Each value is encoded as `byte_length:text`, and null as `-`, so delimiters and null markers
    cannot collide with data: ('A|', 'B') differs from ('A', '|B'), and null from any string.
    """
    return HASH_FUNCTIONS[algorithm](concat(*map(_length_prefix, cols)))


def unhex_columns(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Convert hex digest columns to binary, halving their size in a shuffle."""
    return df.withColumns({name: unhex(name) for name in hash_cols})


def to_hex(digest: Column | str) -> Column:
    """Convert a binary digest from `unhex_columns` back to the lowercase hex of `hash_columns`."""
    return lower(F.hex(digest))


def _length_prefix(part: Column | str) -> Column:
    text = (col(part) if isinstance(part, str) else part).cast("string")
    return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
