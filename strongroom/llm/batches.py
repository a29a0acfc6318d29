"""Helpers for running NumPy code over a text column in chunks that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from strongroom.llm.columns import text_or_empty

CHUNK_BYTES = 1 << 18


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of whole texts as an Arrow UDF that returns `return_type`.

    Nulls are passed as empty strings, and invalid UTF-8 sequences as replacement characters.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, piece_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(
        make_valid_utf8(text_or_empty(column))
    )


def iter_chunks(texts: pa.Array, piece_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most `piece_bytes` plus one text in size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // piece_bytes
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:stop]


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` on integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
