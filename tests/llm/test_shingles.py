from __future__ import annotations

from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col

from strongroom.llm.shingles import shingle_sketch
from tests.llm.support import EDGE_CASE_ROWS, make_numbered_documents
from tests.llm.test_near_copies import make_near_duplicate_texts, shingles


@pytest.mark.parametrize("width", [1, 5])
def test_sketch_contains_smallest_hashes_of_distinct_shingles(spark, width):
    normalization_texts = [
        "a b c d e f",
        " A\tB\nC\vD\fE\r\n F ",
        "a\xa0b c d e f",
        "É a",
        "é a",
    ]
    short_texts = ["a", "a b", "b a", "ab", "a b c d", "a b c d e", "a " * 5, "a " * 50]
    texts = [
        *normalization_texts,
        *short_texts,
        *make_near_duplicate_texts(0, 2, 4),
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    sketches = {"two": shingle_sketch(width, 2), "every": shingle_sketch(width, 10**6)}
    rows = make_numbered_documents(spark, texts).withColumns(sketches).collect()
    assert len(rows) == len(texts)
    assert all(row.two == sorted(set(row.every))[:2] for row in rows)
    sets = [(set(row.every), shingles(row.text, width)) for row in rows]
    for (hashes_a, shingles_a), (hashes_b, shingles_b) in combinations_with_replacement(
        sets, 2
    ):
        assert len(hashes_a & hashes_b) == len(shingles_a & shingles_b)


def test_sketch_treats_invalid_utf8_as_replacement_characters(spark):
    # The corrupted text is synthetic.
    raw_df = spark.createDataFrame(
        [(b"a \xff b",), ("a \ufffd b".encode(),)], "raw binary"
    )
    texts_df = raw_df.select(col("raw").cast("string").alias("text"))
    (invalid_sketch,), (replacement_sketch,) = texts_df.select(
        shingle_sketch(2, 2)
    ).collect()
    assert invalid_sketch == replacement_sketch and len(invalid_sketch) == 2
