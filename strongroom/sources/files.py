"""Read a directory of delivered text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from strongroom.operators.ordered import OrderedGroups
from strongroom.sources.schemas import FILE_LINE_SCHEMA


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every `line` with its `file_name` and 1-based `line_no`.

    Large files are split, then read and numbered in parallel. Compressed files are decompressed.
    """
    # Spark reports URI-encoded file names. Escape "+" so that it is not decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = spark.read.text(input_dir).select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines_by_file = OrderedGroups.of(lines, ["file_name"], ["split", "place"])
    return lines_by_file.with_row_number("line_no").rows.select(*FILE_LINE_SCHEMA)
