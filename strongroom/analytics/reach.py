"""Approximate distinct payer counts per district, using HyperLogLog (HLL) sketches.

Later runs merge the stored sketches without rescanning historical payments.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from strongroom.sources.payments import get_dated_deliveries
from strongroom.storage.warehouse import Table, Warehouse

# HyperLogLog with 2 ** 14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

PAYER_SKETCH = Table(
    "district_payer_summary",
    {
        "district": "string",
        "row_count": "bigint",
        "payers": "binary",
        "pay_year": "int",
    },
    "pay_year",
)


def store_payer_sketches(
    warehouse: Warehouse, feed: DataFrame, users: DataFrame, years: Collection[int]
) -> None:
    """Overwrite the given pay-year partitions with one payer sketch per district."""
    payers = (
        get_dated_deliveries(feed, years)
        .groupBy("user_id", year("pay_date").alias("pay_year"))
        .count()
    )
    per_district = payers.join(users, "user_id").groupBy("district", "pay_year")
    sketch = hll_sketch_agg("user_id", _REGISTER_BITS)
    sketches = per_district.agg(
        F.sum("count").alias("row_count"), sketch.alias("payers")
    )
    warehouse.replace(PAYER_SKETCH, sketches, years)


def payers_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct payers for each district."""
    cumulative_sketch = hll_union_agg("payers").over(
        Window.partitionBy("district").orderBy("pay_year")
    )
    return sketches.select(
        "district",
        "pay_year",
        "row_count",
        hll_sketch_estimate("payers").alias("payers"),
        hll_sketch_estimate(cumulative_sketch).alias("payers_to_date"),
    )
