"""Data profiling for source tables before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    year,
)

from strongroom.functions.amounts import AMOUNT_TYPE, or_zero, total
from strongroom.functions.text import has_text
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.sources.payments import get_dated_deliveries

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A double preserves 15 significant digits. Two are cents, so amounts below this round-trip exactly.
_EXACT_DOUBLE_LIMIT = 10**13
# A frequency sketch of this size has a count error below 0.03% of the total row count.
_SKETCH_ITEMS = 10_000
_SKETCH_GROUPS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact null count, distinct count and top value frequency.

    String columns also get a blank count and maximum length. The table is scanned once, and
    values are partially aggregated before the shuffle.
    """
    columns = df.columns
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    grouping_column = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_column.alias("_column"), count("*").alias("_rows")
    )
    value_counts = value_counts.select(
        col("_column").alias("column_name"),
        col("_rows").alias("rows"),
        array_contains(array(*map(isnotnull, columns)), True).alias("known"),
        coalesce(*string_columns, lit(None).cast("string")).alias("text"),
    )
    # Add a placeholder row per column so that an empty table still lists its columns.
    placeholders = df.sparkSession.range(1, numPartitions=1)
    placeholders = placeholders.select(explode(lit(columns)).alias("column_name"))

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows"))

    blank_count = or_zero(F.sum(row_count_if(~has_text("text"))))
    by_column = union_all([value_counts, placeholders]).groupBy("column_name")
    return by_column.agg(
        or_zero(F.sum("rows")).alias("row_count"),
        or_zero(F.sum(row_count_if(~col("known")))).alias("null_count"),
        count_if("known").alias("distinct_count"),
        or_zero(F.max(row_count_if(col("known")))).alias("top_count"),
        when(col("column_name").isin(string_columns), blank_count).alias("blank_count"),
        F.max(length("text")).alias("max_length"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find the values in each column whose estimated share of rows is at least `min_share`.

    Only fixed-size sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every task of a large scan.
    """
    string_values = [col(name).cast("string") for name in columns]
    df = df.select(
        (spark_partition_id() % _SKETCH_GROUPS).alias("part"), *string_values
    )
    df = df.unpivot("part", list(columns), "column_name", "key_value")
    max_items = lit(_SKETCH_ITEMS)
    sketches = (
        df.groupBy("column_name", "part")
        .agg(
            call_function("approx_top_k_accumulate", col("key_value"), max_items).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    # At most 1 / min_share values, including null, can reach the threshold.
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return sketches.select(
        "column_name", inline(top_k).alias("key_value", "estimated_rows"), "total_rows"
    ).where(
        isnotnull("key_value")
        & (col("estimated_rows") >= col("total_rows") * min_share)
    )


def estimate_amount_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of payment amounts by pay year and document type.

    Each quantile is an amount present in the data. The sketch uses doubles, so the rare amount that
    exceeds double precision is recovered in a second scan, which Parquet statistics normally prune
    entirely.
    """
    group_keys = ["pay_year", "pay_doc_type"]
    amounts = get_dated_deliveries(feed, having=["sum"]).withColumns(
        {"pay_year": year("pay_date"), "estimate": col("sum").cast("double")}
    )
    estimates = percentile_approx(
        "estimate", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (
        amounts.groupBy(*group_keys)
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            *group_keys, "row_count", posexplode("estimates").alias("place", "estimate")
        )
    )
    limit = lit(_EXACT_DOUBLE_LIMIT).cast(AMOUNT_TYPE)
    large_amounts = amounts.where(~col("sum").between(-limit, limit))
    exact_amounts = large_amounts.groupBy(*group_keys, "estimate").agg(
        F.min("sum").alias("exact")
    )
    amount = coalesce("exact", col("estimate").try_cast(AMOUNT_TYPE))
    aggs = [
        F.max(when(col("place") == i, amount)).alias(q) for i, q in enumerate(QUANTILES)
    ]
    joined = join_lookup(quantiles, exact_amounts, [*group_keys, "estimate"], "left")
    return joined.groupBy(*group_keys, "row_count").agg(*aggs)


def summarize_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize the days from pay date to arrival in staging, by pay year and arrival year.

    The median is exact. It is computed from a histogram with at most 731 bins per pair of years.
    """
    group_keys = ["pay_year", "received_year"]
    histogram = get_dated_deliveries(feed).groupBy(
        year("pay_date").alias("pay_year"),
        year("received_at").alias("received_year"),
        datediff("received_at", "pay_date").alias("delay"),
    )
    histogram = histogram.agg(count("*").alias("rows"), F.sum("sum").alias("sum"))
    window = Window.partitionBy(*group_keys)
    reaches_median = 2 * F.sum("rows").over(window.orderBy("delay")) >= F.sum(
        "rows"
    ).over(window)
    by_years = histogram.withColumn("past_the_middle", reaches_median).groupBy(
        *group_keys
    )
    return by_years.agg(
        F.sum("rows").alias("row_count"),
        total("sum").alias("payment_sum"),
        F.min(when(col("past_the_middle"), col("delay"))).alias("median_delay"),
        F.max("delay").alias("max_delay"),
        (col("received_year") > col("pay_year")).alias("missed_run"),
    )
