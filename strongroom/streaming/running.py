"""Run streaming jobs and replay stored source tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from strongroom.sources.tables import read_source, source_path, stream_source
from strongroom.storage.scratch import new_scratch_dir
from strongroom.storage.warehouse import Warehouse

Job = Callable[..., DataStreamWriter]

# The column that defines arrival order for each streaming source.
ARRIVAL_COLUMNS: Mapping[str, str] = {
    "stg_payment": "received_at",
    "stg_payment_legacy": "received_at",
    "mdm_user_change": "change_id",
}


def batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer for `process_batch`. The caller sets a trigger and starts it.

    The checkpoint is stored in the warehouse, alongside the tables whose progress it tracks.
    """
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession, source_dir: str, job: Job, *sources: str, num_batches: int = 3
) -> Warehouse:
    """Replay source tables through a job in arrival order, writing to a new warehouse.

    Rows are split into batches of roughly equal size. The job stops after each batch and restarts
    from its checkpoint for the next, simulating scheduled runs.
    """
    warehouse = Warehouse.in_scratch(spark)
    landing_dir = new_scratch_dir(spark)
    source_dfs = {name: read_source(spark, source_dir, name) for name in sources}
    for batch_filter in _arrival_ranges(
        source_dfs[sources[0]], ARRIVAL_COLUMNS[sources[0]], num_batches
    ):
        for name, df in source_dfs.items():
            df.where(batch_filter).write.mode("append").parquet(
                source_path(landing_dir, name)
            )
        run_available_now(
            job(
                warehouse,
                *(stream_source(spark, landing_dir, name) for name in sources),
            )
        )
    return warehouse


def _arrival_ranges(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Return quantile-based range predicates on `column`. Every row matches exactly one."""
    arrival_col = col(column)
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        percentiles
        and df.agg(percentile_approx(arrival_col, percentiles, 100)).first()[0]
    )
    if not bounds:
        return [lit(True)]
    bounds = [lit(str(bound)).cast(df.schema[column].dataType) for bound in bounds]
    inner_ranges = [
        (arrival_col >= start) & (arrival_col < end) for start, end in pairwise(bounds)
    ]
    return [
        arrival_col.isNull() | (arrival_col < bounds[0]),
        *inner_ranges,
        arrival_col >= bounds[-1],
    ]
