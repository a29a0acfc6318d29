"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams truncate lineage in every batch; let Spark clean up those checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Yearly runs reuse a few hundred generated classes, but Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BUCKETS = "spark.strongroom.buckets"
MAX_BROADCAST_KEYS = "spark.strongroom.maxBroadcastKeys"
MAX_GROUP_ROWS = "spark.strongroom.maxGroupRows"

_DEFAULTS = {
    # Broadcasting this many 8-byte key hashes takes a few tens of megabytes.
    MAX_BROADCAST_KEYS: 2_000_000,
    # Groups with more rows than this are split across multiple tasks for sorting.
    MAX_GROUP_ROWS: 200_000,
}


def build_session(
    app_name: str = "strongroom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Sizing is left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Read a strongroom setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new warehouse's link tables.

    Defaults to the number of shuffle partitions.
    """
    return int(
        spark.conf.get(BUCKETS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently, so other jobs can use cores a small job leaves idle.

    Waits for every job to finish, then returns the results or raises the first failure.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
