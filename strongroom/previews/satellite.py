"""Step-by-step previews of the cumulative satellite load rule on the inherited user satellite.

They default to the 2018 run, since the satellite has rows loaded both before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.dates import load_timestamp
from strongroom.operators import deltas
from strongroom.operators.slices import filter_loaded_as_of
from strongroom.runs import payment_years_until
from strongroom.sources.tables import read_source
from strongroom.vault.direct import build_candidate_phones
from strongroom.vault.inherited import with_hashdiff

_RUN_YEAR = 2018
_KEY = ["user_id"]


def satellite_as_of(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the stored rows loaded at or before a run's load timestamp."""
    return filter_loaded_as_of(
        read_source(spark, source_dir, "sat_user_stored"), load_timestamp(year)
    )


def batch_rows(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the run's batch: the phone number from every delivery up to and including `year`."""
    return build_candidate_phones(
        read_source(spark, source_dir, "stg_payment"), payment_years_until(year)
    )


def batch_distinct_rows(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the deduplicated batch."""
    return batch_rows(spark, source_dir, year).distinct()


def batch_load_bound(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the batch's maximum load date. The run ignores stored rows loaded after this cutoff."""
    return deltas.max_load_date(batch_rows(spark, source_dir, year))


def stored_for_batch(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the stored rows for users in the batch, regardless of load date."""
    existing_df = read_source(spark, source_dir, "sat_user_stored")
    return deltas.filter_to_batch_keys(
        existing_df, batch_rows(spark, source_dir, year), _KEY
    )


def stored_within_bound(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the stored rows for users in the batch, as of the batch's maximum load date."""
    existing_df = stored_for_batch(spark, source_dir, year)
    return deltas.filter_as_of_batch(existing_df, batch_rows(spark, source_dir, year))


def newest_within_bound(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the change detection baseline: each user's latest stored rows as of the batch."""
    return deltas.get_latest_load_rows(
        stored_within_bound(spark, source_dir, year), _KEY
    )


def batch_changed_rows(
    spark: SparkSession, source_dir: str, year: int = _RUN_YEAR
) -> DataFrame:
    """Return the batch rows, including duplicates, whose phone is not in the user's baseline rows."""
    batch_df = batch_rows(spark, source_dir, year)
    existing_df = with_hashdiff(read_source(spark, source_dir, "sat_user_stored"))
    return deltas.filter_changed_rows(
        batch_df, deltas.filter_as_of_batch(existing_df, batch_df), _KEY, "user_hashdif"
    )
