"""Build vault rows directly from a feed, for jobs that need one table rather than the full load.

The output matches what the yearly runs store. Where business keys are needed, rows are deduplicated
by business key before hashing, which keeps hashes out of the shuffles.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, get, lit, year

from strongroom.functions.dates import load_timestamp
from strongroom.functions.hashing import hash_columns
from strongroom.operators import deltas
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import drop_null_rows, union_all
from strongroom.operators.slices import filter_by_years
from strongroom.runs import years_until
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    PAY_KEY,
    VERSION_COLUMNS,
    get_dated_deliveries,
    get_keyed_deliveries,
)
from strongroom.vault.model import PAYMENT_VAULT, Entity, LoadRule
from strongroom.vault.staging import hashed, stage_payments, with_clean_payload

HUB_KEYS = {"user": "user_id", "account": "account", "billing_period": "billing_period"}


def build_candidate_rows(
    feed_df: DataFrame, entity: Entity, years: Collection[int]
) -> DataFrame:
    """Return the candidate rows that the runs for `years` stage for one payment vault table."""
    staged_df = stage_payments(
        filter_by_years(feed_df, "pay_date", years), PAYMENT_VAULT.record_source
    )
    return entity.offered(with_clean_payload(staged_df))


def build_entity_rows(
    feed_df: DataFrame, entity: Entity, years: Sequence[int]
) -> DataFrame:
    """Return the contents of one payment vault table after the runs for `years`."""
    candidates_df = build_candidate_rows(feed_df, entity, years)
    if entity.rule is not LoadRule.CHANGES:
        return deltas.deduplicate_by_min_load_date(candidates_df)
    empty_df = candidates_df.limit(0)
    return deltas.deltas_of_runs(
        candidates_df, empty_df, [entity.hash_key], entity.hashdiff, years
    )


def get_first_load_dates(
    feed_df: DataFrame, years: Collection[int], key_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct key without nulls, with the `load_date` of the first run containing it."""
    return (
        get_dated_deliveries(feed_df, years, having=key_columns)
        .groupBy(*key_columns)
        .agg(_first_load_date())
    )


def build_hub_rows(
    feed_df: DataFrame, years: Collection[int], record_source: str
) -> DataFrame:
    """Build the rows of all three hubs in one scan, as `hub`, `business_key` and `hash_key`."""
    key_columns = [
        col(column).cast("string").alias(hub) for hub, column in HUB_KEYS.items()
    ]
    candidates_df = get_dated_deliveries(feed_df, years).select(
        "pay_date", *key_columns
    )
    candidates_df = candidates_df.unpivot(
        "pay_date", list(HUB_KEYS), "hub", "business_key"
    )
    return (
        drop_null_rows(candidates_df, ["business_key"])
        .groupBy("hub", "business_key")
        .agg(hash_columns("business_key").alias("hash_key"), _first_load_date())
        .withColumn("record_source", lit(record_source))
    )


def build_multi_source_user_hub(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build the user hub from multiple sources, each given as rows of (user_id, year).

    `record_source` is the source in which the user first appears, with ties broken by source order.
    """
    ranked_df = union_all(
        df.toDF("user_id", "year").withColumns(
            {"rank": lit(rank), "bit": lit(1 << rank)}
        )
        for rank, df in enumerate(source_dfs.values())
    )
    first_rank = F.min(col("year") * len(source_dfs) + col("rank")) % len(source_dfs)
    return ranked_df.groupBy("user_id").agg(
        hashed("user_pk"),
        load_timestamp(F.min("year")).alias("load_date"),
        load_timestamp(F.max("year")).alias("last_seen"),
        get(lit(list(source_dfs)), first_rank).alias("record_source"),
        bit_count(bit_or("bit")).alias("source_count"),
    )


def build_candidate_phones(feed_df: DataFrame, years: Collection[int]) -> DataFrame:
    """Return candidate user satellite rows for `years`, one per feed record with a `user_id`."""
    return get_dated_deliveries(feed_df, years, having=["user_id"]).select(
        "user_id", "phone", hashed("user_hashdif"), *_satellite_dates()
    )


def build_user_satellite(feed_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build the user satellite from the runs for `years`, each adding only new or changed phones."""
    candidates_df = build_candidate_phones(feed_df, years).drop("user_hashdif")
    deltas_df = deltas.deltas_of_runs(
        candidates_df, candidates_df.limit(0), ["user_id"], "phone", years
    )
    return deltas_df.select("*", hashed("user_hashdif"))


def build_document_satellite(feed_df: DataFrame, years: Collection[int]) -> DataFrame:
    """Return one row per distinct version (date and amount) of each payment document."""
    versions_df = (
        get_dated_deliveries(feed_df, years, having=DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, *VERSION_COLUMNS)
        .distinct()
    )
    hashes = hashed("payment_pk"), hashed("payment_hashdif")
    return versions_df.select("*", *hashes, *_satellite_dates())


def compute_cumulative_pay_delta(
    feed_df: DataFrame, years: Collection[int], rerun: int, stored_before: int
) -> DataFrame:
    """Return the rows that rerunning a past year under the cumulative rule would add to the pay satellite.

    The satellite is assumed to contain the versions received before the year `stored_before`. The
    rerun compares against each key's latest load, even one from a later year, so it would insert
    late-arriving versions and also reinsert versions that a later year has superseded.
    """
    is_stored = col("received_at") < load_timestamp(stored_before)
    candidates = get_keyed_deliveries(feed_df, years_until(rerun, years)).groupBy(
        *PAY_KEY, *VERSION_COLUMNS
    )
    candidates = candidates.agg(bool_or(is_stored).alias("is_stored"))

    # Pay date determines the load, so only the few keys spanning multiple years have superseded versions.
    pay_year = year("pay_date")
    multi_year_keys_df = (
        get_keyed_deliveries(feed_df.where(is_stored), years)
        .groupBy(*PAY_KEY)
        .agg(F.min(pay_year).alias("first_load"), F.max(pay_year).alias("newest_load"))
        .where(col("first_load") < col("newest_load"))
    )
    return (
        join_lookup(candidates, multi_year_keys_df, PAY_KEY, "left")
        .where(~col("is_stored") | (pay_year < col("newest_load")))
        .select(*PAY_KEY, *VERSION_COLUMNS, load_timestamp(pay_year).alias("load_date"))
    )


def _first_load_date() -> Column:
    return load_timestamp(year(F.min("pay_date"))).alias("load_date")


def _satellite_dates() -> list[Column]:
    load_date = load_timestamp(year("pay_date"))
    return [col("pay_date").alias("effective_from"), load_date.alias("load_date")]
