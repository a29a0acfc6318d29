"""Compute hub, link and satellite deltas from incoming (`offered`) and existing (`stored`) rows.

Nothing here writes to the target tables. Keys and hashdiffs may be columns of any comparable type,
including structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    when,
    year,
)

from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import union_all
from strongroom.operators.slices import filter_loaded_as_of
from strongroom.storage.scratch import as_table

_RUNS_PER_PASS = 12


def deduplicate_by_min_load_date(offered: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest load date.

    Unlike `get_earliest_records`, this does not require a sort.
    """
    grouped = offered.groupBy(
        *(name for name in offered.columns if name != "load_date")
    )
    return grouped.agg(F.min("load_date").alias("load_date")).select(*offered.columns)


def get_earliest_new_records(
    offered: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the earliest incoming row for each key that is not yet stored.

    The key must determine every column except the load date, as in hubs, links and versions.
    """
    return exclude_existing_keys(deduplicate_by_min_load_date(offered), stored, key)


def exclude_existing_keys(
    offered: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not stored. Rows with a null key column are always kept."""
    return offered.join(stored.select(*key), list(key), "left_anti").select(
        *offered.columns
    )


def max_load_date(batch: DataFrame) -> DataFrame:
    """Return a single row with the batch's maximum load date, which is null for an empty batch."""
    return batch.agg(F.max("load_date").alias("load_date"))


def filter_as_of_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored rows loaded no later than the batch, so that a past run can be replayed."""
    return filter_loaded_as_of(stored, max_load_date(batch).scalar())


def filter_to_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key appears in the batch."""
    return join_lookup(stored, batch.select(*key).distinct(), key, "left_semi")


def get_latest_load_rows(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of each key's latest load, including ties. Null load dates count as latest."""
    return join_lookup(
        stored, _get_latest_load_dates(stored, key), [*key, "load_date"], "left_semi"
    )


def filter_changed_rows(
    offered: DataFrame, stored: DataFrame, key: Sequence[str], hashdiff: str
) -> DataFrame:
    """Return incoming rows whose hashdiff is not in the latest load for their key.

    A null hashdiff never matches, so such a row always counts as changed.
    """
    latest_hashdiffs = _get_latest_hashdiffs(stored, key, hashdiff).where(
        isnotnull(hashdiff)
    )
    return join_lookup(offered, latest_hashdiffs, [*key, hashdiff], "left_anti")


def compute_satellite_delta(
    offered: DataFrame, stored: DataFrame, key: Sequence[str], hashdiff: str
) -> DataFrame:
    """Return the distinct changed rows, deduplicating before the join in `filter_changed_rows`."""
    return filter_changed_rows(offered.distinct(), stored, key, hashdiff)


def deltas_of_runs(
    offered: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    hashdiff: str,
    years: Sequence[int],
) -> DataFrame:
    """Return the rows `compute_satellite_delta` would insert year by year, batching the years.

    Each run depends on what earlier runs inserted, but a key's hashdiffs that arrive in the same
    set of runs have the same outcome. Runs are therefore replayed on these sets, encoded as
    bitmasks. A key has at most 2 ** (runs + 1) bitmasks regardless of its row count. To keep that
    number small, each pass covers up to twelve runs and builds on the previous pass's output.

    Comparisons are null-safe, so a single-column payload can be used in place of its hashdiff.
    """
    years, deltas = sorted(years), []
    while len(years) > _RUNS_PER_PASS:
        deltas.append(
            as_table(
                _replay_loads(offered, stored, key, hashdiff, years[:_RUNS_PER_PASS])
            )
        )
        stored = union_all([stored, deltas[-1]])
        years = years[_RUNS_PER_PASS:]
    return union_all([*deltas, _replay_loads(offered, stored, key, hashdiff, years)])


def _replay_loads(
    offered: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    hashdiff: str,
    years: list[int],
) -> DataFrame:
    baseline_bit = 1
    run_bits = [2 << i for i in range(len(years))]
    run_bit_by_year = map_from_arrays(lit(years), lit(run_bits))
    row_run_bit = run_bit_by_year[year("load_date")]
    baseline_df = _get_latest_hashdiffs(stored, key, hashdiff).withColumn(
        "_run", lit(baseline_bit)
    )
    hashdiff_masks = (
        baseline_df.unionByName(
            offered.select(*key, hashdiff, row_run_bit.alias("_run"))
        )
        .groupBy(*key, hashdiff)
        .agg(bit_or("_run").alias("_offered_in"))
    )

    state_df = hashdiff_masks.select(*key, "_offered_in").distinct()
    state_df = state_df.withColumns(
        {"_held": _is_run_in_bitmask(baseline_bit, "_offered_in"), "_stored_in": lit(0)}
    )
    for run_bit in run_bits:
        is_inserted = _is_run_in_bitmask(run_bit, "_offered_in") & ~col("_held")
        key_has_insert = bool_or(is_inserted).over(Window.partitionBy(*key))
        state_df = state_df.withColumns(
            {
                "_held": when(key_has_insert, is_inserted).otherwise(col("_held")),
                "_stored_in": col("_stored_in") + is_inserted.cast("int") * run_bit,
            }
        )

    state_df = join_lookup(hashdiff_masks, state_df, [*key, "_offered_in"])
    joined_df = join_lookup(offered.distinct(), state_df, [*key, hashdiff])
    return joined_df.where(_is_run_in_bitmask(row_run_bit, "_stored_in")).select(
        *offered.columns
    )


def _get_latest_load_dates(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_load_date = when(count("load_date") == count("*"), F.max("load_date"))
    return stored.groupBy(*key).agg(latest_load_date.alias("load_date"))


def _get_latest_hashdiffs(
    stored: DataFrame, key: Sequence[str], hashdiff: str
) -> DataFrame:
    """Return the distinct hashdiffs of each key's latest load, scanning the stored rows once."""
    return get_latest_load_rows(
        _get_latest_load_dates(stored, [*key, hashdiff]), key
    ).drop("load_date")


def _is_run_in_bitmask(run_bit: Column | int, bitmask_column: str) -> Column:
    return col(bitmask_column).bitwiseAND(run_bit) != 0
