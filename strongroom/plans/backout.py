"""Roll back a single faulty payment year from a loaded vault."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from strongroom.mart.snapshots import PAY_TOTAL
from strongroom.ods.tables import ODS_PAYMENT_HASHED
from strongroom.operators import deltas
from strongroom.plans.progress import reopen, unfinished
from strongroom.plans.yearly import purge_payment_years
from strongroom.runs import years_until
from strongroom.session import run_concurrently
from strongroom.storage.warehouse import Warehouse
from strongroom.vault.loads import append_rows, changed_rows, first_rows
from strongroom.vault.migration import MIGRATED_VERSION
from strongroom.vault.model import PAYMENT_VAULT, SAT_PAY, Entity, LoadRule


def roll_back_year(warehouse: Warehouse, year: int) -> None:
    """Restore the payment vault to the state it would have if `year` had never been loaded.

    The year is marked unfinished before any data changes. Keys it introduced that other years also
    use are reassigned to the earliest such year, and later phone changes are recomputed without it.
    Only stored tables are read, so no other year may have been purged or migrated. Keys are
    reassigned parent-first (from hubs) and deleted child-first (from satellites), which preserves
    referential integrity. The job is safe to rerun after an interruption at any point.
    """
    if warehouse.slices(MIGRATED_VERSION):
        raise ValueError(
            "the vault holds migrated rows, which no stored payments could restore"
        )
    other_years = [
        other for other in warehouse.slices(ODS_PAYMENT_HASHED) if other != year
    ]
    loaded_years = {*other_years, *warehouse.slices(SAT_PAY.table)} - {year, None}
    loaded_years -= set(unfinished(warehouse, loaded_years, [SAT_PAY.table]))
    if purged_years := unfinished(
        warehouse, sorted(loaded_years), [ODS_PAYMENT_HASHED]
    ):
        raise ValueError(
            f"refill the purged years {purged_years} before backing out {year}"
        )

    reopen(
        warehouse,
        [year],
        [PAY_TOTAL, *(entity.table for entity in PAYMENT_VAULT.entities)],
    )
    purge_payment_years(warehouse, [year])
    for layer in (PAYMENT_VAULT.hubs, PAYMENT_VAULT.links):
        run_concurrently(
            warehouse.spark,
            partial(_reassign_shared_keys, warehouse, year, other_years),
            layer,
        )
    for layer in reversed(PAYMENT_VAULT.layers):
        run_concurrently(
            warehouse.spark,
            partial(_delete_year_rows, warehouse, year, other_years),
            layer,
        )


def _reassign_shared_keys(
    warehouse: Warehouse, year: int, others: list[int], entity: Entity
) -> None:
    table, join_key = entity.table, entity.identity
    candidate_df = first_rows(warehouse, entity, others)
    shared_df = candidate_df.join(warehouse.read(table, [year]), join_key, "left_semi")
    existing_df = warehouse.read(table, set(warehouse.slices(table)) - {year})
    append_rows(
        warehouse,
        entity,
        deltas.exclude_existing_keys(shared_df, existing_df, join_key),
    )


def _delete_year_rows(
    warehouse: Warehouse, year: int, others: list[int], entity: Entity
) -> None:
    table = entity.table
    later_years = [other for other in others if other > year]
    if entity.rule is LoadRule.CHANGES and later_years:
        history_df = warehouse.read(
            table, years_until(year - 1, warehouse.slices(table))
        )
        compute_deltas = partial(deltas.deltas_of_runs, years=later_years)
        changed_df = changed_rows(
            warehouse, entity, later_years, history_df, compute_deltas
        )
        warehouse.replace(
            table, changed_df.withColumn("load_year", F.year("load_date")), later_years
        )
    warehouse.empty(table, [year])
