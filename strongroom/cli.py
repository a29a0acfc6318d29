"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strongroom.catalogue import discover_queries, discover_tables
from strongroom.mart.snapshots import refresh_snapshot, restatements
from strongroom.mart.star import adopt_dimensions, load_star
from strongroom.ods import files, payments, users, validation
from strongroom.plans import backout, catch_up, erasure, reload, yearly
from strongroom.runs import payment_years_until
from strongroom.session import build_session
from strongroom.sources.files import read_lines
from strongroom.sources.schemas import INHERITED_VAULT_SCHEMAS
from strongroom.sources.tables import read_source, stream_source
from strongroom.storage.warehouse import Warehouse
from strongroom.streaming import intake, reports, vault
from strongroom.streaming.running import ARRIVAL_COLUMNS, run_available_now
from strongroom.vault.checks import faults
from strongroom.vault.mapping import load_mapped_source, get_source_table_names
from strongroom.vault.migration import MIGRATION_QUARANTINE
from strongroom.vault.model import LEGACY_VAULT, PAYMENT_VAULT, Vault

STREAMS = {
    "payments": (intake.distinct_payments_job, ["stg_payment"]),
    "daily-intake": (intake.daily_intake_job, ["stg_payment"]),
    "feed-match": (intake.feed_match_job, ["stg_payment", "stg_payment_legacy"]),
    "hubs": (vault.hubs_and_link_job, ["stg_payment"]),
    "phones": (vault.user_satellite_job, ["stg_payment"]),
    "report": (reports.live_report_job, ["stg_payment", "mdm_user"]),
    "user-segments": (reports.user_segments_job, ["mdm_user_change", "mdm_user"]),
}


@dataclass
class Run:
    """Parsed options and lazily initialised resources for one CLI invocation."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"strongroom {self.options.command}")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.database)

    @property
    def vault(self) -> Vault:
        return LEGACY_VAULT if self.options.legacy else PAYMENT_VAULT

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.options.source, name)

    def stream(self, name: str) -> DataFrame:
        return stream_source(self.spark, self.options.source, name)

    def emit(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=40)


def load_payments(run: Run) -> None:
    """Load one or more pay years into the ODS and the vault."""
    feed = run.source(run.vault.record_source)
    yearly.load_payment_years(run.warehouse, feed, run.options.years, run.vault)


def check_vault(run: Run) -> None:
    """Fail if the vault has duplicate keys or orphaned link or satellite rows."""
    # Safe to collect: at most one row for each table and each table it references.
    violations = sorted(faults(run.warehouse, run.vault).collect())
    if violations:
        raise SystemExit(
            "\n".join(
                f"{name}: {key_count} key(s) {violation}"
                for name, violation, key_count in violations
            )
        )


def load_users(run: Run) -> None:
    """Load users for years that need no snapshot, as a prerequisite for later mart loads."""
    yearly.load_user_years(run.warehouse, run.source("mdm_user"), run.options.years)


def load_mart(run: Run) -> None:
    """Load a year's users, snapshot the report from the vault, and write the star schema."""
    yearly.load_mart_year(run.warehouse, run.source("mdm_user"), run.options.year)


def backfill(run: Run) -> None:
    """Backfill the vault and mart for a range of years, resuming where the last attempt stopped."""
    feed = run.source("stg_payment")
    master_data = run.source("mdm_user")
    catch_up.backfill(
        run.warehouse, feed, master_data, run.options.first, run.options.last
    )


def reload_payments(run: Run) -> None:
    """Reprocess closed pay years and report late-arriving data."""
    run.emit(
        reload.reload_years(run.warehouse, run.source("stg_payment"), run.options.years)
    )


def back_out_payments(run: Run) -> None:
    """Roll back a faulty pay-year load from the ODS and the vault."""
    backout.roll_back_year(run.warehouse, run.options.year)


def migrate_vault(run: Run) -> None:
    """Migrate a previous warehouse's vault to the current keys and count quarantined rows."""
    reload.migrate_inherited_vault(
        run.warehouse, {name: run.source(name) for name in INHERITED_VAULT_SCHEMAS}
    )
    run.emit(
        run.warehouse.read(MIGRATION_QUARANTINE).groupBy("table_name", "reason").count()
    )


def refresh_mart(run: Run) -> None:
    """Roll the prior year's snapshot forward, bypassing the vault, and report restatements."""
    year = run.options.year
    refresh_snapshot(
        run.warehouse, run.source("stg_payment"), run.source("mdm_user"), year
    )
    load_star(run.warehouse, year)
    run.emit(restatements(run.warehouse, year))


def inherit_dimensions(run: Run) -> None:
    """Seed the report dimensions from a previous warehouse, preserving their surrogate keys."""
    adopt_dimensions(run.warehouse, run.source("report_dim_member"))


def load_mapping(run: Run) -> None:
    """Load additional sources into hubs, links and satellites using a JSON mapping."""
    mapping = json.loads(run.options.mapping.read_text())
    tables = {name: run.source(name) for name in get_source_table_names(mapping)}
    load_mapped_source(run.warehouse, mapping, tables, run.options.year)


def ingest_files(run: Run) -> None:
    """Stage valid lines from new payment files and quarantine invalid ones."""
    if run.options.text:
        lines = read_lines(run.spark, run.options.source)
    else:
        lines = run.source("payment_file_line")
    files.ingest_files(run.warehouse, lines)


def check_feed(run: Run) -> None:
    """Quarantine feed rows invalid for every run up to the given year, and report counts."""
    years = payment_years_until(run.options.year)
    validation.validate_feed(run.warehouse, run.source("stg_payment"), years)
    run.emit(
        run.warehouse.read(validation.CHECKED_PAYMENT)
        .groupBy("verdict", "reasons")
        .count()
    )


def consolidate_feeds(run: Run) -> None:
    """Combine both feeds into one table, dropping legacy documents present in the newer feed."""
    feeds = run.source("stg_payment"), run.source("stg_payment_legacy")
    payments.consolidate_feeds(run.warehouse, *feeds)


def merge_payments(run: Run) -> None:
    """Upsert deliveries from the source directory into the current payments table."""
    payments.upsert_deliveries(run.warehouse, run.source("stg_payment"))


def merge_users(run: Run) -> None:
    """Merge master-data changes into the current users table, initialising it if needed."""
    users.start_current_users(run.warehouse, run.source("mdm_user"))
    users.merge_user_changes(run.warehouse, run.source("mdm_user_change"))


def purge_payments(run: Run) -> None:
    """Purge the given pay years from the ODS, leaving the vault unchanged."""
    yearly.purge_payment_years(run.warehouse, run.options.years)


def erase_phones(run: Run) -> None:
    """Erase deleted users' phone numbers from payments and satellites, with an audit report."""
    deleted_users = erasure.get_deleted_users(run.source("mdm_user_change"))
    run.emit(erasure.erase_phones(run.warehouse, deleted_users))


def compact(run: Run) -> None:
    """Compact a table, or selected year or shard partitions. Stop its writers first."""
    tables = {
        name: table for name, table in discover_tables().items() if table.sliced_by
    }
    if run.options.name not in tables:
        raise SystemExit(
            f"no table {run.options.name}; choose from {', '.join(sorted(tables))}"
        )
    run.warehouse.compact(tables[run.options.name], run.options.slices or None)


def stream(run: Run) -> None:
    """Run a streaming job on files arriving in the source directory."""
    job, source_names = STREAMS[run.options.job]
    inputs = [
        run.stream(name) if name in ARRIVAL_COLUMNS else run.source(name)
        for name in source_names
    ]
    writer = job(run.warehouse, *inputs)
    if run.options.every:
        writer.trigger(processingTime=run.options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def query(run: Run) -> None:
    """Run a named query against the source directory."""
    function = discover_queries().get(run.options.name)
    if function is None:
        raise SystemExit(
            f"no query {run.options.name}; `strongroom queries` lists them"
        )
    year_kwargs = {} if run.options.year is None else {"year": run.options.year}
    if year_kwargs and "year" not in inspect.signature(function).parameters:
        raise SystemExit(f"{run.options.name} takes no year")
    run.emit(function(run.spark, run.options.source, **year_kwargs))


def queries(_: Run) -> None:
    """List the available queries."""
    for name, function in discover_queries().items():
        print(f"{name:31}{_get_docstring_summary(function)}")


_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "folder with one <table>.parquet for each source",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse's tables"},
    "--database": {
        "help": "name of the warehouse in the catalog; by default made from its root"
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default some rows are shown"
    },
    "--legacy": {
        "action": "store_true",
        "help": "the first-generation vault of the legacy feed",
    },
    "--text": {
        "action": "store_true",
        "help": "the source folder holds the text files themselves",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--year": {"type": int, "help": "run year, for the queries that have one"},
    "year": {"type": int},
    "years": {"type": int, "nargs": "+"},
    "slices": {"type": int, "nargs": "*"},
    "first": {"type": int},
    "last": {"type": int},
    "mapping": {"type": Path},
    "job": {"choices": list(STREAMS)},
    "name": {},
}
_WAREHOUSE_ARGS = ("--warehouse", "--database")
_LOAD_ARGS = ("--source", *_WAREHOUSE_ARGS)
_COMMANDS = {
    load_payments: ("years", "--legacy", *_LOAD_ARGS),
    check_vault: ("--legacy", *_WAREHOUSE_ARGS),
    load_users: ("years", *_LOAD_ARGS),
    load_mart: ("year", *_LOAD_ARGS),
    backfill: ("first", "last", *_LOAD_ARGS),
    reload_payments: ("years", *_LOAD_ARGS, "--output"),
    back_out_payments: ("year", *_WAREHOUSE_ARGS),
    migrate_vault: (*_LOAD_ARGS, "--output"),
    refresh_mart: ("year", *_LOAD_ARGS, "--output"),
    inherit_dimensions: _LOAD_ARGS,
    load_mapping: ("mapping", "year", *_LOAD_ARGS),
    ingest_files: ("--text", *_LOAD_ARGS),
    check_feed: ("year", *_LOAD_ARGS, "--output"),
    consolidate_feeds: _LOAD_ARGS,
    merge_payments: _LOAD_ARGS,
    merge_users: _LOAD_ARGS,
    purge_payments: ("years", *_WAREHOUSE_ARGS),
    erase_phones: (*_LOAD_ARGS, "--output"),
    compact: ("name", "slices", *_WAREHOUSE_ARGS),
    stream: ("job", "--every", *_LOAD_ARGS),
    query: ("name", "--year", "--source", "--output"),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="strongroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(Run(args))
    except yearly.MartNotReady as exc:
        raise SystemExit(str(exc)) from None


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
