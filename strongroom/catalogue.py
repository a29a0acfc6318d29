"""Discovery of warehouse tables and query functions, which take (spark, source_dir)."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from strongroom.storage.warehouse import Table
from strongroom.vault.model import PAYMENT_VAULT

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "plans.queries",
    "ods.queries",
    "vault.queries",
    "mart.queries",
    "history.queries",
    "quality.queries",
    "analytics.queries",
    "models.queries",
    "streaming.queries",
    "previews.ods",
    "previews.vault",
    "previews.satellite",
    "previews.mart",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in `QUERY_MODULES`, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_tables() -> dict[str, Table]:
    """Return all tables declared in the warehouse modules, keyed by name."""
    packages = {
        import_module(f"{__package__}.{name.partition('.')[0]}")
        for name in QUERY_MODULES
    }
    modules = [
        module
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    values = [
        value
        for module in modules
        for value in vars(import_module(module.name)).values()
    ]
    values += [entity.table for entity in PAYMENT_VAULT.entities]
    return {value.name: value for value in values if isinstance(value, Table)}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its package has no matching `.sql` file.

    The SQL reads the source tables by name through the shared `sources/definitions.sql`.
    """
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            sql_file := resources.files(package) / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    definitions = (
        resources.files(__package__) / "sources" / "definitions.sql"
    ).read_text()
    return f"{definitions}SELECT * FROM (\n{sql_file.read_text()})"
