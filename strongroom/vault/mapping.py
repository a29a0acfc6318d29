"""Metadata-driven loading of any source into a Data Vault, without source-specific code.

A mapping is plain configuration; see `orders_mapping.json` for a complete example. Each target
table lists its sources in order of precedence:

    {
      "hubs": {"hub_order": [{"table": "orders", "key": ["order_no"]}]},
      "links": {"link_sale": [{"table": "orders", "hubs": {"hub_order": ["order_no"], ...}}]},
      "satellites": {"sat_order": [{"table": "orders", "hubs": {"hub_order": ["order_no"]},
                                    "payload": ["status"]}]}
    }

Keys are normalised and hashed as in the payment vault, so equal business keys get equal hash keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from strongroom.functions.hashing import hash_columns
from strongroom.operators.rows import drop_null_rows, union_all
from strongroom.session import run_concurrently
from strongroom.storage.warehouse import Warehouse
from strongroom.vault.loads import append_unseen
from strongroom.vault.model import Entity, hub, link, satellite
from strongroom.vault.staging import business_key, with_load_stamp

LAYERS = ("hubs", "links", "satellites")

VaultMapping = Mapping[str, Mapping[str, Sequence[Mapping[str, Any]]]]
SourceTables = Mapping[str, DataFrame]


class MappingError(ValueError):
    """Raised when a mapping is inconsistent or does not match the source tables."""


@dataclass(frozen=True)
class _SourceSpec:
    table: str
    keys_by_hub: Mapping[str, Sequence[str]]
    payload: Sequence[str]

    @property
    def key(self) -> list[str]:
        return [
            column
            for name in sorted(self.keys_by_hub)
            for column in self.keys_by_hub[name]
        ]


@dataclass(frozen=True)
class _TargetSpec:
    layer: str
    name: str
    sources: Sequence[_SourceSpec]

    @property
    def payload(self) -> Sequence[str]:
        """Payload column names, taken from the first source."""
        return self.sources[0].payload

    @property
    def hub_keys(self) -> dict[str, tuple[str, ...]]:
        """The hash key column of each of the target's hubs, mapped to its business key columns."""
        return {
            f"{_strip_entity_prefix(name)}_pk": _key_names(
                _strip_entity_prefix(name), len(columns)
            )
            for name, columns in sorted(self.sources[0].keys_by_hub.items())
        }

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(column for columns in self.hub_keys.values() for column in columns)


def get_source_table_names(mapping: VaultMapping) -> list[str]:
    """Return the sorted names of the source tables that a mapping reads."""
    return sorted(
        {
            source.table
            for target in _parse_targets(mapping)
            for source in target.sources
        }
    )


def validate_mapping(mapping: VaultMapping, tables: SourceTables) -> None:
    """Check the mapping's structure and references, raising a `MappingError` listing all errors."""
    targets = _parse_targets(mapping)
    hubs = [target for target in targets if target.layer == "hubs" and target.sources]
    key_sizes = {target.name: len(target.key) for target in hubs}
    errors = [
        f"unknown section {section}" for section in mapping if section not in LAYERS
    ]
    for target in targets:
        errors += [
            f"{target.name}: {error}"
            for error in _find_mapping_errors(target, tables, key_sizes)
        ]
    if errors:
        raise MappingError("; ".join(errors))


def load_mapped_source(
    warehouse: Warehouse,
    mapping: VaultMapping,
    tables: SourceTables,
    year: int,
    algorithm: str = "md5",
) -> list[Entity]:
    """Append new keys and payloads from the sources to the target tables and return their entities.

    Hubs are loaded first, so readers never see a link or satellite row without its hub rows.
    """
    validate_mapping(mapping, tables)
    targets = _parse_targets(mapping)

    def load_target(target: _TargetSpec) -> Entity:
        candidates_df = _build_candidate_rows(target, tables)
        entity = _build_entity(target, candidates_df, targets)
        hash_inputs = {**target.hub_keys, entity.hash_key: target.key}
        if entity.hashdiff:
            hash_inputs[entity.hashdiff] = target.payload
        hashes = {
            name: hash_columns(*columns, algorithm=algorithm)
            for name, columns in hash_inputs.items()
        }
        append_unseen(
            warehouse, entity, with_load_stamp(candidates_df.withColumns(hashes), year)
        )
        return entity

    entities = []
    for layer in LAYERS:
        layer_targets = [target for target in targets if target.layer == layer]
        entities += run_concurrently(warehouse.spark, load_target, layer_targets)
    return entities


def _parse_targets(mapping: VaultMapping) -> list[_TargetSpec]:
    return [
        _TargetSpec(
            layer, name, [_parse_source(layer, name, entry) for entry in entries]
        )
        for layer in LAYERS
        for name, entries in mapping.get(layer, {}).items()
    ]


def _parse_source(layer: str, name: str, entry: Mapping[str, Any]) -> _SourceSpec:
    keys = {name: entry.get("key", [])} if layer == "hubs" else entry.get("hubs", {})
    return _SourceSpec(entry.get("table", ""), keys, entry.get("payload", []))


def _find_mapping_errors(
    target: _TargetSpec, tables: SourceTables, key_sizes: Mapping[str, int]
) -> Iterator[str]:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", target.name):
        yield "not a table name"
    if (
        len(
            {
                (frozenset(spec.keys_by_hub), len(spec.payload))
                for spec in target.sources
            }
        )
        != 1
    ):
        yield "needs sources, all with the same hubs and as many payload columns"
    for source in target.sources:
        if not source.key or bool(source.payload) != (target.layer == "satellites"):
            yield "needs a key, and a payload exactly if it is a satellite"
        for name, columns in source.keys_by_hub.items():
            if key_sizes.get(name) != len(columns):
                yield f"no hub {name} with a key of {len(columns)} column(s)"
        if source.table not in tables:
            yield f"no table {source.table}"
            continue
        for column in (*source.key, *source.payload):
            if column not in tables[source.table].columns:
                yield f"{source.table} has no column {column}"


def _build_candidate_rows(target: _TargetSpec, tables: SourceTables) -> DataFrame:
    """Deduplicate business keys and payloads across sources, recording the top-priority source."""
    combined_df = union_all(
        tables[source.table].select(
            *(
                business_key(column).alias(name)
                for column, name in zip(source.key, target.key)
            ),
            *(
                col(column).alias(name)
                for column, name in zip(source.payload, target.payload)
            ),
            lit(rank).alias("source_rank"),
        )
        for rank, source in enumerate(target.sources)
    )
    source_names = lit([source.table for source in target.sources])
    grouped = drop_null_rows(combined_df, target.key).groupBy(
        *target.key, *target.payload
    )
    return grouped.agg(get(source_names, F.min("source_rank")).alias("record_source"))


def _build_entity(
    target: _TargetSpec, df: DataFrame, targets: Sequence[_TargetSpec]
) -> Entity:
    base_name = _strip_entity_prefix(target.name)
    if target.layer == "hubs":
        return hub(target.name, f"{base_name}_pk", target.key)
    if target.layer == "links":
        return link(
            target.name, f"{base_name}_pk", target.key, to=tuple(target.hub_keys)
        )
    # Hubs and links are listed first, so the first match is the satellite's parent.
    parent = next(
        _strip_entity_prefix(other.name) for other in targets if other.key == target.key
    )
    payload = dict(df.select(*target.payload).dtypes)
    return satellite(
        target.name, f"{parent}_pk", target.key, f"{base_name}_hashdif", payload
    )


def _strip_entity_prefix(name: str) -> str:
    return re.sub(r"^(hub|link|sat)_", "", name)


def _key_names(base_name: str, size: int) -> tuple[str, ...]:
    return (
        (f"{base_name}_key",)
        if size == 1
        else tuple(f"{base_name}_key_{n + 1}" for n in range(size))
    )
