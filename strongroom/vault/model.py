"""Hub, link and satellite definitions for the current and legacy payment vaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import DataFrame

from strongroom.operators.rows import drop_null_rows
from strongroom.sources.schemas import ColumnTypes
from strongroom.storage.warehouse import Table
from strongroom.vault.staging import business_keys_of

LOAD_COLUMNS: ColumnTypes = {"load_date": "timestamp_ntz", "record_source": "string"}


class LoadRule(Enum):
    """Determines which incoming rows are inserted into a table."""

    KEYS = auto()
    """Insert the first row per key. Used by hubs and links."""

    VERSIONS = auto()
    """Insert the first row per key and payload."""

    CHANGES = auto()
    """Insert the year's rows whose payload is not in the key's latest prior load. Idempotent."""

    CUMULATIVE = auto()
    """Insert rows from all years whose payload is not in the key's latest load as of the run.

    Every run reinserts superseded rows. Only the legacy vault still uses this rule.
    """

    CUMULATIVE_UNBOUNDED = auto()
    """Like `CUMULATIVE`, but a rerun also compares against loads with a later timestamp."""

    @property
    def repeats_rows(self) -> bool:
        """Whether a table loaded with this rule may contain duplicate rows."""
        return self in (LoadRule.CUMULATIVE, LoadRule.CUMULATIVE_UNBOUNDED)


@dataclass(frozen=True, eq=False)
class Entity:
    """A vault table definition. Use `hub`, `link` or `satellite` to create one."""

    name: str
    hash_key: str
    business_key: tuple[str, ...]
    details: ColumnTypes
    rule: LoadRule = LoadRule.KEYS
    hashdiff: str | None = None
    is_bucketed: bool = False

    @property
    def columns(self) -> ColumnTypes:
        hashes = dict.fromkeys(filter(None, [self.hash_key, self.hashdiff]), "string")
        return {**hashes, **self.details, **LOAD_COLUMNS}

    @cached_property
    def table(self) -> Table:
        """The physical table, partitioned by load year.

        Links are bucketed so that a run can find new keys without shuffling all existing ones.
        Hubs and satellites are not: hubs are small relative to one year's payments, and a hot key
        in a satellite would skew its bucket.
        """
        bucketed_by = self.hash_key if self.is_bucketed else None
        return Table(
            self.name, {**self.columns, "load_year": "int"}, "load_year", bucketed_by
        )

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row, unless `rule.repeats_rows` is true."""
        if self.rule in (LoadRule.KEYS, LoadRule.VERSIONS):
            return list(filter(None, [self.hash_key, self.hashdiff]))
        return [self.hash_key, self.hashdiff, "effective_from", "load_date"]

    def offered(self, staged_df: DataFrame) -> DataFrame:
        """Select this entity's columns from the staged rows that have a complete business key."""
        return drop_null_rows(staged_df, self.business_key).select(*self.columns)


def hub(name: str, hash_key: str, business_key: tuple[str, ...]) -> Entity:
    """Define a hub, which stores the distinct values of a business key."""
    return Entity(name, hash_key, business_key, dict.fromkeys(business_key, "string"))


def link(
    name: str, hash_key: str, business_key: tuple[str, ...], to: tuple[str, ...]
) -> Entity:
    """Define a link, which stores the distinct relationships between the hash keys in `to`."""
    return Entity(
        name, hash_key, business_key, dict.fromkeys(to, "string"), is_bucketed=True
    )


def satellite(
    name: str,
    hash_key: str,
    business_key: tuple[str, ...],
    hashdiff: str,
    payload: ColumnTypes,
    rule: LoadRule = LoadRule.VERSIONS,
) -> Entity:
    """Define a satellite, which stores the attribute history of a hub or link."""
    return Entity(name, hash_key, business_key, payload, rule, hashdiff)


@dataclass(frozen=True)
class Vault:
    """The target tables for one source, in load order."""

    record_source: str
    hubs: tuple[Entity, ...]
    links: tuple[Entity, ...]
    satellites: tuple[Entity, ...]

    @property
    def layers(self) -> tuple[tuple[Entity, ...], ...]:
        return self.hubs, self.links, self.satellites

    @property
    def entities(self) -> tuple[Entity, ...]:
        return (*self.hubs, *self.links, *self.satellites)


def _key_spec(hash_key: str) -> tuple[str, tuple[str, ...]]:
    return hash_key, business_keys_of(hash_key)


_AMOUNT_PAYLOAD = {"pay_date": "date", "sum": "decimal(18,2)", "effective_from": "date"}

HUB_USER = hub("hub_user", *_key_spec("user_pk"))
HUB_ACCOUNT = hub("hub_account", *_key_spec("account_pk"))
HUB_BILLING_PERIOD = hub("hub_billing_period", *_key_spec("billing_period_pk"))

LINK_USER_ACCOUNT = link(
    "link_user_account", *_key_spec("user_account_pk"), to=("user_pk", "account_pk")
)
LINK_ACCOUNT_BILLING_PAYMENT = link(
    "link_account_billing_payment",
    *_key_spec("pay_pk"),
    to=("account_pk", "payment_pk", "billing_period_pk"),
)
LINK_ACCOUNT_PAY = link(
    "link_account_pay",
    *_key_spec("pay_pk"),
    to=("account_pk", "user_pk", "billing_period_pk"),
)

SAT_USER = satellite(
    "sat_user",
    *_key_spec("user_pk"),
    hashdiff="user_hashdif",
    payload={"phone": "string", "effective_from": "date"},
    rule=LoadRule.CHANGES,
)
SAT_PAYMENT = satellite(
    "sat_payment",
    *_key_spec("payment_pk"),
    hashdiff="payment_hashdif",
    payload=_AMOUNT_PAYLOAD,
)
SAT_PAY = satellite(
    "sat_pay",
    *_key_spec("pay_pk"),
    hashdiff="payment_hashdif",
    payload={"pay_doc_num": "bigint", "pay_doc_type": "string", **_AMOUNT_PAYLOAD},
)

HUBS = (HUB_USER, HUB_ACCOUNT, HUB_BILLING_PERIOD)

PAYMENT_VAULT = Vault(
    "stg_payment",
    HUBS,
    links=(LINK_USER_ACCOUNT, LINK_ACCOUNT_BILLING_PAYMENT, LINK_ACCOUNT_PAY),
    satellites=(SAT_USER, SAT_PAYMENT, SAT_PAY),
)
LEGACY_VAULT = Vault(
    "stg_payment_legacy",
    HUBS,
    links=(LINK_USER_ACCOUNT, LINK_ACCOUNT_BILLING_PAYMENT),
    satellites=tuple(
        replace(sat, rule=LoadRule.CUMULATIVE) for sat in (SAT_USER, SAT_PAYMENT)
    ),
)
# The subset of the payment vault that the report is built from.
REPORT_VAULT = replace(PAYMENT_VAULT, links=(LINK_ACCOUNT_PAY,), satellites=(SAT_PAY,))
