"""Validate, extend or migrate a vault inherited from an earlier warehouse.

Its surrogate keys were assigned by that warehouse and cannot be recomputed. Some are duplicated,
missing or ambiguous, so a reference is valid only if it resolves to exactly one value.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from strongroom.functions.amounts import AMOUNT_TYPE
from strongroom.functions.text import clean_text
from strongroom.operators import deltas
from strongroom.operators.joins import join_lookup
from strongroom.operators.ordered import has_large_group
from strongroom.operators.rows import (
    drop_null_rows,
    first_matching_label,
    all_not_null,
    union_all,
)
from strongroom.runs import payment_years_until
from strongroom.session import MAX_GROUP_ROWS, get_setting, run_concurrently
from strongroom.sources.payments import (
    DOCUMENT_KEY,
    PAY_KEY,
    PAY_KEY_NUMBER_FIRST,
    VERSION_COLUMNS,
    get_keyed_deliveries,
    versions,
)
from strongroom.sources.schemas import PAYMENT_SCHEMA
from strongroom.storage.scratch import working_tables
from strongroom.storage.warehouse import Table, Warehouse
from strongroom.vault.loads import append_keys
from strongroom.vault.model import LINK_USER_ACCOUNT, PAYMENT_VAULT, SAT_PAY, Entity
from strongroom.vault.staging import (
    BUSINESS_KEYS,
    HASH_KEYS,
    business_key,
    hashed,
    with_load_stamp,
)

# The inherited vault's tables, keyed by source table name.
OldVault = Mapping[str, DataFrame]

# Maps each inherited surrogate key to its hub table and business key column.
OLD_HUBS = {
    "user_pk": ("hub_user_stored", "user_id"),
    "account_pk": ("hub_account_stored", "account"),
    "billing_period_pk": ("hub_billing_period_stored", "billing_period"),
}
OLD_USER_LINK = "link_user_account_stored"
OLD_PAY_LINK = "link_account_pay_stored"
OLD_SAT_PAY = "sat_pay_stored"
OLD_SAT_USER = "sat_user_stored"
RECORD_SOURCE = "inherited_vault"

# Target rows per task when counting keys, as a multiple of the maximum group size.
_GROUPS_PER_TASK = 5
_PAY_VERSION = {
    **{name: PAYMENT_SCHEMA[name] for name in PAY_KEY},
    "pay_date": "date",
    "sum": AMOUNT_TYPE,
}

# Inherited rows have a null `run_year`, and a null `pay_pk` if their key cannot be resolved.
INHERITED_SAT_PAY = Table(
    "sat_pay_inherited",
    {
        "inherited_pk": "bigint",
        **dict.fromkeys(["pay_pk", "payment_hashdif"], "string"),
        **_PAY_VERSION,
        "load_date": "timestamp_ntz",
        "run_year": "int",
    },
    "run_year",
    bucketed_by="pay_doc_num",
)
# The feed's distinct versions, bucketed the same way as the target satellite.
OFFERED_VERSION = Table(
    "offered_version",
    {**_PAY_VERSION, "pay_year": "int"},
    "pay_year",
    bucketed_by="pay_doc_num",
)
MIGRATED_VERSION = Table(
    "migrated_version",
    {
        **dict.fromkeys(SAT_PAY.identity, "string"),
        "rows_folded": "bigint",
        "load_year": "int",
    },
    "load_year",
)
MIGRATION_QUARANTINE = Table(
    "migration_quarantine",
    dict.fromkeys(["row_json", "reason", "table_name"], "string"),
    "table_name",
)


def find_integrity_violations(old_vault: OldVault) -> DataFrame:
    """Find duplicate keys, business keys with multiple surrogate keys, and orphaned references.

    Each key is counted across its parent and child tables in one aggregation, which avoids joins.
    """

    def format_violations(
        counts_df: DataFrame, table: str, column: str, name: str
    ) -> DataFrame:
        metadata = {"table_name": table, "column_name": column, "finding": name}
        labels = [lit(text).alias(label) for label, text in metadata.items()]
        return counts_df.select(
            *labels, col(column).cast("string").alias("key_value"), "row_count"
        )

    violations = []
    for key, (hub, column) in OLD_HUBS.items():
        values = drop_null_rows(_get_hub_values(old_vault, key), [column]).groupBy(
            column
        )
        values = values.agg(
            count("*").alias("row_count"), (F.min(key) < F.max(key)).alias("many")
        )
        violations.append(
            format_violations(
                values.where("many"), hub, column, "repeated_business_key"
            )
        )

    primary_keys = {key: hub for key, (hub, _) in OLD_HUBS.items()}
    primary_keys |= {"user_account_pk": OLD_USER_LINK, "pay_pk": OLD_PAY_LINK}
    children = {
        "user_account_pk": [],
        "pay_pk": [OLD_SAT_PAY],
        "user_id": [OLD_SAT_USER],
    }
    for key in OLD_HUBS:
        children[key] = [
            link
            for link in (OLD_USER_LINK, OLD_PAY_LINK)
            if key in old_vault[link].columns
        ]
    for key, parent in {**primary_keys, "user_id": "hub_user_stored"}.items():
        counts_df = _count_keys_per_table(old_vault, key, [parent, *children[key]])
        if key in primary_keys:
            duplicates_df = counts_df.withColumnRenamed(parent, "row_count").where(
                "row_count > 1"
            )
            violations.append(
                format_violations(duplicates_df, parent, key, "repeated_key")
            )
        for child in children[key]:
            orphans_df = counts_df.where(col(parent) == 0).withColumnRenamed(
                child, "row_count"
            )
            violations.append(
                format_violations(
                    orphans_df.where("row_count > 0"), child, key, "missing_parent"
                )
            )
    return union_all(violations)


def import_pay_satellite(warehouse: Warehouse, old_vault: OldVault) -> None:
    """Initialise `INHERITED_SAT_PAY` with every row of the inherited pay satellite."""
    df = _with_pay_keys(
        old_vault, _resolve_link_keys(old_vault, OLD_PAY_LINK, "pay_pk")
    )
    df = warehouse.in_buckets(INHERITED_SAT_PAY, df)
    df = df.withColumnRenamed("pay_pk", "inherited_pk").withColumns(
        {
            "pay_pk": when(all_not_null(PAY_KEY), hashed("pay_pk")),
            "payment_hashdif": hashed("payment_hashdif"),
            "run_year": lit(None).cast("int"),
        }
    )
    warehouse.replace(INHERITED_SAT_PAY, df, [None])


def extend_pay_satellite(
    warehouse: Warehouse,
    feed_df: DataFrame,
    year: int,
    satellite: Table = INHERITED_SAT_PAY,
    staged: Collection[int] = (),
) -> None:
    """Run one year's load into an existing satellite using the unbounded cumulative rule.

    All versions up to `year` are compared with each key's latest load, even if that load is later
    than the run. Superseded versions are therefore inserted again.

    The versions are staged in `OFFERED_VERSION`, whose bucketing matches the satellite's, so the
    comparison needs no shuffle. `staged` may list pay years already staged from the same feed.
    """
    years = payment_years_until(year)
    if missing_years := sorted(
        set(years) - set(warehouse.slices(OFFERED_VERSION, staged))
    ):
        incoming_df = versions(get_keyed_deliveries(feed_df, missing_years)).withColumn(
            "pay_year", F.year("pay_date")
        )
        warehouse.replace(OFFERED_VERSION, incoming_df, missing_years)
    existing_df = drop_null_rows(warehouse.read(satellite), PAY_KEY)
    delta_df = _filter_changed_versions(
        warehouse.read(OFFERED_VERSION, years), existing_df
    )
    delta_df = with_load_stamp(delta_df, F.year("pay_date")).select(
        "*", *map(hashed, SAT_PAY.identity)
    )
    audit_columns = {"inherited_pk": lit(None).cast("bigint"), "run_year": lit(year)}
    warehouse.append(satellite, delta_df.withColumns(audit_columns))


def migrate(warehouse: Warehouse, old_vault: OldVault) -> None:
    """Migrate the hubs, links and pay satellite to this warehouse's hash keys. Idempotent.

    Equivalent rows are deduplicated, keeping the earliest load date; `MIGRATED_VERSION` records the
    counts. Rows that cannot be migrated are written in full to `MIGRATION_QUARANTINE` with a reason.
    """
    with working_tables(warehouse.spark) as materialize:
        user_accounts_df = materialize(
            _resolve_link_keys(old_vault, OLD_USER_LINK, "user_account_pk")
        )
        payments_df = materialize(_resolve_link_keys(old_vault, OLD_PAY_LINK, "pay_pk"))
        min_dates = [F.min(name).alias(name) for name in ("load_date", "linked_at")]
        migrated = drop_null_rows(
            _with_pay_keys(old_vault, payments_df), PAY_KEY
        ).groupBy(*PAY_KEY, *VERSION_COLUMNS)
        migrated = materialize(
            migrated.agg(*min_dates, count("*").alias("rows_folded"))
        )

        def load_keys(
            entities: Sequence[Entity], df: DataFrame, date_column: str
        ) -> None:
            audit_columns = {
                "load_date": col(date_column),
                "record_source": lit(RECORD_SOURCE),
            }
            df = drop_null_rows(df, HASH_KEYS[entities[0].hash_key])
            append_keys(warehouse, entities, df.withColumns(audit_columns))

        hubs = [
            ([hub], _get_hub_values(old_vault, hub.hash_key), "load_date")
            for hub in PAYMENT_VAULT.hubs
        ]
        pay_links = [
            link for link in PAYMENT_VAULT.links if link is not LINK_USER_ACCOUNT
        ]
        links = [
            ([LINK_USER_ACCOUNT], user_accounts_df, "linked_at"),
            (pay_links, migrated, "linked_at"),
        ]
        for layer in (hubs, links):
            run_concurrently(warehouse.spark, lambda args: load_keys(*args), layer)

        # Yearly runs look up a version in its pay year's partition, regardless of its load date.
        dates = {"effective_from": col("pay_date"), "load_year": F.year("pay_date")}
        staged_df = (
            _stage_rows(migrated)
            .select("*", hashed("payment_hashdif"))
            .withColumns(dates)
        )
        existing_df = warehouse.read(SAT_PAY.table)
        warehouse.append(
            SAT_PAY.table,
            deltas.exclude_existing_keys(staged_df, existing_df, SAT_PAY.identity),
        )
        warehouse.replace(MIGRATED_VERSION, staged_df)
        warehouse.replace(
            MIGRATION_QUARANTINE,
            _build_quarantine_rows(old_vault, user_accounts_df, payments_df),
        )


def _count_keys_per_table(
    old_vault: OldVault, key: str, tables: Sequence[str]
) -> DataFrame:
    """Return one row per key value, with a row count column for each table.

    Link keys are nearly unique and only a few bytes each, so Spark, which sizes shuffle partitions
    by bytes, would put millions in one task. They are repartitioned by row count instead, unless a
    key is skewed. In that case, as for hub keys, each task pre-aggregates its own rows.
    """
    keys_df = union_all(
        old_vault[table].select(key, lit(index).alias("place"))
        for index, table in enumerate(tables)
    )
    if tables[0] in (OLD_USER_LINK, OLD_PAY_LINK) and not has_large_group(
        keys_df.select(key)
    ):
        rows_per_task = _GROUPS_PER_TASK * max(
            get_setting(keys_df.sparkSession, MAX_GROUP_ROWS), 1
        )
        keys_df = keys_df.repartition(keys_df.count() // rows_per_task + 1, key)
    counts = (
        count_if(col("place") == index).alias(name) for index, name in enumerate(tables)
    )
    return keys_df.groupBy(key).agg(*counts)


def _filter_changed_versions(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Filter pay versions like `deltas.filter_changed_rows`, but without its shuffle joins."""
    # Spark only recognises matching bucketing across a union if both sides alias the bucket column.
    doc_number = col("pay_doc_num").alias("number")
    other_keys = PAY_KEY_NUMBER_FIRST[1:]
    load_order = struct(isnull("load_date").alias("is_unknown"), "load_date").alias(
        "load"
    )
    candidates_df = incoming_df.select(
        doc_number, *other_keys, *VERSION_COLUMNS, lit(True).alias("is_offered")
    )
    return (
        union_all(
            [
                existing_df.select(
                    doc_number, *other_keys, *VERSION_COLUMNS, load_order
                ),
                candidates_df,
            ]
        )
        .groupBy("number", *other_keys, *VERSION_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("load", "is_offered")))
        .withColumn(
            "newest", F.max("load").over(Window.partitionBy("number", *other_keys))
        )
        .where("is_offered AND (load IS NULL OR load < newest)")
        .select(col("number").alias("pay_doc_num"), *other_keys, *VERSION_COLUMNS)
    )


def _hub_keys(link_df: DataFrame) -> list[str]:
    return [key for key in OLD_HUBS if key in link_df.columns]


def _get_hub_values(old_vault: OldVault, key: str) -> DataFrame:
    hub, column = OLD_HUBS[key]
    value = clean_text(column) if PAYMENT_SCHEMA[column] == "string" else col(column)
    return old_vault[hub].select(key, value.alias(column), "load_date")


def _resolve_link_keys(old_vault: OldVault, link: str, link_key: str) -> DataFrame:
    """Resolve link keys to business keys and `linked_at`, requiring exactly one value per hub.

    Only the min and max value per hub key are joined, so duplicate hub rows cause no fan-out.
    """
    link_df, resolved_columns = old_vault[link], {}
    for key in _hub_keys(link_df):
        column = OLD_HUBS[key][1]
        min_name = f"least_{column}"
        max_name = f"greatest_{column}"
        bounds = F.min(column).alias(min_name), F.max(column).alias(max_name)
        link_df = join_lookup(
            link_df,
            _get_hub_values(old_vault, key).groupBy(key).agg(*bounds),
            [key],
            "left",
        )
        resolved_columns[column] = when(
            F.min(min_name) == F.max(max_name), F.min(min_name)
        ).alias(column)
    linked_at = F.min("load_date").alias("linked_at")
    return drop_null_rows(
        link_df.groupBy(link_key).agg(*resolved_columns.values(), linked_at),
        resolved_columns,
    )


def _with_pay_keys(old_vault: OldVault, payments_df: DataFrame) -> DataFrame:
    satellite_df = old_vault[OLD_SAT_PAY].withColumn(
        "pay_doc_type", clean_text("pay_doc_type")
    )
    return join_lookup(satellite_df, payments_df, ["pay_pk"], "left")


def _stage_rows(df: DataFrame) -> DataFrame:
    """Add the record source and all derivable business keys and hash keys to cleaned rows."""
    available = set(df.columns)
    keys = {
        key: business_key(column)
        for column, key in BUSINESS_KEYS.items()
        if column in available
    }
    hashes = {
        name: hashed(name)
        for name, inputs in HASH_KEYS.items()
        if available.issuperset(inputs)
    }
    return df.withColumns({**keys, **hashes, "record_source": lit(RECORD_SOURCE)})


def _build_quarantine_rows(
    old_vault: OldVault, user_accounts_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return the rows that cannot be migrated, each with its rejection reason.

    A pay link row can only be rekeyed if a satellite row identifies its document.
    """
    has_document = isnotnull(clean_text(DOCUMENT_KEY[0])) & isnotnull(DOCUMENT_KEY[1])
    documents_df = old_vault[OLD_SAT_PAY].where(has_document).groupBy("pay_pk").count()
    user_links_df = join_lookup(
        old_vault[OLD_USER_LINK], user_accounts_df, ["user_account_pk"], "left"
    )
    pay_links_df = join_lookup(old_vault[OLD_PAY_LINK], payments_df, ["pay_pk"], "left")
    reference_check = {"unresolved_reference": isnull("user_id")}
    checks_by_table = {
        hub: (old_vault[hub], {"no_business_key": isnull(business_key(column))})
        for hub, column in OLD_HUBS.values()
    }
    checks_by_table[OLD_USER_LINK] = user_links_df, reference_check
    checks_by_table[OLD_PAY_LINK] = (
        join_lookup(pay_links_df, documents_df, ["pay_pk"], "left"),
        {**reference_check, "no_document": isnull("count")},
    )
    checks_by_table[OLD_SAT_PAY] = (
        join_lookup(old_vault[OLD_SAT_PAY], payments_df, ["pay_pk"], "left"),
        {**reference_check, "no_document": ~has_document},
    )
    checked_df = union_all(
        df.select(
            to_json(struct(*old_vault[table].columns)).alias("row_json"),
            first_matching_label(checks).alias("reason"),
            lit(table).alias("table_name"),
        )
        for table, (df, checks) in checks_by_table.items()
    )
    return drop_null_rows(checked_df, ["reason"])
