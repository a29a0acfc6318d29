"""Source table schemas. Columns are always matched by name, never by position."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

PAYMENT_SCHEMA: ColumnTypes = {
    "user_id": "bigint",
    "pay_doc_type": "string",
    "pay_doc_num": "bigint",
    "account": "string",
    "phone": "string",
    "billing_period": "string",
    "pay_date": "string",
    "sum": "decimal(18,2)",
}
DELIVERY_SCHEMA: ColumnTypes = {**PAYMENT_SCHEMA, "received_at": "timestamp_ntz"}
FILE_LINE_SCHEMA: ColumnTypes = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

USER_ATTRIBUTES_SCHEMA: ColumnTypes = {
    "legal_type": "string",
    "district": "string",
    "billing_mode": "string",
    "is_vip": "boolean",
    "registered_at": "timestamp_ntz",
}
USER_SCHEMA: ColumnTypes = {"id": "bigint", **USER_ATTRIBUTES_SCHEMA}
USER_CHANGE_SCHEMA: ColumnTypes = {
    "change_id": "bigint",
    "user_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    **USER_ATTRIBUTES_SCHEMA,
}
USER_MERGE_SCHEMA: ColumnTypes = {
    "user_id": "bigint",
    "merged_into": "bigint",
    "decided_at": "timestamp_ntz",
}

USER_SATELLITE_SCHEMA: ColumnTypes = {
    "user_id": "bigint",
    "phone": "string",
    "effective_from": "date",
    "load_date": "timestamp_ntz",
    "record_source": "string",
}
DIMENSION_MEMBER_SCHEMA: ColumnTypes = {
    "dimension": "string",
    "id": "bigint",
    "member": "string",
}

_LOAD_METADATA_SCHEMA: ColumnTypes = {
    "load_date": "timestamp_ntz",
    "record_source": "string",
}

INHERITED_VAULT_SCHEMAS: Mapping[str, ColumnTypes] = {
    "hub_user_stored": {
        "user_pk": "bigint",
        "user_id": "bigint",
        **_LOAD_METADATA_SCHEMA,
    },
    "hub_account_stored": {
        "account_pk": "bigint",
        "account": "string",
        **_LOAD_METADATA_SCHEMA,
    },
    "hub_billing_period_stored": {
        "billing_period_pk": "bigint",
        "billing_period": "string",
        **_LOAD_METADATA_SCHEMA,
    },
    "link_user_account_stored": {
        **dict.fromkeys(["user_account_pk", "user_pk", "account_pk"], "bigint"),
        **_LOAD_METADATA_SCHEMA,
    },
    "link_account_pay_stored": {
        **dict.fromkeys(
            ["pay_pk", "account_pk", "user_pk", "billing_period_pk"], "bigint"
        ),
        **_LOAD_METADATA_SCHEMA,
    },
    "sat_pay_stored": {
        "pay_pk": "bigint",
        "pay_doc_type": "string",
        "pay_doc_num": "bigint",
        "pay_date": "date",
        "sum": "decimal(18,2)",
        "effective_from": "date",
        **_LOAD_METADATA_SCHEMA,
    },
    "sat_user_stored": USER_SATELLITE_SCHEMA,
}

SOURCE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "stg_payment": DELIVERY_SCHEMA,
    "stg_payment_legacy": DELIVERY_SCHEMA,
    "payment_file_line": FILE_LINE_SCHEMA,
    "mdm_user": USER_SCHEMA,
    "mdm_user_change": USER_CHANGE_SCHEMA,
    "mdm_user_merge": USER_MERGE_SCHEMA,
    "report_dim_member": DIMENSION_MEMBER_SCHEMA,
    **INHERITED_VAULT_SCHEMAS,
}


def to_ddl(schema: ColumnTypes) -> str:
    """Format a schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
