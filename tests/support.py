"""Helpers for building test data and comparing results with each other and with DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from strongroom.catalogue import get_reference_sql
from strongroom.sources.schemas import (
    DELIVERY_SCHEMA,
    USER_SCHEMA,
    USER_CHANGE_SCHEMA,
    to_ddl,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def at(text):
    return datetime.fromisoformat(text)


def make_delivery(
    pay_date="2019-05-20", sum="100", received_at="2019-05-20 12:00", **others
):
    # The account and phone number are synthetic.
    return {
        "user_id": 1,
        "pay_doc_type": "CARD",
        "pay_doc_num": 1,
        "account": "AC-1",
        "phone": "+9990000001",
        "billing_period": "2019-05",
        "pay_date": pay_date,
        "sum": None if sum is None else Decimal(sum),
        "received_at": at(received_at),
        **others,
    }


def user(id=1, registered_at="2012-03-04", **others):
    defaults = {
        "legal_type": "individual",
        "district": "North",
        "billing_mode": "prepaid",
    }
    return {
        "id": id,
        **defaults,
        "is_vip": False,
        "registered_at": at(registered_at),
        **others,
    }


def change(change_id, user_id, op, changed_at, **attributes):
    record = {} if op == "D" else user(**attributes)
    timestamp = at(changed_at)
    return {
        **record,
        "change_id": change_id,
        "user_id": user_id,
        "op": op,
        "changed_at": timestamp,
    }


def make_feed_df(spark, *rows):
    return make_df(spark, DELIVERY_SCHEMA, rows)


def make_users_df(spark, *rows):
    return make_df(spark, USER_SCHEMA, rows)


def make_user_changes_df(spark, *rows):
    return make_df(spark, USER_CHANGE_SCHEMA, rows)


def to_multiset(rows, *columns):
    """Count rows for order-independent comparison, rounding doubles to nine significant digits."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_input_files(warehouse, table, partitions=None):
    return set(warehouse.read(table, partitions).inputFiles())


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(source_dir):
    """Return a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for file in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(result_df, query, source_dir):
    expected = connect_duckdb(source_dir).sql(get_reference_sql(query))
    assert result_df.columns == expected.columns
    rows = to_multiset(result_df)
    assert rows == to_multiset(expected.fetchall())
    return rows
