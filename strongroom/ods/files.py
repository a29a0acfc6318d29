"""Ingestion of the gateway's payment files, which arrive as numbered lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, size, split, when

from strongroom.functions.dates import real_date
from strongroom.functions.text import matches, trim_to_null
from strongroom.ods.payments import with_pay_year
from strongroom.operators.deltas import exclude_existing_keys
from strongroom.operators.rows import all_of, first_matching_label, union_all
from strongroom.session import run_concurrently
from strongroom.sources.schemas import FILE_LINE_SCHEMA, PAYMENT_SCHEMA
from strongroom.storage.scratch import materialize
from strongroom.storage.warehouse import Table, Warehouse

SEPARATOR = ";"
HEADER_LINE = 1
HEADER = "header"
OK = "ok"

# Match only numbers that cannot overflow their column type, using ASCII digits and a decimal point.
NUMBER_PATTERNS = {
    "user_id": r"\d{1,18}",
    "pay_doc_num": r"\d{1,18}",
    "sum": r"-?\d{1,16}(?:\.\d{1,2})?",
}

_LINE_KEY_SCHEMA = {"file_name": "string", "line_no": "bigint"}
_PARSED_SCHEMA = {**PAYMENT_SCHEMA, "pay_date": "date"}

FILE_PAYMENT = Table(
    "stg_file_payment",
    {**_LINE_KEY_SCHEMA, **_PARSED_SCHEMA, "pay_year": "int"},
    "pay_year",
)
FILE_QUARANTINE = Table(
    "stg_file_quarantine", {**FILE_LINE_SCHEMA, "status": "string"}, "status"
)
INGESTED_FILE = Table("stg_file", {"file_name": "string"})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and typed fields, which are null unless the status is `OK`."""
    parts = col("parts")
    fields = {
        name: trim_to_null(get(parts, i)) for i, name in enumerate(_PARSED_SCHEMA)
    }
    df = lines.withColumn("parts", split("line", SEPARATOR)).withColumns(fields)
    has_valid_numbers = all_of(
        matches(col(name), pattern) for name, pattern in NUMBER_PATTERNS.items()
    )
    rejection_rules = {
        HEADER: col("line_no") == HEADER_LINE,
        "bad_shape": size(parts) != len(_PARSED_SCHEMA),
        "bad_number": ~has_valid_numbers,
        "bad_date": real_date("pay_date").isNull(),
    }
    typed_columns = [
        when(col("status") == OK, col(name).try_cast(data_type)).alias(name)
        for name, data_type in _PARSED_SCHEMA.items()
    ]
    df = df.withColumn("status", first_matching_label(rejection_rules, otherwise=OK))
    return df.select(*FILE_LINE_SCHEMA, "status", *typed_columns)


def ingest_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Stage valid lines and quarantine invalid ones, skipping file names already ingested.

    Files are marked as ingested in the final step. If the job fails before then, a retry appends
    only the lines that are still missing.
    """
    ingested_files = warehouse.read(INGESTED_FILE)
    parsed = materialize(
        parse_lines(exclude_existing_keys(lines, ingested_files, ["file_name"]))
    )
    incoming_by_table = {
        FILE_PAYMENT: with_pay_year(parsed.where(col("status") == OK)),
        FILE_QUARANTINE: parsed.where(~col("status").isin(OK, HEADER)),
    }

    def append_missing_lines(table: Table) -> None:
        partial_load = exclude_existing_keys(
            warehouse.read(table), ingested_files, ["file_name"]
        )
        warehouse.append(
            table,
            exclude_existing_keys(
                incoming_by_table[table], partial_load, list(_LINE_KEY_SCHEMA)
            ),
        )

    run_concurrently(warehouse.spark, append_missing_lines, incoming_by_table)
    warehouse.append(INGESTED_FILE, parsed.select("file_name").distinct())


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its status, from the staging and quarantine tables."""
    staged = warehouse.read(FILE_PAYMENT).withColumn("status", lit(OK))
    return union_all([staged, warehouse.read(FILE_QUARANTINE)]).select(
        *_LINE_KEY_SCHEMA, "status", *_PARSED_SCHEMA
    )
