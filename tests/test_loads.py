"""Tests for load guarantees: idempotency, failure recovery and data erasure."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from strongroom.catalogue import discover_tables
from strongroom.mart.report import report
from strongroom.ods import files, payments, validation
from strongroom.plans.backout import roll_back_year
from strongroom.plans.erasure import (
    PAYMENT_TABLES,
    SATELLITES,
    get_deleted_users,
    erase_phones,
)
from strongroom.plans.reload import migrate_inherited_vault
from strongroom.quality import reconciliation
from strongroom.quality.queries import feed_reconciliation
from strongroom.sources.schemas import DELIVERY_SCHEMA, FILE_LINE_SCHEMA
from strongroom.sources.tables import read_source
from strongroom.storage.warehouse import Warehouse
from strongroom.streaming.intake import append_new_payments
from strongroom.streaming.vault import update_phone_history
from strongroom.vault import model
from strongroom.vault.queries import sat_pay_delta
from tests.support import (
    at,
    to_multiset,
    change,
    make_user_changes_df,
    make_delivery,
    make_feed_df,
    make_df,
)


def read_vault_contents(warehouse):
    entities = model.PAYMENT_VAULT.entities
    return {
        entity.name: to_multiset(warehouse.read(entity.table), *entity.columns)
        for entity in entities
    }


def stage(warehouse, feed_df, years):
    payments.replace_payment_years(warehouse, feed_df, years)
    payments.hash_payment_years(warehouse, "test", years)


def read_stored_data_as_text(warehouse):
    data_files = Path(warehouse.root).rglob("part-*")
    return str([pq.ParquetFile(file).read().to_pylist() for file in data_files])


def test_feed_reconciliation_stores_mismatches(
    spark, warehouse, odd_sources, monkeypatch
):
    monkeypatch.setattr(Warehouse, "in_scratch", lambda _: warehouse)
    totals_df = feed_reconciliation(spark, odd_sources).where(
        "status in ('legacy_only', 'different')"
    )
    grouped_mismatches = warehouse.read(reconciliation.FEED_DISAGREEMENT).groupBy(
        "billing_period", "status"
    )
    assert (
        to_multiset(grouped_mismatches.count())
        == to_multiset(totals_df, "billing_period", "status", "payments")
        != to_multiset([])
    )


def test_header_only_file_is_marked_as_ingested(spark, warehouse):
    # The lines are synthetic.
    lines = [
        ("a.csv", 1, "header"),
        ("a.csv", 2, "1;CARD;2;AC-1;;2019-05;2019-05-20;7"),
    ]
    for batch in (lines[:1], lines):
        files.ingest_files(warehouse, make_df(spark, FILE_LINE_SCHEMA, batch))
    assert files.read_ingested_lines(warehouse).isEmpty()


def test_upsert_is_order_independent_idempotent_and_atomic(spark, warehouse):
    initial_df = make_feed_df(spark, make_delivery(), make_delivery(pay_doc_num=2))
    correction_df = make_feed_df(
        spark, make_delivery(sum=None, received_at="2020-01-01")
    )
    for batch_df in (correction_df, initial_df, correction_df):
        payments.upsert_deliveries(warehouse, batch_df)
    with pytest.raises(Exception, match="lost executor"):
        failing_col = raise_error("lost executor").cast(DELIVERY_SCHEMA["sum"])
        payments.upsert_deliveries(warehouse, initial_df.withColumn("sum", failing_col))

    stored_df = warehouse.read(payments.CURRENT_PAYMENT)
    received_at = at("2019-05-20 12:00")
    assert to_multiset(
        stored_df, "pay_doc_num", "sum", "first_received_at", "last_received_at"
    ) == to_multiset(
        [(1, None, received_at, at("2020-01-01")), (2, 100, received_at, received_at)]
    )


def test_consolidate_feeds_is_idempotent(spark, warehouse):
    legacy_df = make_feed_df(
        spark, make_delivery(pay_doc_type=" card"), make_delivery(pay_doc_num=None)
    )
    legacy_df = legacy_df.select(*reversed(legacy_df.columns))
    for _ in range(2):
        payments.consolidate_feeds(
            warehouse, make_feed_df(spark, make_delivery()), legacy_df
        )
    stored_rows = to_multiset(
        warehouse.read(payments.CONSOLIDATED_PAYMENT), "record_source", "pay_doc_num"
    )
    assert stored_rows == to_multiset(
        [("stg_payment", 1), ("stg_payment_legacy", None)]
    )


def test_validation_accepts_or_quarantines_every_row(spark, warehouse, odd_sources):
    feed_df = read_source(spark, odd_sources, "stg_payment")
    validation.validate_feed(warehouse, feed_df, range(2013, 2021))
    assert sorted(warehouse.slices(validation.CHECKED_PAYMENT)) == [
        "accepted",
        "quarantined",
    ]
    assert to_multiset(
        warehouse.read(validation.CHECKED_PAYMENT), *DELIVERY_SCHEMA
    ) == to_multiset(feed_df)


def test_repairs_only_valid_calendar_dates_and_periods(spark):
    # The malformed dates and periods are synthetic.
    feed_df = make_feed_df(
        spark,
        make_delivery(),
        make_delivery("30.02.2019", billing_period="13/2019"),
        make_delivery(" 29.02.2020 ", billing_period="5/2019"),
        make_delivery("31.12.2012"),
        make_delivery(None, billing_period="05/2019 "),
    )
    repaired_df = validation.repair_date_formats(feed_df, range(2013, 2021))
    assert to_multiset(
        repaired_df, "delivered_pay_date", "pay_date", "billing_period", "reasons"
    ) == to_multiset(
        [
            (" 29.02.2020 ", "2020-02-29", "2019-5", ""),
            ("31.12.2012", "2012-12-31", "2019-05", "no_run"),
            (None, None, "2019-05", "bad_date"),
        ]
    )


def test_file_is_ingested_exactly_once_after_failed_attempt(
    spark, warehouse, monkeypatch
):
    # All lines, including the malformed one, are synthetic.
    valid_line = "1;CARD;2;AC-1;;2019-05;2019-05-20;-1.5"
    lines = [("a.csv", 1, "header"), ("a.csv", 2, valid_line), ("a.csv", 3, "1;CA")]
    original_append = warehouse.append

    def fail_before_marking_ingested(table, df):
        if table is files.INGESTED_FILE:
            raise ConnectionError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "append", fail_before_marking_ingested)
        files.ingest_files(warehouse, make_df(spark, FILE_LINE_SCHEMA, lines))
    files.ingest_files(warehouse, make_df(spark, FILE_LINE_SCHEMA, lines))
    files.ingest_files(
        warehouse,
        make_df(
            spark,
            FILE_LINE_SCHEMA,
            [("a.csv", 4, valid_line), ("b.csv", 2, valid_line)],
        ),
    )

    amount = Decimal("-1.5")
    assert to_multiset(
        files.read_ingested_lines(warehouse), "file_name", "line_no", "status", "sum"
    ) == to_multiset(
        [
            ("a.csv", 2, "ok", amount),
            ("a.csv", 3, "bad_shape", None),
            ("b.csv", 2, "ok", amount),
        ]
    )


def test_erasure_covers_all_tables_with_phone_column():
    tables_with_phone = {
        name for name, table in discover_tables().items() if "phone" in table.columns
    }
    assert {table.name for table in (*PAYMENT_TABLES, *SATELLITES)} == tables_with_phone


def test_phones_are_erased_from_checked_consolidated_and_streamed_tables(
    spark, warehouse
):
    feed_df = make_feed_df(
        spark,
        make_delivery("n/a", phone="GONE"),
        make_delivery(user_id=2, phone="KEPT"),
    )
    # The line is synthetic.
    line = "1;CARD;2;AC-1;GONE;2019-05;2019-05-20;7"
    files.ingest_files(
        warehouse, make_df(spark, FILE_LINE_SCHEMA, [("a.csv", 2, line)])
    )
    validation.validate_feed(warehouse, feed_df, [2019])
    payments.consolidate_feeds(warehouse, feed_df, feed_df)
    append_new_payments(warehouse, feed_df)
    update_phone_history(warehouse, feed_df)

    deleted_users_df = get_deleted_users(
        make_user_changes_df(spark, change(1, 1, "D", "2020-01-01"))
    )
    assert to_multiset(erase_phones(warehouse, deleted_users_df)) == to_multiset(
        [(1, 4, 2, 4)]
    )
    stored_text = read_stored_data_as_text(warehouse)
    assert "KEPT" in stored_text and "GONE" not in stored_text
