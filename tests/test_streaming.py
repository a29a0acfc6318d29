"""Test the streaming jobs with out-of-order data and micro-batch replay after a crash."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import year

from strongroom.catalogue import discover_queries
from strongroom.sources.schemas import DELIVERY_SCHEMA
from strongroom.sources.tables import read_source, source_path, stream_source
from strongroom.streaming import intake, queries, reports, running, vault
from strongroom.vault.model import LINK_USER_ACCOUNT
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    to_multiset,
    change,
    make_user_changes_df,
    make_delivery,
    make_feed_df,
    get_input_files,
    user,
    make_users_df,
)

STREAM_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_result_is_unaffected_by_arrival_order_and_crashes(
    spark, warehouse, odd_sources, tmp_path, monkeypatch, query
):
    landing_dir = str(tmp_path / "landing")
    applied_batch_ids = []

    def make_crashing_writer(warehouse, name, stream, apply):
        def apply_then_crash(batch_df, batch_id):
            apply(batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if applied_batch_ids == [0, 1]:
                raise ConnectionError("crashed before the batch was committed")

        return running.batch_writer(warehouse, name, stream, apply_then_crash)

    def replay_out_of_order(spark, source_dir, job, *sources):
        def write_split(split_index):
            for name in sources:
                df = read_source(spark, source_dir, name).randomSplit(
                    [1.0, 1.0], seed=1
                )[split_index]
                df.write.mode("append").parquet(source_path(landing_dir, name))

        def run_job():
            streams = [stream_source(spark, landing_dir, name) for name in sources]
            running.run_available_now(job(warehouse, *streams))

        write_split(0)
        run_job()
        write_split(1)
        with pytest.raises(StreamingQueryException, match="crashed before"):
            run_job()
        run_job()
        return warehouse

    for module in (intake, reports, vault):
        monkeypatch.setattr(module, "batch_writer", make_crashing_writer)
    monkeypatch.setattr(queries, "replay", replay_out_of_order)
    assert_matches_sql(query(spark, odd_sources), query, odd_sources)
    assert applied_batch_ids == [0, 1, 1]


@pytest.mark.parametrize(
    "place", ["stg_payment.parquet", "stg_payment.parquet/day=1/a.parquet"]
)
def test_stream_source_reads_single_file_or_nested_directories(
    spark, warehouse, tmp_path, place
):
    (tmp_path / place).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(DELIVERY_SCHEMA, [make_delivery()]), tmp_path / place
    )
    feed = stream_source(spark, str(tmp_path), "stg_payment")
    running.run_available_now(intake.distinct_payments_job(warehouse, feed))
    assert to_multiset(
        warehouse.read(intake.DISTINCT_PAYMENT), "sum", "pay_year"
    ) == to_multiset([(100, 2019)])


def test_late_match_is_appended_and_duplicate_match_writes_nothing(spark, warehouse):
    def run_match(main=(), legacy=()):
        feeds = (
            [make_delivery(received_at=day) for day in days] for days in (main, legacy)
        )
        arrivals = intake.union_arrivals(
            *(make_feed_df(spark, *rows) for rows in feeds)
        )
        intake.match_arrivals(warehouse, arrivals)
        [row] = warehouse.read(intake.FEED_MATCH).collect()
        return row.main_received_at, get_input_files(warehouse, intake.FEED_MATCH)

    unmatched, initial_files = run_match(legacy=["2019-05-20"])
    matched, files = run_match(main=["2019-05-22"])
    assert (unmatched, matched) == (None, at("2019-05-22")) and initial_files < files
    assert run_match(main=["2019-05-22", "2019-05-23"], legacy=["2019-05-20"]) == (
        matched,
        files,
    )
    assert run_match(main=["2019-05-18"])[0] == at("2019-05-18")


def test_late_phone_change_splits_interval_and_renumbers_later_versions(
    spark, warehouse
):
    def make_phone_feed(**phones_by_year):
        rows = [
            make_delivery(phone=phone, received_at=f"{year_key[1:]}-06-01")
            for year_key, phone in phones_by_year.items()
        ]
        return make_feed_df(spark, *rows)

    vault.update_phone_history(
        warehouse, make_phone_feed(y2013="A", y2016="A", y2019="C")
    )
    initial_files = get_input_files(warehouse, vault.LIVE_SAT_USER)
    for _ in range(2):
        vault.update_phone_history(warehouse, make_phone_feed(y2015="B", y2018="C"))
    history = to_multiset(
        warehouse.read(vault.LIVE_SAT_USER), "version_no", "phone", year("load_date")
    )
    assert history == to_multiset(
        [(1, "A", 2013), (2, "B", 2015), (3, "A", 2016), (4, "C", 2018)]
    )
    assert initial_files < get_input_files(warehouse, vault.LIVE_SAT_USER)
    assert warehouse.read_unfolded(vault.LIVE_SAT_USER).count() == 2 + 3


def test_segment_change_is_counted_once_after_crash_before_upsert(
    spark, warehouse, monkeypatch
):
    def crash(*_):
        raise ConnectionError

    inserts = [change(user_id, user_id, "I", "2014-01-01") for user_id in (1, 2)]
    update_df = make_user_changes_df(
        spark, change(3, 1, "U", "2015-01-01", district="South", is_vip=True)
    )
    reports.apply_user_changes(
        warehouse, make_user_changes_df(spark, *inserts), batch_no=0
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "upsert", crash)
        reports.apply_user_changes(warehouse, update_df, batch_no=1)
    reports.apply_user_changes(warehouse, update_df, batch_no=1)

    counts = to_multiset(
        reports.get_segment_counts(warehouse), "district", "users", "vip_users"
    )
    assert counts == to_multiset([("North", 1, 0), ("South", 1, 1)])


def test_link_is_written_after_its_hubs(spark, warehouse, monkeypatch):
    written_tables = []
    original_append = warehouse.append

    def spy_append(table, rows):
        original_append(table, rows)
        written_tables.append(table.name)

    monkeypatch.setattr(warehouse, "append", spy_append)
    vault.load_user_account_keys(warehouse, make_feed_df(spark, make_delivery()))
    assert written_tables[2:] == [LINK_USER_ACCOUNT.name]


def test_correction_is_not_lost_after_crash_between_posting_and_report_update(
    spark, warehouse
):
    master_data = make_users_df(spark, user())
    correction = make_feed_df(spark, make_delivery(sum="70", received_at="2020-01-01"))
    reports.update_report(
        warehouse, make_feed_df(spark, make_delivery()), master_data, batch_no=0
    )
    reports.post_payments(warehouse, correction, batch_no=1)
    reports.update_report(warehouse, correction, master_data, batch_no=1)
    assert to_multiset(
        warehouse.read(reports.LIVE_REPORT), "payments", "payment_sum"
    ) == to_multiset([(1, 70)])
