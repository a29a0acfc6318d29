from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from strongroom.operators.latest import MergeSpec, get_latest_records
from strongroom.sources.tables import SchemaMismatchError
from strongroom.storage.batches import append_new, merge, upsert
from strongroom.storage.scratch import as_table, new_scratch_dir, working_tables
from strongroom.storage.warehouse import Table, Warehouse, marker_table
from tests.support import to_multiset, get_input_files, make_df

NOTES_TABLE = Table(
    "notes", {"key": "string", "value": "int", "year": "int"}, "year", bucketed_by="key"
)
INITIAL_ROWS = [("a", 1, 2018), ("b", 1, 2019), (None, 1, 2019), ("c", 1, None)]


def notes(spark, rows):
    return make_df(spark, NOTES_TABLE.columns, rows)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.append(NOTES_TABLE, notes(spark, INITIAL_ROWS))
    return warehouse


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert warehouse.read(NOTES_TABLE).collect() == []


def test_append_matches_columns_by_name_and_validates_schema(spark, warehouse):
    warehouse.append(
        NOTES_TABLE, notes(spark, INITIAL_ROWS).select("year", "value", "key")
    )
    assert to_multiset(warehouse.read(NOTES_TABLE)) == to_multiset(INITIAL_ROWS)
    with pytest.raises(SchemaMismatchError, match="value is missing"):
        warehouse.append(NOTES_TABLE, notes(spark, INITIAL_ROWS).drop("value"))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, filled):
    untouched_files = get_input_files(filled, NOTES_TABLE, [2018, None])
    filled.replace(NOTES_TABLE, notes(spark, [("z", 2, 2019)]), [2019])
    assert to_multiset(filled.read(NOTES_TABLE)) == to_multiset(
        [("a", 1, 2018), ("z", 2, 2019), ("c", 1, None)]
    )
    assert get_input_files(filled, NOTES_TABLE, [2018, None]) == untouched_files


@pytest.mark.parametrize(
    ("slices", "left"), [([2019, 1999], "ac"), ([None, 2019], "a"), (None, "")]
)
def test_overwrite_with_no_rows_clears_target_partitions(spark, filled, slices, left):
    filled.replace(NOTES_TABLE, notes(spark, []), slices)
    assert to_multiset(filled.read(NOTES_TABLE), "key") == to_multiset(left)


def test_failed_overwrite_leaves_table_unchanged(filled):
    failing_expr = when(col("year") == 2019, raise_error("lost executor")).otherwise(7)
    with pytest.raises(Exception, match="lost executor"):
        filled.replace(
            NOTES_TABLE, filled.read(NOTES_TABLE).withColumn("value", failing_expr)
        )
    assert to_multiset(filled.read(NOTES_TABLE)) == to_multiset(INITIAL_ROWS)


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, filled):
    orphaned_dir = f"{filled.root}/notes/_temporary/0/task_2020_0001_m_000009/year=2018"
    notes(spark, [("ghost", 1, 2018)]).drop("year").write.parquet(orphaned_dir)
    filled.append(NOTES_TABLE, notes(spark, [("d", 1, 2018)]))
    assert to_multiset(filled.read(NOTES_TABLE, [2018]), "key") == to_multiset("ad")


def test_new_catalog_recovers_rows_markers_and_bucket_count_from_storage(
    spark, tmp_path, configure
):
    root = str(tmp_path / "it's a folder")
    done_table = marker_table("done", "step", "string")
    configure({"spark.strongroom.buckets": "3"})
    original = Warehouse(spark, root, "first_catalog")
    original.append(NOTES_TABLE, notes(spark, INITIAL_ROWS))
    original.mark(done_table, ["2019.notes"])

    configure({"spark.strongroom.buckets": "5"})
    reopened = Warehouse(spark, root, "second_catalog")
    assert to_multiset(reopened.read(NOTES_TABLE)) == to_multiset(INITIAL_ROWS)
    assert to_multiset(
        spark.sql("SELECT value FROM second_catalog.notes WHERE key = 'b'")
    ) == to_multiset([(1,)])
    assert (reopened.slices(done_table), reopened.buckets) == (["2019.notes"], 3)


def test_database_name_cannot_be_reused_for_different_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "taken")
    Warehouse(spark, f"file://{tmp_path}/one/", "taken")
    with pytest.raises(ValueError, match="taken"):
        Warehouse(spark, str(tmp_path / "other"), "taken")


@pytest.mark.parametrize("broadcast_keys", ["0", "100"])
def test_merge_and_append_new_are_idempotent(spark, filled, configure, broadcast_keys):
    configure({"spark.strongroom.maxBroadcastKeys": broadcast_keys})
    untouched_files = get_input_files(filled, NOTES_TABLE, [2018])
    updates = notes(spark, [("b", 5, 2019), ("c", 0, None), ("d", 1, 2020)])
    inserts = notes(spark, [(None, 9, 2019), ("e", 1, 2019), ("e", 1, 2019)])
    for _ in range(2):
        merge(
            filled,
            NOTES_TABLE,
            updates,
            ["key"],
            lambda df: get_latest_records(df, ["key"], ["value"]),
        )
        append_new(filled, NOTES_TABLE, inserts, ["key"])
    expected = [("a", 1), ("b", 5), (None, 1), ("c", 1), ("d", 1), ("e", 1)]
    assert to_multiset(filled.read(NOTES_TABLE), "key", "value") == to_multiset(
        expected
    )
    assert get_input_files(filled, NOTES_TABLE, [2018]) == untouched_files


@pytest.mark.parametrize("broadcast_keys", ["0", "100"])
def test_upsert_writes_only_changed_rows(spark, filled, configure, broadcast_keys):
    configure({"spark.strongroom.maxBroadcastKeys": broadcast_keys})
    table = replace(NOTES_TABLE, fold=MergeSpec(["key", "year"], greatest=["value"]))
    updates = notes(
        spark, [("b", 4, 2019), ("b", 5, 2019), ("c", 0, None), (None, 1, 2019)]
    )
    expected = to_multiset([("a", 1), ("b", 5), (None, 1), ("c", 1)])

    files_before = get_input_files(filled, table)
    upsert(filled, table, updates)
    files_after = get_input_files(filled, table)
    upsert(filled, table, updates)
    assert files_before < files_after == get_input_files(filled, table)
    assert to_multiset(filled.read_unfolded(table)) == to_multiset(
        [*INITIAL_ROWS, ("b", 5, 2019)]
    )
    assert to_multiset(filled.read(table), "key", "value") == expected

    filled.compact(table)
    assert to_multiset(filled.read_unfolded(table), "key", "value") == expected


def test_large_upsert_prefilters_partitions_with_few_updates(
    spark, filled, configure, monkeypatch
):
    configure({"spark.strongroom.maxBroadcastKeys": "2"})
    table = replace(NOTES_TABLE, fold=MergeSpec(["key", "year"], ["value"]))
    compared_rows = []
    original_method = MergeSpec.news

    def capture_compared_rows(merge_spec, rows, stored):
        compared_rows.extend(stored.collect())
        return original_method(merge_spec, rows, stored)

    monkeypatch.setattr(MergeSpec, "news", capture_compared_rows)
    changes = [("b", 5, 2019), *((key, 1, 2018) for key in "xyz")]
    upsert(filled, table, notes(spark, [*changes, ("a", 0, 2018), ("c", 0, None)]))
    assert to_multiset(compared_rows) == to_multiset(
        [("a", 1, 2018), ("b", 1, 2019), ("c", 1, None)]
    )
    assert to_multiset(filled.read_unfolded(table)) == to_multiset(
        [*INITIAL_ROWS, *changes]
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(5))
        result = as_table(intermediate_df.where("id > 2"))
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result.count() == 2


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_dir(spark) != new_scratch_dir(spark)
