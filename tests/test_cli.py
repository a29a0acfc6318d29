from __future__ import annotations

import pytest

from strongroom.catalogue import discover_queries
from strongroom.cli import main
from strongroom.mart.queries import payment_report
from strongroom.streaming.queries import stream_user_segments
from strongroom.streaming.reports import get_segment_counts
from strongroom.vault.model import HUB_USER, SAT_PAY
from tests.support import assert_matches_sql, to_multiset


def test_stream_processes_available_files_and_stops(
    spark, warehouse, odd_sources, tmp_path
):
    for name in ("mdm_user.parquet", "mdm_user_change.parquet"):
        spark.read.parquet(f"{odd_sources}/{name}").write.parquet(str(tmp_path / name))
    main(
        [
            "stream",
            "user-segments",
            "--source",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert_matches_sql(get_segment_counts(warehouse), stream_user_segments, odd_sources)


def test_query_writes_output_and_fails_if_path_exists(spark, small_sources, tmp_path):
    output_dir = str(tmp_path / "report")
    path_args = ["--source", small_sources, "--output", output_dir]
    command = ["query", "payment_report", "--year=2015", *path_args]
    main(command)
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        payment_report(spark, small_sources, 2015)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


@pytest.mark.parametrize(
    "arguments", [["no_such_query"], ["top_payers", "--year", "2015"]]
)
def test_invalid_query_arguments_exit_with_error_message(arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        main(["query", *arguments, "--source", "unused"])
