"""Tests for reading incoming text files. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip

import pytest

from strongroom.cli import main
from strongroom.ods.files import read_ingested_lines
from strongroom.sources.files import read_lines
from tests.support import to_multiset


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.mark.parametrize("max_group_rows", ["1", "100000"])
def test_preserves_line_numbers_across_file_splits(
    spark, inbox, configure, max_group_rows
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    configure({"spark.strongroom.maxGroupRows": max_group_rows})
    lines_by_file = {
        "long file+1%.csv": [f"строка {i % 97}" for i in range(400)],
        "short.csv": ["same", "", "same"],
    }
    for name, lines in lines_by_file.items():
        (inbox / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert to_multiset(read_lines(spark, str(inbox))) == to_multiset(expected)


def test_cli_ingests_compressed_file(warehouse, inbox):
    text = "\ufeffheader\n1;CARD;2;AC-1;;2019-05;2019-05-20;7\n1;CA\n"
    (inbox / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    main(
        [
            "ingest-files",
            "--text",
            "--source",
            str(inbox),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert to_multiset(
        read_ingested_lines(warehouse), "file_name", "line_no", "status", "sum"
    ) == to_multiset([("a.csv.gz", 2, "ok", 7), ("a.csv.gz", 3, "bad_shape", None)])
