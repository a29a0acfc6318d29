from __future__ import annotations

from strongroom.llm.__main__ import main
from strongroom.llm.queries import exact_copy_groups
from tests.support import to_multiset


def test_writes_query_result_to_output_directory(spark, small_sources, tmp_path):
    output_dir = str(tmp_path / "groups")
    main(["exact_copy_groups", "--source", small_sources, "--output", output_dir])
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        exact_copy_groups(spark, small_sources)
    )
