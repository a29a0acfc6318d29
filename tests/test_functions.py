from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import lit

from strongroom.functions.dates import in_years, period_month, real_date
from strongroom.functions.hashing import hash_columns
from strongroom.functions.text import clean_text
from strongroom.sources.schemas import DELIVERY_SCHEMA
from strongroom.sources.tables import SchemaMismatchError, read_source
from tests.support import at, make_delivery, make_feed_df, make_df


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", column_fn("value")).collect())


def test_clean_text_trims_only_spaces_and_uppercases(spark):
    expected = {
        " ac-1 ": "AC-1",
        "лс-7": "ЛС-7",
        "\ta": "\tA",
        "": None,
        "  ": None,
        None: None,
    }
    assert apply_to_values(spark, clean_text, expected) == expected


def test_real_date_parses_only_valid_full_iso_dates(spark):
    valid = {"2020-02-29": date(2020, 2, 29), " 1970-01-01 ": date(1970, 1, 1)}
    # Synthetic invalid dates.
    invalid = [
        "2019-02-29",
        "2019-5-1",
        "2019-05",
        "2019-05-1T",
        "2019-05-01\n",
        "0000-00-00",
        None,
    ]
    assert apply_to_values(spark, real_date, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_period_month_allows_missing_leading_zero(spark):
    valid = dict.fromkeys(["2019-05", "2019-5", " 2019-5 "], date(2019, 5, 1))
    invalid = dict.fromkeys(
        ["2019-13", "2019-0", "2019-005", "2019-05-01", "05/2019", "2019", ""]
    )
    assert apply_to_values(spark, period_month, [*valid, *invalid]) == {
        **valid,
        **invalid,
    }


@pytest.mark.parametrize("years", [[2019], range(2018, 2020), [2018, 2020], []])
def test_in_years_includes_first_and_last_microsecond(spark, years):
    timestamps = [
        at(f"{year}-{day}") for year in range(2017, 2022) for day in ("01-01", "12-31")
    ]
    timestamps.append(at("2019-12-31 23:59:59.999999"))
    actual = apply_to_values(
        spark, lambda column: in_years(column, years), timestamps, "timestamp_ntz"
    )
    assert actual == {timestamp: timestamp.year in years for timestamp in timestamps}


@pytest.mark.parametrize(("algorithm", "length"), [("md5", 32), ("sha256", 64)])
def test_distinct_inputs_produce_distinct_hashes(spark, algorithm, length):
    values = [None, "", "-", "A", "AA", "1:A", "1:A1:A", ":", "|", "Я"]
    pairs_df = make_df(
        spark, {"a": "string", "b": "string"}, list(product(values, values))
    )
    hashes = {
        row[0]
        for row in pairs_df.select(
            hash_columns("a", "b", algorithm=algorithm)
        ).collect()
    }
    assert len(hashes) == len(values) ** 2
    assert {len(digest) for digest in hashes} == {length}


def test_read_source_selects_columns_by_name(spark, tmp_path):
    feed_df = make_feed_df(spark, make_delivery())
    reordered_df = feed_df.select(lit(1).alias("extra"), *reversed(feed_df.columns))
    reordered_df.write.parquet(str(tmp_path / "stg_payment.parquet"))
    source_df = read_source(spark, str(tmp_path), "stg_payment")
    assert source_df.columns == list(DELIVERY_SCHEMA)
    assert source_df.collect() == feed_df.collect()


def test_read_source_raises_with_all_schema_mismatches(spark, tmp_path):
    feed_df = (
        make_feed_df(spark, make_delivery()).drop("phone").withColumn("sum", lit(1.0))
    )
    feed_df.write.parquet(str(tmp_path / "stg_payment.parquet"))
    with pytest.raises(SchemaMismatchError, match="phone is missing; sum is double"):
        read_source(spark, str(tmp_path), "stg_payment")
