"""Stage operational rows for the vault: add business keys, hash keys, hashdiffs and load timestamps.

Staging uses only row-level transformations, so it never shuffles. Source columns are unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strongroom.functions.dates import load_timestamp, real_date
from strongroom.functions.hashing import hash_columns
from strongroom.functions.text import clean_text
from strongroom.sources.payments import DOCUMENT_KEY, PAY_KEY
from strongroom.sources.schemas import PAYMENT_SCHEMA, USER_SCHEMA, ColumnTypes

BUSINESS_KEYS = {
    "user_id": "user_key",
    "account": "account_key",
    "pay_doc_type": "pay_doc_type_key",
    "pay_doc_num": "pay_doc_num_key",
    "billing_period": "billing_period_key",
}
HASH_KEYS = {
    "user_pk": ("user_id",),
    "account_pk": ("account",),
    "billing_period_pk": ("billing_period",),
    "payment_pk": DOCUMENT_KEY,
    "pay_pk": PAY_KEY,
    "user_account_pk": ("user_id", "account"),
}
HASHDIFFS = {"user_hashdif": ("phone",), "payment_hashdif": ("pay_date", "sum")}
HASHES = {**HASH_KEYS, **HASHDIFFS}

# Staged columns that copy a single cleaned value, mapped to their source columns.
_COPIED_COLUMNS = {
    **{key: column for column, key in BUSINESS_KEYS.items()},
    "effective_from": "pay_date",
}

STAGED_PAYMENT_SCHEMA: ColumnTypes = {
    **PAYMENT_SCHEMA,
    **dict.fromkeys(
        [*BUSINESS_KEYS.values(), "record_source", *HASH_KEYS, *HASHDIFFS], "string"
    ),
    "effective_from": "date",
    "load_date": "timestamp_ntz",
}
STAGED_USER_SCHEMA: ColumnTypes = {
    **USER_SCHEMA,
    "user_pk": "string",
    "load_dt": "timestamp_ntz",
}


def business_key(column: str) -> Column:
    """Convert a key of any type to a normalised string, so that it matches across sources."""
    return clean_text(col(column).cast("string"))


def business_keys_of(hash_key: str) -> tuple[str, ...]:
    """Return the staged business key columns that a hash key is computed from."""
    return tuple(BUSINESS_KEYS[column] for column in HASH_KEYS[hash_key])


def hashed(name: str) -> Column:
    """Return the named hash key or hashdiff column. The input rows must already be cleaned."""
    return derived(name).alias(name)


@cache
def derived(name: str) -> Column:
    """Compute a vault column from its cleaned source columns (see `get_source_columns`)."""
    if name in HASHES:
        return hash_columns(*HASHES[name])
    return (
        col(_COPIED_COLUMNS[name]).cast(STAGED_PAYMENT_SCHEMA[name])
        if name in _COPIED_COLUMNS
        else col(name)
    )


def get_source_columns(columns: Iterable[str]) -> list[str]:
    """Return the cleaned source columns that the given vault columns are derived from.

    Two rows match on these source columns if and only if they match on the vault columns.
    """
    column_groups = (
        HASHES.get(name, [_COPIED_COLUMNS.get(name, name)]) for name in columns
    )
    return list(dict.fromkeys(column for group in column_groups for column in group))


def phone_hashdiff() -> Column:
    """Compute the user hashdiff by cleaning and hashing the raw phone number."""
    return hash_columns(clean_text("phone"))


def with_business_keys(payments_df: DataFrame, record_source: str) -> DataFrame:
    """Add the five business keys and the record source."""
    return payments_df.withColumns(
        {**_business_keys(), "record_source": lit(record_source)}
    )


def with_hash_keys(payments_df: DataFrame) -> DataFrame:
    """Add the six hash keys. Requires the business key columns."""
    return payments_df.withColumns(_hash_keys())


def with_hashdiffs(payments_df: DataFrame) -> DataFrame:
    """Add the two hashdiffs and the effective date."""
    return payments_df.withColumn("effective_from", real_date("pay_date")).withColumns(
        _hashdiffs()
    )


def with_load_stamp(
    df: DataFrame, year: Column | int, column: str = "load_date"
) -> DataFrame:
    """Add the load timestamp of the run for `year`."""
    return df.withColumn(column, load_timestamp(year))


def stage_payments(
    payments_df: DataFrame, record_source: str, *extra_columns: str
) -> DataFrame:
    """Stage payments with the load timestamp of their pay year, passing through `extra_columns`."""
    hashed_df = with_hashdiffs(
        with_hash_keys(with_business_keys(payments_df, record_source))
    )
    return with_load_stamp(hashed_df, F.year("effective_from")).select(
        *STAGED_PAYMENT_SCHEMA, *extra_columns
    )


def stage_users(users_df: DataFrame) -> DataFrame:
    """Stage users with the user hash key and the load timestamp of their registration year."""
    hashed_df = users_df.withColumn("user_pk", hash_columns("id"))
    return with_load_stamp(hashed_df, F.year("registered_at"), "load_dt").select(
        *STAGED_USER_SCHEMA
    )


def with_clean_payload(staged_df: DataFrame) -> DataFrame:
    """Replace the raw text in staged payments with the cleaned values that satellites store."""
    return staged_df.withColumns(
        {
            "phone": clean_text("phone"),
            "pay_doc_type": col("pay_doc_type_key"),
            "pay_date": col("effective_from"),
        }
    )


def select_clean_values(staged_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the cleaned source columns for the given vault columns from staged payments."""
    keys = {
        column: col(BUSINESS_KEYS[column]) for column in ("account", "billing_period")
    }
    return (
        with_clean_payload(staged_df)
        .withColumns(keys)
        .select(*get_source_columns(columns))
    )


# Cached because every run uses the same expressions, and building them takes thousands of JVM calls.
@cache
def _business_keys() -> dict[str, Column]:
    return {key: business_key(column) for column, key in BUSINESS_KEYS.items()}


@cache
def _hash_keys() -> dict[str, Column]:
    return {name: hash_columns(*business_keys_of(name)) for name in HASH_KEYS}


@cache
def _hashdiffs() -> dict[str, Column]:
    return {
        "user_hashdif": phone_hashdiff(),
        "payment_hashdif": hash_columns("effective_from", "sum"),
    }
