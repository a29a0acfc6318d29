"""Text normalisation helpers for source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when


def has_text(text: Column | str) -> Column:
    """Check whether the text is non-empty after trimming spaces. Null input returns null."""
    return trim(text) != ""


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    text = trim(text)
    return when(text != "", text)


def clean_text(text: Column | str) -> Column:
    """Normalise text for comparison: trim, uppercase and convert blanks to null."""
    return upper(trim_to_null(text))


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike a `$` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
