"""Decoding and normalisation of search keywords."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    make_valid_utf8,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    try_url_decode,
    when,
)

from shoptrail.functions import ColumnOrName, as_column

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def decode_query_value(raw: ColumnOrName) -> Column:
    """URL-decode a query parameter value once, treating `+` as a space.

    If any percent escape is malformed or is not valid UTF-8, all escapes are left undecoded.
    """
    has_invalid_escape = as_column(raw).rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder marks malformed bytes with U+FFFD, so first mask any U+FFFD already in the input.
    masked = regexp_replace(raw, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "?")
    is_valid = ~has_invalid_escape & ~try_url_decode(masked).contains(_REPLACEMENT_CHAR)
    return when(is_valid, try_url_decode(raw)).otherwise(translate(raw, "+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFKC, lowercase it, and collapse and trim whitespace."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value for executors.
    @pandas_udf("string")
    def normalize_and_lower(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFKC").str.lower()

    return trim(regexp_replace(normalize_and_lower(text), r"\p{IsWhite_Space}+", " "))
