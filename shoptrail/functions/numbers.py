"""Strict parsing of numeric strings, and null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from shoptrail.functions import ColumnOrName, as_column

# Spark's casts alone would also accept surrounding whitespace, `NaN` and suffixes such as `1.5d`.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 64-bit integer; return null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_integer_or_zero(text: ColumnOrName) -> Column:
    """Parse like `parse_integer`, but default to 0, the convention for prices and totals."""
    return zero_if_null(parse_integer(text))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; return null on invalid input."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over rows matching the optional condition, returning 0 instead of null."""
    return zero_if_null(
        F.sum(value if where is None else when(where, as_column(value)))
    )
