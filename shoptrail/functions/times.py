"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from shoptrail.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Earlier timestamps indicate a clock reset, usually to 1970.
MIN_VALID_DATE = date(2000, 1, 1)

# The log timestamp format, yyyy-MM-dd HH:mm:ss. The calendar has no year 0.
_LOG_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def time_bucket_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole `seconds`-long buckets between the epoch and a timestamp."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return timestamp_seconds(time_bucket_index(ts, seconds) * seconds)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def is_valid_timestamp(ts: ColumnOrName) -> Column:
    """Check that a timestamp is on or after `MIN_VALID_DATE`, to exclude clock resets."""
    return as_column(ts) >= utc_midnight(MIN_VALID_DATE)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def plus_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse a log timestamp as UTC; return null unless it is valid and in the exact log format."""
    utc_text = concat(text, lit("Z"))
    return when(
        as_column(text).rlike(_LOG_TIME_PATTERN), utc_text.try_cast("timestamp")
    )


def format_log_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as UTC in the log format, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
