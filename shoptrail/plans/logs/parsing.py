"""Parse and format access log lines: user ID, IP, timestamp and URL, tab-separated and unquoted.

A line is valid if it has a URL of at least four characters. Extra fields are ignored, and an
unparseable timestamp sets `ts` to null without invalidating the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    when,
)

from shoptrail.functions.times import format_log_time, parse_log_time

SEPARATOR = "\t"
FIELDS = ("user_id", "ip", "ts", "action_url")
MIN_URL_LENGTH = 4


def get_line_field(name: str) -> Column:
    """Extract a field from `line` as a string, or null if the line has too few fields."""
    return get(split("line", SEPARATOR, len(FIELDS) + 1), FIELDS.index(name))


def is_valid_line() -> Column:
    """Return whether `line` is valid. The result is never null."""
    return coalesce(
        char_length(get_line_field("action_url")) >= MIN_URL_LENGTH, lit(False)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into events, replacing `line` with four fields and keeping other columns."""
    fields = {name: get_line_field(name) for name in FIELDS}
    fields["ts"] = parse_log_time(fields["ts"])
    return lines.filter(is_valid_line()).withColumns(fields).drop("line")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their `field_count` and rejection `reason`."""
    field_count = size(split("line", SEPARATOR))
    reason = (
        when(col("line").isNull() | (col("line") == ""), "empty")
        .when(field_count < len(FIELDS), "too_few_fields")
        .otherwise("short_url")
    )
    return lines.filter(~is_valid_line()).withColumns(
        {"field_count": field_count, "reason": reason}
    )


def format_line(url: Column) -> Column:
    """Format `user_id`, `ip`, `ts` and a URL as a log line, writing nulls as empty fields."""
    fields = (col("user_id"), col("ip"), format_log_time("ts"), url)
    return concat_ws(SEPARATOR, *(coalesce(field, lit("")) for field in fields))
