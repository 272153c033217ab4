"""Ingest raw log lines into a typed event table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.functions.times import utc_day
from shoptrail.plans.logs.parsing import FIELDS, parse_lines, get_rejected_lines
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import StoredTable


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append new valid lines to `events`, partitioned by UTC day, and invalid ones to `quarantine`.

    Loads are idempotent on `line_id`: reloading a file, even after a partial failure, appends only
    the missing lines. Events without a timestamp go to the null partition.
    """
    quarantine_lines(lines, output)
    events = parse_lines(lines).select(
        "line_id", *FIELDS, utc_day("ts").alias("event_day")
    )
    table = StoredTable(
        lines.sparkSession, f"{output}/events", partition_by="event_day"
    )
    table.append_new(events, "line_id")
    return table.read()


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append new invalid lines to `quarantine`, with their source and rejection reason."""
    table = StoredTable(lines.sparkSession, f"{output}/quarantine")
    table.append_new(get_rejected_lines(lines), "line_id")
    return table.read()


@query
def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw log into an event table partitioned by day."""
    return ingest_lines(
        Shop(spark, data_dir).table("access_log"), resolve_output_folder(spark, output)
    )


@query
def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid log lines for later repair."""
    return quarantine_lines(
        Shop(spark, data_dir).table("access_log"), resolve_output_folder(spark, output)
    )
