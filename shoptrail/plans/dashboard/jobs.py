"""Batch jobs that backfill, incrementally update and publish a stored dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.plans.dashboard.feeds import PublishedFeeds
from shoptrail.plans.dashboard.totals import (
    count_totals,
    parse_counters,
    get_totals_table,
)
from shoptrail.plans.logs.parsing import parse_lines, get_rejected_lines
from shoptrail.plans.lookups.current import SERVICE, Lookups
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import StoredTable
from shoptrail.sources.topics import TopicOffsets


def backfill(
    lines: DataFrame, lookups: Lookups, output: str, offsets: TopicOffsets | None = None
) -> DataFrame:
    """Rebuild `backfill_rejects`, `totals` and `feeds` from the given log lines.

    Returns the feed elements. The streaming job can then resume from these totals. If the lines
    came from topics, the `offsets` to resume from are stored in the same commit as the totals.
    """
    spark = lines.sparkSession
    StoredTable(spark, f"{output}/backfill_rejects").replace(get_rejected_lines(lines))
    totals = get_totals_table(spark, output)
    totals.replace(count_totals(parse_lines(lines), lookups), note=offsets)
    return PublishedFeeds(spark, output).follow(totals)


def update_counters(
    counters: DataFrame, events: DataFrame, lookups: Lookups, output: str
) -> DataFrame:
    """Merge the initial counters and each event file into the stored totals exactly once.

    Totals for new files are first committed to `merged_events`, along with the file list. Every
    commit missing from the totals, including after an interrupted run or a backfill, is then
    upserted. Returns each counter's stored `total`, the part `added` by events, and the remainder
    as `opening`.
    """
    spark = events.sparkSession
    merged = StoredTable(spark, f"{output}/merged_events")
    totals = get_totals_table(spark, output)
    new_events, files = merged.new_files(events)
    if files or not merged.exists():
        merged.append(count_totals(new_events, lookups), note={"files": files})

    totals.upsert(parse_counters(counters), "opening")
    for commit in merged.history():
        if not totals.has_load(load_id := f"events-{commit.number}"):
            totals.upsert(merged.read_commit(commit), load_id)
    added = merged.read().groupBy("metric", "entry").agg(total("total").alias("added"))
    return (
        totals.read()
        .join(added, ["metric", "entry"], "left")
        .withColumn("added", zero_if_null("added"))
        .selectExpr("metric", "entry", "total - added AS opening", "added", "total")
    )


@query
def backfill_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None, cities: str = SERVICE
) -> DataFrame:
    """Rebuild the stored totals and all five feeds from the raw log and return the feed values."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    elements = backfill(shop.table("access_log"), shop.lookups(cities), output)
    non_map_elements = elements.filter(col("feed") != "cityloca")
    return non_map_elements.select(
        "feed", col("position").alias("rank"), "entry", "total"
    )


@query
def merge_stored_counters(
    spark: SparkSession, data_dir: str, output: str | None = None, cities: str = SERVICE
) -> DataFrame:
    """Merge a data folder's events into the existing counters, counting each file exactly once."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counters = shop.table("stored_counters")
    return update_counters(counters, shop.events(), shop.lookups(cities), output)


@query
def publish_dashboard_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five JSON feeds from the stored counters and return their elements."""
    totals = parse_counters(Shop(spark, data_dir).table("stored_counters"))
    return PublishedFeeds(spark, resolve_output_folder(spark, output)).publish(totals)


@query
def feed_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five JSON feeds from the stored counters and return the widget payloads."""
    output = resolve_output_folder(spark, output)
    publish_dashboard_feeds(spark, data_dir, output)
    return PublishedFeeds(spark, output).read()
