"""Streaming jobs that incrementally update the live dashboard's all-time totals.

Totals never expire, so they are kept in a table instead of Spark's state store. Each micro-batch is
aggregated with the batch logic and upserted into that table exactly once. Lookup tables are reloaded
for every batch: a new price applies from the next batch onward, and earlier amounts are not
restated. Lookups are filtered to the keys in the batch, so the cost scales with the batch size.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import HOUR, period_start
from shoptrail.operators.joins import KeySet
from shoptrail.plans.actions import payments
from shoptrail.plans.dashboard.feeds import PublishedFeeds
from shoptrail.plans.dashboard.metrics import combine_cities, count_by_city
from shoptrail.plans.dashboard.totals import count_batch_totals, get_totals_table
from shoptrail.plans.logs.parsing import FIELDS, parse_lines, get_rejected_lines
from shoptrail.plans.lookups.current import SERVICE, Lookups
from shoptrail.plans.sales.prices import with_price_as_of
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import KeyedTable, sum_by
from shoptrail.sources.topics import SHOP_TOPICS, decode_records, subscribe
from shoptrail.streaming.job import BATCHES_PER_REWRITE, StreamJob


def dashboard_job(
    lines: DataFrame,
    load_lookups: Callable[[], Lookups],
    output: str,
    with_feeds: bool = True,
) -> StreamJob:
    """Build the main job: run `totals_job` on parsed log lines and send invalid ones to `rejects`."""
    job = totals_job(
        parse_lines(lines).select(*FIELDS), load_lookups, output, with_feeds
    )
    job.append_to("rejects", get_rejected_lines(lines))
    return job


def totals_job(
    events: DataFrame,
    load_lookups: Callable[[], Lookups],
    output: str,
    with_feeds: bool = True,
) -> StreamJob:
    """Build a job that aggregates each micro-batch into `totals` and optionally refreshes `feeds`."""
    job = StreamJob(events.sparkSession, output)
    totals = get_totals_table(job.spark, output, BATCHES_PER_REWRITE)
    feeds = PublishedFeeds(job.spark, output)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        totals.upsert(count_batch_totals(batch_df, load_lookups()), load_id)
        if with_feeds:
            feeds.follow(totals)

    job.store_batches(totals, events, upsert_batch)
    return job


def city_points_job(
    events: DataFrame, load_locations: Callable[[], DataFrame], output: str
) -> StreamJob:
    """Build a job that maintains `city_points`: running count and latest valid location per city."""
    job = StreamJob(events.sparkSession, output)
    cities = KeyedTable(job.spark, job.path("city_points"), combine=combine_cities)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        cities.upsert(
            count_by_city(
                batch_df, KeySet.of(batch_df, "ip").narrow(load_locations(), "ip")
            ),
            load_id,
        )

    job.store_batches(cities, events, upsert_batch)
    return job


def live_amount_job(
    events: DataFrame, load_price_history: Callable[[], DataFrame], output: str
) -> StreamJob:
    """Build a job that maintains `hourly_amounts`, pricing each payment as of its arrival time."""
    job = StreamJob(events.sparkSession, output)
    sum_by_hour = sum_by("hour_start")
    amounts = KeyedTable(
        job.spark,
        job.path("hourly_amounts"),
        combine=sum_by_hour,
        max_pending=BATCHES_PER_REWRITE,
    )
    job.store_batches(
        amounts,
        payments(events).select("goods_id", "received_at"),
        lambda batch_df, load_id: amounts.upsert(
            _compute_hourly_amounts(batch_df, load_price_history()), load_id
        ),
    )
    return job


def _compute_hourly_amounts(
    payments_df: DataFrame, price_history: DataFrame
) -> DataFrame:
    payment_counts = payments_df.groupBy("goods_id", "received_at").count()
    matching_prices = KeySet.of(payments_df, "goods_id").narrow(
        price_history, "goods_id"
    )
    return (
        with_price_as_of(payment_counts, matching_prices, "received_at")
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            total("count").alias("payments"),
            total("count", col("price_then").isNull()).alias("unpriced"),
            total(col("count") * col("price_then")).alias("amount"),
        )
    )


@query
def metric_sink(
    spark: SparkSession, data_dir: str, output: str | None = None, cities: str = SERVICE
) -> DataFrame:
    """Stream the shop's topics into the totals table and return it with city coordinates."""
    shop = Shop(spark, data_dir)
    lines = decode_records(subscribe(spark, shop.path("log_messages"), SHOP_TOPICS))
    load_lookups = partial(shop.lookups, cities)
    job = dashboard_job(
        lines, load_lookups, resolve_output_folder(spark, output), with_feeds=False
    )
    return job.finish().read("totals")


@query
def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, cities: str = SERVICE
) -> DataFrame:
    """Stream the shop's topics into all-time totals by city, sex and keyword, plus revenue."""
    return metric_sink(spark, data_dir, output, cities).select(
        "metric", "entry", "total"
    )


@query
def stream_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archived requests into the dashboard's all-time totals."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = totals_job(
        shop.stream("access_events"), shop.lookups, output, with_feeds=False
    )
    return job.finish().read("totals").select("metric", "entry", "total")


@query
def stream_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log end to end into the five JSON feeds and return them."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    dashboard_job(shop.stream("access_log"), shop.lookups, output).finish()
    return PublishedFeeds(spark, output).read()


@query
def stream_city_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each city's running activity count and latest valid coordinates for the live map."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = city_points_job(shop.stream("access_events"), shop.locations, output)
    return job.finish().read("city_points")


@query
def stream_amount_live_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly revenue as prices change, without restating earlier payments."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    job = live_amount_job(shop.stream("access_events"), shop.price_writes, output)
    return job.finish().read("hourly_amounts")
