"""Ship log lines from host files to a topic, and from topics to an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, octet_length

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.text import decode_utf8
from shoptrail.functions.times import period_start
from shoptrail.functions.urls import is_payment, is_search
from shoptrail.plans.logs.parsing import is_valid_line, get_line_field
from shoptrail.plans.shop import Shop
from shoptrail.sources.log_files import stream_log_files
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import KeyedTable, sum_by
from shoptrail.sources.tables import read_table
from shoptrail.sources.topics import (
    SHOP_TOPICS,
    WEB_TOPIC,
    decode_records,
    subscribe,
    create_topic_writer,
)
from shoptrail.streaming.job import BATCHES_PER_REWRITE, StreamJob


def shipping_job(
    spark: SparkSession,
    log_dirs: Sequence[str],
    destination: str,
    topic: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Publish every line of the completed log files in `log_dirs`, unmodified, to one topic."""
    job = StreamJob(spark, output)
    lines = stream_log_files(spark, log_dirs, files_per_batch)
    job.add("shipping", create_topic_writer(lines, destination, topic, job.identity()))
    return job


def archive_job(records: DataFrame, output: str) -> StreamJob:
    """Append every record, decoded but not validated, to `archive`, partitioned by topic."""
    job = StreamJob(records.sparkSession, output)
    job.append_to("archive", decode_records(records), partition_by="topic")
    return job


def throughput_job(records: DataFrame, output: str, seconds: int = 30) -> StreamJob:
    """Maintain counts per topic and broker-time interval in `throughput`.

    Each batch's counts are added to the stored totals, so late records are never dropped and no
    streaming state is needed for old intervals.
    """
    job = StreamJob(records.sparkSession, output)
    sum_counts = sum_by("topic", "interval_start")
    table = KeyedTable(
        job.spark,
        job.path("throughput"),
        combine=sum_counts,
        max_pending=BATCHES_PER_REWRITE,
    )
    job.store_batches(
        table,
        records,
        lambda batch, load_id: table.upsert(count_intervals(batch, seconds), load_id),
    )
    return job


def count_intervals(records: DataFrame, seconds: int) -> DataFrame:
    """Count records, rejected lines, payments, searches and bytes per topic and interval."""
    url = get_line_field("action_url")
    return (
        records.withColumn("line", decode_utf8("msg_value"))
        .groupBy("topic", period_start("broker_ts", seconds).alias("interval_start"))
        .agg(
            count("*").alias("records"),
            count_if(~is_valid_line()).alias("rejected"),
            count_if(is_payment(url)).alias("payments"),
            count_if(is_search(url)).alias("searches"),
            total(octet_length("msg_value")).alias("value_bytes"),
        )
    )


@query
def kafka_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw log table to a topic folder and return the records a broker would receive."""
    job = StreamJob(spark, resolve_output_folder(spark, output))
    lines = Shop(spark, data_dir).stream("access_log")
    job.add(
        "publishing",
        create_topic_writer(lines, job.path("topics"), WEB_TOPIC, job.identity()),
    )
    records = read_table(spark, job.finish().path("topics"), "log_messages")
    key = decode_utf8("msg_key").alias("key")
    value = decode_utf8("msg_value").alias("value")
    return records.select("topic", key, value)


@query
def consume_log_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the decoded records of the shop's topics."""
    records = subscribe(spark, Shop(spark, data_dir).path("log_messages"), SHOP_TOPICS)
    return (
        archive_job(records, resolve_output_folder(spark, output))
        .finish()
        .read("archive")
    )


@query
def stream_interval_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the dashboard's input throughput per topic in 30-second intervals."""
    records = Shop(spark, data_dir).stream("log_messages")
    return (
        throughput_job(records, resolve_output_folder(spark, output))
        .finish()
        .read("throughput")
    )
