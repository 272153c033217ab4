"""Sources and sinks for log line topics, backed by Kafka or a folder of Parquet files.

An address is either `kafka://host:port[,host:port...]` or a path. Kafka requires Spark's
`spark-sql-kafka-0-10` package on the classpath.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    from_json,
    lit,
    nullif,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.text import decode_utf8
from shoptrail.sources.filesystem import FileSystem, read_or_create_json
from shoptrail.sources.store import STREAM_LOAD_PREFIX, StoredTable
from shoptrail.sources.tables import read_table, stream_table

# Starting offset per topic and partition (`shard`), or -2 for the earliest. Partition IDs are
# strings, as in the Kafka source's `startingOffsets` JSON.
TopicOffsets = Mapping[str, Mapping[str, int]]
EARLIEST = "earliest"
LATEST = "latest"
OLDEST_OFFSET = -2

# The topic that web hosts publish to, and all topics with production traffic.
WEB_TOPIC = "shop_web"
SHOP_TOPICS = "shop_web,shop_app"

KAFKA_SCHEME = "kafka://"
_TOPIC_NAME = re.compile(r"[A-Za-z0-9._-]+")
_BROKER = re.compile(r"[^\s,]+:[0-9]+")


def parse_topics(topics: str) -> list[str]:
    """Parse a comma-separated topic list into distinct topic names."""
    names = topics.split(",")
    if not all(map(_TOPIC_NAME.fullmatch, names)):
        raise ValueError(f"expected topic names separated by commas, got {topics!r}")
    return list(dict.fromkeys(names))


def check_topic(topic: str) -> None:
    """Raise ValueError unless `topic` is a single valid topic name."""
    if not _TOPIC_NAME.fullmatch(topic):
        raise ValueError(f"expected one topic name, got {topic!r}")


def kafka_brokers(address: str) -> str | None:
    """Return the broker list of a Kafka address, or None for a path."""
    if not address:
        raise ValueError("the address of the topics is empty")
    if not address.startswith(KAFKA_SCHEME):
        return None
    brokers = address.removeprefix(KAFKA_SCHEME)
    if not all(map(_BROKER.fullmatch, brokers.split(","))):
        raise ValueError(
            f"expected {KAFKA_SCHEME}host:port[,host:port...], got {address!r}"
        )
    return brokers


def parse_start(text: str) -> str | TopicOffsets:
    """Parse starting offsets: `earliest`, `latest` or per-partition offsets as JSON."""
    if text in (EARLIEST, LATEST):
        return text
    try:
        return {
            topic: {
                str(int(partition)): int(offset)
                for partition, offset in offsets.items()
            }
            for topic, offsets in json.loads(text).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        example = '{"shop_web": {"0": 23}}'
        raise ValueError(
            f"expected {EARLIEST}, {LATEST} or JSON like {example}"
        ) from error


def is_at_or_after_offsets(start_offsets: TopicOffsets) -> Column:
    """Match records at or after their partition's offset. Unlisted partitions are read in full."""
    offset_map = from_json(
        lit(json.dumps(start_offsets)), "map<string,map<string,bigint>>"
    )
    min_offset = nullif(
        offset_map[col("topic")][col("shard").cast("string")], lit(OLDEST_OFFSET)
    )
    return coalesce(col("msg_offset") >= min_offset, lit(True))


def build_consumer_options(
    brokers: str,
    topics: str,
    batch_limit: int | None = None,
    start: str | TopicOffsets = EARLIEST,
) -> dict[str, str]:
    """Build Kafka source options that read from `start` and split large partitions across tasks."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": start if isinstance(start, str) else json.dumps(start),
        "maxRecordsPerPartition": "1000000",
    }
    if batch_limit is not None:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    return options


def build_producer_options(brokers: str) -> dict[str, str]:
    """Build Kafka sink options so that acknowledged records survive a broker failure."""
    return {
        "kafka.bootstrap.servers": brokers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def subscribe(
    spark: SparkSession,
    address: str,
    topics: str,
    batch_limit: int | None = None,
    start: str | TopicOffsets = EARLIEST,
    output: str | None = None,
) -> DataFrame:
    """Stream records from the given topics with the `log_messages` schema.

    `batch_limit` caps the micro-batch size: in records for Kafka, in files for a folder. `start` is
    `earliest`, `latest` or explicit offsets, which for Kafka must cover every partition. It applies
    only to the first run of the job writing to `output`; later runs resume from the checkpoint.
    """
    topic_names = parse_topics(topics)
    brokers = kafka_brokers(address)
    if brokers is not None:
        options = build_consumer_options(brokers, topics, batch_limit, start)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    file_name = col("_metadata.file_name")

    # Records published to a folder have no offsets, so `latest` means skipping its current files.
    def resolve_start() -> str | list[str] | TopicOffsets:
        if start != LATEST:
            return start
        return (
            read_table(spark, address, "log_messages")
            .agg(collect_set(file_name))
            .first()[0]
        )

    records = stream_table(spark, address, "log_messages", batch_limit)
    position = (
        read_or_create_json(spark, f"{output}/checkpoints/start.json", resolve_start)
        if output
        else resolve_start()
    )
    if position != EARLIEST:
        records = records.filter(
            ~file_name.isin(position)
            if isinstance(position, list)
            else is_at_or_after_offsets(position)
        )
    return records.filter(col("topic").isin(topic_names))


def create_topic_writer(
    lines: DataFrame, address: str, topic: str, publisher: str
) -> DataStreamWriter:
    """Create a writer that publishes a stream of lines to a topic readable by `subscribe`.

    Delivery to a folder is exactly-once for any number of jobs, each with its own `publisher` name.
    Delivery to Kafka is at-least-once: a batch may be duplicated if the job is killed mid-write.
    """
    records = to_kafka_records(lines, topic)
    brokers = kafka_brokers(address)
    if brokers is not None:
        return records.writeStream.format("kafka").options(
            **build_producer_options(brokers)
        )
    # Only a broker assigns partitions and offsets, so both are null for records in a folder.
    records_with_metadata = records.withColumns(
        {"partition": lit(None), "offset": lit(None), "timestamp": current_timestamp()}
    )
    fs = FileSystem(lines.sparkSession, address)
    fs.make_folder(address)
    outbox = StoredTable(lines.sparkSession, f"{address}/_outbox/{publisher}")

    # Stage each batch in an outbox hidden from readers. If the batch is replayed, the outbox
    # contains only the files that have not been published yet.
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        outbox.replace(batch_df, f"{STREAM_LOAD_PREFIX}{batch_id}")
        for file_path in fs.matching(f"{outbox.folders()[0]}/part-*"):
            fs.move(file_path, address)
        outbox.prune(keep_versions=1)

    return from_kafka_records(records_with_metadata).writeStream.foreachBatch(
        publish_batch
    )


def to_kafka_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each `line` to a record with a null key in the schema of Spark's Kafka sink."""
    check_topic(topic)
    return lines.select(
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `log_messages` schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("shard"),
        col("offset").cast("long").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("broker_ts"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's value into `line`, keeping its Kafka metadata and dropping the key."""
    line = decode_utf8("msg_value").alias("line")
    return records.select("topic", "shard", "msg_offset", "broker_ts", line)
