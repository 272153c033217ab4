"""Schemas and readers for the shop's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail.sources.filesystem import FileSystem

SCHEMAS = {
    "access_events": (
        "user_id string, ip string, ts timestamp, action_url string, received_at timestamp"
    ),
    "access_log": "line_id bigint, web_host string, log_file string, line string",
    "fleet_log": "line_id bigint, web_host string, log_file string, line string",
    "log_messages": (
        "topic string, shard bigint, msg_offset bigint, msg_key binary, msg_value binary, "
        "broker_ts timestamp"
    ),
    "replay_actions": (
        "action_id bigint, user_id string, ip string, ts timestamp, action_kind string, "
        "argument string"
    ),
    "goods_prices": "write_id bigint, goods_id string, price string, written_at timestamp",
    "user_profiles": "write_id bigint, user_id string, sex string, written_at timestamp",
    "location_docs": "fetch_id bigint, ip string, body string, fetched_at timestamp",
    "ip_list": "line_id bigint, line string",
    "keyword_list": "line_id bigint, keyword string",
    "stored_counters": "metric string, entry string, total string, lng string, lat string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<name>.parquet`, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the schema declared for the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "1000000d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet data as a stream, oldest file first, with the named table's schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    if FileSystem(spark, path).is_file(path):
        # The file source rejects a single file's path but accepts a glob that matches it.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)
