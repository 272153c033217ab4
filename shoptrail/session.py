"""Spark session creation and tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so the jobs also run on any other session. Streaming and
# iterative jobs plan and compile many small queries; most startup settings reduce that overhead.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark measures task input in compressed bytes. Request data compresses 10x or more, and each sort
# or aggregate in a stage holds its own copy, so the default limits allow multi-gigabyte tasks.
ROWS_PER_TASK = 250_000
MAX_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
}

# More tasks per stage than this strain the scheduler, so beyond this limit task size grows instead.
MAX_TASKS = 20_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit override the recommended settings."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=builder_settings)
        .getOrCreate()
    )
    for key, value in (RECOMMENDED_SETTINGS | get_local_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, unless already set."""
    key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(key, None) is None:
        return {key: str(spark.sparkContext.defaultParallelism)}
    return {}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the number of tasks with the size of `rows` to keep each task small.

    This triggers a count, so pass a DataFrame that is cheap to count. It only affects work executed
    inside the block, and keeps any session settings that already produce smaller tasks.
    """
    spark = rows.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    required_tasks = rows.count() // ROWS_PER_TASK + 1
    scale = required_tasks // MAX_TASKS + 1
    num_tasks = min(required_tasks, MAX_TASKS)
    settings = {
        name: str(max_bytes * scale)
        for name, max_bytes in MAX_BYTES_PER_TASK.items()
        if parse_bytes(spark.conf.get(name)) > max_bytes * scale
    }
    if num_tasks > int(
        get_local_settings(spark).get(partitions_key) or spark.conf.get(partitions_key)
    ):
        settings[partitions_key] = str(num_tasks)
    with session_settings(spark, settings):
        yield
