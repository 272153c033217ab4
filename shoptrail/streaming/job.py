"""Run a job's streaming queries indefinitely, until caught up, or to the end of a bounded input."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import get_local_settings, session_settings
from shoptrail.sources.filesystem import read_or_create_json
from shoptrail.sources.scratch import short_lived_scratch
from shoptrail.sources.store import STREAM_LOAD_PREFIX, StoredTable

DEFAULT_INTERVAL = "30 seconds"

# Tables that are written on every batch compact their pending changes after this many batches.
BATCHES_PER_REWRITE = 20

_POLL_SECONDS = 5
_START_LOCK = threading.Lock()


class StreamJob:
    """A group of streaming queries whose tables and checkpoints share one `output` folder.

    Rebuilding the same job on the same folder resumes it from its checkpoints.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.settings = get_local_settings(spark)
        self._writers: dict[str, DataStreamWriter] = {}
        self._schemas: dict[str, StructType] = {}
        self._tables: dict[str, StoredTable] = {}
        self._creators: list[Callable[[], None]] = []

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def identity(self) -> str:
        """Return a unique job ID that is stable for the lifetime of the job's checkpoints."""
        return read_or_create_json(
            self.spark, self.path("checkpoints/job.json"), lambda: uuid.uuid4().hex
        )

    def side_table(self, name: str) -> StoredTable:
        """Get or register a side output table for the job's batches to append to."""
        table = StoredTable(
            self.spark, self.path(name), max_pending=BATCHES_PER_REWRITE
        )
        return self._tables.setdefault(name, table)

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Register a query with its own checkpoint location."""
        self._writers[name] = writer.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )

    def append_to(
        self, name: str, stream: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append a stream to a Parquet table; Spark's file sink commits each batch exactly once."""
        writer = stream.writeStream.format("parquet").option("path", self.path(name))
        self.add(name, writer.partitionBy(partition_by) if partition_by else writer)
        self._schemas[name] = stream.schema

    def store_batches(
        self,
        table: StoredTable,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Maintain a stored table by calling `write_batch` with each batch and its load ID.

        After a crash, Spark replays the last batch with the same load ID, which lets the table
        detect the replay. A stateful stream's batch must still be evaluated exactly once, since
        evaluating it is what commits the state; `write_batch` should materialize it first.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                write_batch(batch, f"{STREAM_LOAD_PREFIX}{batch_id}")
            table.prune()

        def create_if_absent() -> None:
            if not table.exists():
                on_batch(self.spark.createDataFrame([], stream.schema), -1)

        name = table.path.rpartition("/")[2]
        self.add(name, stream.writeStream.foreachBatch(on_batch))
        self._tables[name] = table
        self._creators.append(create_if_absent)

    def read(self, name: str) -> DataFrame:
        """Read the rows committed so far to one of the job's tables."""
        if name in self._tables:
            return self._tables[name].read()
        schema = self._schemas[name]
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def run(self, interval: str = DEFAULT_INTERVAL) -> None:
        """Process new input at every interval, until the process is stopped or a query fails."""
        self._create_tables()
        with self.running(processingTime=interval) as queries:
            while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
                _check_no_dropped_rows(queries)

    def catch_up(self, emit_due: bool = True) -> "StreamJob":
        """Process all available input, then stop. Open windows stay in state for the next run.

        If `emit_due` is False, windows completed by the last input batch are deferred as well.
        """
        with self.running(emit_due, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
            _check_no_dropped_rows(queries)
        self._create_tables()
        return self

    def finish(self) -> "StreamJob":
        """Process a bounded input to completion."""
        return self.catch_up()

    @contextmanager
    def running(
        self, emit_due: bool = True, **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        """Start all queries with the given trigger, and stop them on exit."""
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(emit_due)}
        queries = []
        try:
            # Each query snapshots the session config when it starts.
            with _START_LOCK, session_settings(self.spark, settings | self.settings):
                for writer in self._writers.values():
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _create_tables(self) -> None:
        """Initialize missing tables with an empty batch, so that readers always find a table."""
        for create_if_absent in self._creators:
            create_if_absent()


def _check_no_dropped_rows(queries: list[StreamingQuery]) -> None:
    """Raise if any rows were dropped by the watermark, which Spark otherwise does silently."""
    for query in queries:
        operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if any(op.numRowsDroppedByWatermark for op in operators):
            raise RuntimeError(
                "rows came after their windows had closed, as the input is not in order of "
                "received_at; they are kept in the table behind_watermark"
            )
