"""Jobs that aggregate requests by event time and emit each result once, when it is final.

Lateness is determined from a row's own timestamps, never from the batch it lands in. Input must be
ordered by `received_at`. This guarantees that on-time rows are never behind the watermark, and that
results do not depend on batch sizes or restarts.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import MICROS_PER_SECOND, seconds_between
from shoptrail.plans.actions import ALLOWED_DELAY
from shoptrail.sources.filesystem import FileSystem
from shoptrail.sources.scratch import materialize_with_metrics
from shoptrail.sources.store import StoredTable
from shoptrail.streaming.job import StreamJob

_MAX_TIMESTAMP = "9999-01-01 00:00:00Z"

# Per-batch callback: (closed windows, requests matching `wanted`, load ID) -> result rows.
Finalizer = Callable[[DataFrame, DataFrame, str], DataFrame]


def is_on_time() -> Column:
    """Check that a request has an event time and arrived within `ALLOWED_DELAY`; never null."""
    return coalesce(
        seconds_between("ts", "received_at").between(0, ALLOWED_DELAY), lit(False)
    )


class WindowedJob(StreamJob):
    """A job with one stateful query over the on-time events, exposed as `timely`.

    If input arrives out of order, a row only counts toward windows that are still open. Such rows
    are also written to `behind_watermark`, in the batch in which they arrive.
    """

    def __init__(self, events: DataFrame, output: str):
        super().__init__(events.sparkSession, output)
        self.timely = events.filter(is_on_time())
        self._events = events
        self._has_ended = False
        self._files = FileSystem(self.spark, output)
        self._end_marker = self.path("checkpoints/end_of_input")
        self._finished = self.path("checkpoints/finished.json")
        self._clock = self.path("checkpoints/newest_time.json")
        self._files.make_folder(self._end_marker)
        marker = self.spark.readStream.text(self._end_marker)
        self._end = marker.select(lit(_MAX_TIMESTAMP).cast("timestamp").alias("ts"))

    def with_watermark(
        self, df: DataFrame, delay_seconds: int = ALLOWED_DELAY
    ) -> DataFrame:
        """Add a watermark on `ts` that `finish` can advance past the last event.

        This uses a sentinel row that is null except for a far-future timestamp, so its own window
        never closes. Apply filters before calling this, or they would drop the sentinel too.
        """
        # Add one second because Spark also drops rows that fall exactly on the watermark.
        delay = f"{delay_seconds + 1} seconds"
        return df.unionByName(self._end, allowMissingColumns=True).withWatermark(
            "ts", delay
        )

    def has_started(self, name: str) -> bool:
        """Return whether the named query has ever run in this job's output folder."""
        return self._files.is_file(self.path(f"checkpoints/{name}/metadata"))

    def emit(
        self,
        name: str,
        windows: DataFrame,
        finalize: Finalizer | None = None,
        wanted: Column | None = None,
        late: str | None = None,
    ) -> None:
        """Append each batch's closed windows to a table, optionally transformed by `finalize`.

        `finalize` runs as a batch job, so it can use current lookups. It also receives the batch's
        on-time requests that match `wanted`. If `late` names a table, rows that are not on time are
        routed there without a second scan of the input.
        """
        table = self.side_table(name)
        behind_table = self.side_table("behind_watermark")
        late_table = self.side_table(late) if late else None
        is_closed = col("request").isNull()
        is_late = col("_late").eqNullSafe(True)
        event_micros = when(~is_late, unix_micros("request.ts"))
        flagged_events = (self._events if late else self.timely).withColumn(
            "_late", ~is_on_time()
        )
        requests = flagged_events.unionByName(
            self._end, allowMissingColumns=True
        ).select(
            struct(*self._events.columns).alias("request"),
            (lit(False if wanted is None else wanted) & ~is_late).alias("wanted"),
            "_late",
        )

        def write_batch(batch: DataFrame, load_id: str) -> None:
            prev_max_micros = lit(self._newest_before(load_id)).cast("long")
            observation = Observation()
            is_behind_watermark = (
                event_micros < prev_max_micros - ALLOWED_DELAY * MICROS_PER_SECOND
            )
            observed = batch.observe(
                observation,
                greatest(F.max(event_micros), prev_max_micros).alias("newest"),
                count_if(is_behind_watermark | is_late).alias("set_aside"),
            )
            # End of input flushes all open windows at once, so write them without a scratch copy.
            # The batch is recomputed below only if it also has late or behind-watermark rows.
            if self._has_ended and not finalize and not table.has_load(load_id):
                # Skip compaction: it runs outside the batch's session, unseen by the observation.
                uncompacted_table = StoredTable(self.spark, table.path)
                uncompacted_table.append(
                    observed.filter(is_closed).select("closed.*"), load_id
                )
                if not observation.get["set_aside"]:
                    self._note_newest(load_id, observation.get["newest"])
                    return

            staged, counts = materialize_with_metrics(
                observed.filter(
                    is_closed | col("wanted") | is_behind_watermark | is_late
                ),
                closed=count_if(is_closed),
                wanted=count_if("wanted"),
                behind=count_if(is_behind_watermark),
                late=count_if(is_late),
            )
            self._note_newest(load_id, observation.get["newest"])

            is_first_batch = not table.exists()
            if counts["behind"] or is_first_batch:
                behind_table.append(
                    staged.filter(is_behind_watermark).select("request.*"), load_id
                )
            if late_table and (counts["late"] or is_first_batch):
                late_table.append(staged.filter(is_late).select("request.*"), load_id)
            if counts["closed"] or counts["wanted"] or is_first_batch:
                results = staged.filter(is_closed).select("closed.*")
                if finalize:
                    results = finalize(
                        results, staged.filter("wanted").select("request.*"), load_id
                    )
                if counts["closed"] or is_first_batch:
                    table.append(
                        results if counts["closed"] else results.limit(0), load_id
                    )
            for job_table in self._tables.values():
                job_table.prune()

        closed_windows = windows.select(struct("*").alias("closed"))
        self.store_batches(
            table, closed_windows.unionByName(requests, True), write_batch
        )

    def finish(self) -> "WindowedJob":
        """Process a bounded input and close all open windows. They cannot be reopened."""
        self.catch_up(emit_due=False)
        self.spark.sql("SELECT 'end'").write.mode("append").text(self._end_marker)
        self._has_ended = True
        self.catch_up()
        self._files.write_json(self._finished, True)
        return self

    @contextmanager
    def running(
        self, emit_due: bool = True, **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        if self._files.is_file(self._finished):
            raise RuntimeError(
                f"the job in {self.output} is finished; use a new folder"
            )
        with super().running(emit_due, **trigger) as queries:
            yield queries

    def _newest_before(self, load_id: str) -> int | None:
        """Return the maximum event time of all earlier batches, even if this batch is a replay."""
        state = self._files.read_json(self._clock)
        return state and state["before" if state["load"] == load_id else "after"]

    def _note_newest(self, load_id: str, max_micros: int | None) -> None:
        state = {
            "load": load_id,
            "before": self._newest_before(load_id),
            "after": max_micros,
        }
        self._files.write_json(self._clock, state)
