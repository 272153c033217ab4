"""Restate daily totals for late-arriving events, keeping a full revision history.

A *load* is all events received on one UTC day. There are three tables: `day_visitors` (users
already counted for each day), `daily_totals` (the latest totals per day) and `revisions` (every
published revision). `revisions` is written last and is the source of truth for completed loads.
The other two writes are idempotent, so the next run recovers from an interruption at any point.
Each write contains only the affected days.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, max_by, struct

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import utc_day, utc_midnight
from shoptrail.functions.urls import is_payment
from shoptrail.operators.joins import latest_per_key
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from shoptrail.sources.store import KeyedTable, StoredTable

# A day's event count only increases, so it can serve as the version column.
_latest_revisions = partial(latest_per_key, key="event_day", version="events")
_RUNS_PER_MERGE = 30
_RUNNING = ("revision", "events", "payments", "visitors")


class DailyTotalsStore:
    """Manages the `day_visitors`, `daily_totals` and `revisions` tables in an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.visitors = StoredTable(
            spark, f"{output}/day_visitors", partition_by="event_day"
        )
        make_table = partial(KeyedTable, spark, max_pending=_RUNS_PER_MERGE)
        self.totals = make_table(f"{output}/daily_totals", combine=_latest_revisions)
        self.revisions = make_table(
            f"{output}/revisions", combine=_get_latest_daily_revisions
        )

    def last_load(self) -> date | None:
        """Return the date of the latest completed load, if any."""
        if not self.revisions.exists():
            return None
        return self.revisions.read().agg(F.max("load_day")).first()[0]

    def apply_loads(self, events: DataFrame, before: date | None = None) -> None:
        """Apply the pending loads in `events`, optionally only those received `before` a date.

        The latest load may have been applied while its day was still incomplete. If it has new
        rows, it is reprocessed and its revisions are reissued. A backlog is processed in one pass
        and produces the same revisions as daily runs would.
        """
        watermark = self.last_load()
        if watermark is not None and self._has_grown(watermark, events):
            watermark -= timedelta(days=1)
        dated = filter_not_null(events, "ts").withColumns(
            {"event_day": utc_day("ts"), "load_day": utc_day("received_at")}
        )
        if watermark is not None:
            dated = dated.filter(
                col("received_at") >= utc_midnight(watermark + timedelta(days=1))
            )
        if before is not None:
            dated = dated.filter(col("received_at") < utc_midnight(before))
        per_user, metrics = materialize_with_metrics(
            dated.groupBy("event_day", "load_day", "user_id").agg(
                count("*").alias("events"), count_if(is_payment()).alias("payments")
            ),
            days=collect_set(col("event_day").cast("string")),
        )
        affected_days = [date.fromisoformat(day) for day in metrics["days"]]
        if not affected_days and self.revisions.exists():
            return

        new_visitors = filter_not_null(per_user, "user_id").groupBy(
            "event_day", "user_id"
        )
        new_visitors = new_visitors.agg(F.min("load_day").alias("load_day"))
        prior_totals = None
        if watermark is not None:
            prior_filter = col("event_day").isin(affected_days) & (
                col("load_day") <= watermark
            )
            known_visitors = self.visitors.read().filter(prior_filter)
            new_visitors = new_visitors.join(
                known_visitors, ["event_day", "user_id"], "left_anti"
            )
            prior_totals = _latest_revisions(self.revisions.read().filter(prior_filter))
        revisions = materialize(
            _compute_revisions(per_user, new_visitors, prior_totals)
        )

        self.visitors.append(new_visitors.hint("rebalance", "event_day"))
        self.totals.upsert(_latest_revisions(revisions))
        self.revisions.upsert(revisions)

    def _has_grown(self, load_day: date, events: DataFrame) -> bool:
        received_at = col("received_at")
        next_day = load_day + timedelta(days=1)
        in_load = (received_at >= utc_midnight(load_day)) & (
            received_at < utc_midnight(next_day)
        )
        applied = self.revisions.read().agg(
            total("added_events", col("load_day") == load_day)
        )
        return (
            filter_not_null(events, "ts").filter(in_load).count() > applied.first()[0]
        )


def _get_latest_daily_revisions(revisions: DataFrame) -> DataFrame:
    latest = max_by(struct("*"), "events").alias("latest")
    return revisions.groupBy("event_day", "load_day").agg(latest).select("latest.*")


def _compute_revisions(
    per_user: DataFrame, new_visitors: DataFrame, prior_totals: DataFrame | None
) -> DataFrame:
    """Compute running totals per event day by adding deltas to its prior totals in load order."""
    deltas = (
        per_user.unionByName(
            new_visitors.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy("event_day", "load_day")
        .agg(
            lit(1).alias("revision"),
            F.sum("events").alias("added_events"),
            F.sum("events").alias("events"),
            F.sum("payments").alias("payments"),
            count("is_new").alias("visitors"),
        )
    )
    if prior_totals is not None:
        deltas = deltas.unionByName(
            prior_totals.drop("added_events"), allowMissingColumns=True
        )
    window = Window.partitionBy("event_day").orderBy("load_day")
    running = deltas.withColumns({name: F.sum(name).over(window) for name in _RUNNING})
    return filter_not_null(running, "added_events").withColumn(
        "revision", col("revision").cast("int")
    )


@query
def restate_late_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Apply pending loads to the stored daily totals and return the full revision history."""
    store = DailyTotalsStore(spark, resolve_output_folder(spark, output))
    store.apply_loads(Shop(spark, data_dir).events(), before=as_of)
    return store.revisions.read()
