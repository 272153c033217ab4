"""Alerts for accounts with suspiciously frequent payments.

Payments are buffered in Spark's state store, in sliding windows of twice `ALERT_WINDOW`, until the
watermark closes a window. Each timestamp in its second half can then be evaluated from that window
alone, so even a single account's payments are distributed across tasks. Alert cooldowns are tracked
in a small table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)

from shoptrail.catalog import query
from shoptrail.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, plus_seconds
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import payments
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.store import KeyedTable
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.windowed import WindowedJob

ALERT_WINDOW = 5 * MINUTE
MIN_PAYMENTS = 5
ALERT_COOLDOWN = HOUR


def payment_alerts_job(events: DataFrame, output: str) -> StreamJob:
    """Build a job that appends to `alerts` when an account has `MIN_PAYMENTS` in `ALERT_WINDOW`.

    Each account triggers at most one alert per `ALERT_COOLDOWN`.
    """
    job = WindowedJob(events, output)
    cooldowns = KeyedTable(job.spark, job.path("pauses"), combine=_get_active_cooldowns)
    windows = (
        job.with_watermark(payments(filter_not_null(job.timely, "user_id")))
        .groupBy(
            window("ts", f"{2 * ALERT_WINDOW} seconds", f"{ALERT_WINDOW} seconds"),
            "user_id",
            "goods_id",
            unix_micros("ts").alias("micros"),
        )
        .count()
    )

    def detect_alerts(
        closed_windows: DataFrame, _: DataFrame, load_id: str
    ) -> DataFrame:
        # Exclude this batch's own commit so that a replay starts from the same cooldown state.
        prior_commits = [
            commit for commit in cooldowns.history() if commit.load != load_id
        ]
        active_cooldowns = (
            cooldowns.read_commit(prior_commits[-1]) if prior_commits else None
        )
        alerts = materialize(
            _apply_cooldown(_find_payment_bursts(closed_windows), active_cooldowns)
        )
        cooldowns.upsert(_get_active_cooldowns(alerts), load_id)
        cooldowns.prune()
        return alerts

    job.emit("alerts", windows, detect_alerts)
    return job


def _find_payment_bursts(windows: DataFrame) -> DataFrame:
    """Return payment timestamps that meet the threshold, with rolling `payments` and `goods` counts.

    A payment increments the rolling count at its timestamp and decrements it `ALERT_WINDOW` later.
    The distinct goods count changes with it, unless another payment for the same `goods_id` is in
    the rolling window at that time.
    """
    window_micros = ALERT_WINDOW * MICROS_PER_SECOND
    micros = col("micros")
    count = col("count")
    goods_window = Window.partitionBy("user_id", "window", "goods_id").orderBy("micros")
    running_window = Window.partitionBy("user_id", "window").orderBy("micros")

    def build_delta(timestamp: Column, sign: int, gap_col: str) -> Column:
        is_distinct = coalesce(col(gap_col) >= window_micros, lit(True)).cast("int")
        payment_delta = sign * count
        goods_delta = sign * is_distinct
        return struct(
            timestamp.alias("micros"),
            payment_delta.alias("paid"),
            goods_delta.alias("new"),
        )

    deltas = array(
        build_delta(micros, 1, "since"),
        build_delta(micros + window_micros, -1, "until"),
    )
    in_second_half = (micros - unix_micros("window.start")) >= window_micros
    return (
        windows.repartition("user_id", "window")
        .withColumn("since", micros - lag(micros).over(goods_window))
        .withColumn("until", lead(micros).over(goods_window) - micros)
        .select("user_id", "window", inline(deltas))
        .withColumns(
            {
                "payments": F.sum("paid").over(running_window),
                "goods": F.sum("new").over(running_window),
            }
        )
        .filter((col("paid") > 0) & in_second_half & (col("payments") >= MIN_PAYMENTS))
        .select(
            "user_id", timestamp_micros(micros).alias("alert_ts"), "payments", "goods"
        )
    )


def _apply_cooldown(candidates: DataFrame, cooldowns: DataFrame | None) -> DataFrame:
    """Scan each user's candidate alerts in time order, suppressing those within a cooldown.

    Only advancing from one alert to the next is sequential, and that step is vectorized across all
    users in an Arrow batch. An active cooldown sorts first, as an alert with null counts.
    """
    cooldown_micros = ALERT_COOLDOWN * MICROS_PER_SECOND
    candidates = candidates.distinct()
    if cooldowns is not None:
        candidates = candidates.unionByName(cooldowns, allowMissingColumns=True)

    def throttle_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooldown_user, cooldown_end = None, 0
        for batch in filter(len, batches):
            user_codes = (
                batch["user_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            times = batch["alert_ts"].cast(pa.int64()).to_numpy()
            unique_times = np.unique(times)
            sort_keys = user_codes << 32 | np.searchsorted(unique_times, times)
            expiry_keys = user_codes << 32 | np.searchsorted(
                unique_times, times + cooldown_micros
            )
            next_idx = np.searchsorted(sort_keys, expiry_keys)

            is_eligible = (
                (user_codes > 0)
                | (times >= cooldown_end)
                | (batch["user_id"][0] != cooldown_user)
            )
            eligible_idx = np.flatnonzero(is_eligible)
            is_alert = np.zeros(len(batch), bool)
            alert_idx = eligible_idx[
                np.unique(user_codes[eligible_idx], return_index=True)[1]
            ]
            while len(alert_idx):
                is_alert[alert_idx] = True
                alert_idx = alert_idx[next_idx[alert_idx] < len(batch)]
                alert_idx = next_idx[alert_idx][
                    user_codes[next_idx[alert_idx]] == user_codes[alert_idx]
                ]
            if is_alert.any():
                last_idx = np.flatnonzero(is_alert)[-1]
                cooldown_user = batch["user_id"][last_idx]
                cooldown_end = times[last_idx] + cooldown_micros
            yield batch.filter(is_alert)

    sorted_df = candidates.repartition("user_id").sortWithinPartitions(
        "user_id", "alert_ts"
    )
    return filter_not_null(
        sorted_df.mapInArrow(throttle_alerts, sorted_df.schema), "payments"
    )


def _get_active_cooldowns(alerts: DataFrame) -> DataFrame:
    """Return each user's latest alert if its cooldown is active as of the newest alert overall."""
    cutoff_ts = alerts.agg(plus_seconds(F.max("alert_ts"), -ALERT_COOLDOWN)).scalar()
    latest_alerts = alerts.groupBy("user_id").agg(F.max("alert_ts").alias("alert_ts"))
    return latest_alerts.filter(col("alert_ts") > cutoff_ts)


@query
def stream_payment_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when an account pays five times within five minutes, at most once an hour."""
    events = Shop(spark, data_dir).stream("access_events")
    return (
        payment_alerts_job(events, resolve_output_folder(spark, output))
        .finish()
        .read("alerts")
    )
