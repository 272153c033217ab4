"""Sessionization, purchase funnels and paths to payment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.times import time_bucket_index, seconds_between, utc_day
from shoptrail.functions.urls import action_kind, is_payment, is_search
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import slice_by_time, with_neighbours
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import (
    SESSION_GAP,
    deduplicate_steps,
    get_goods_interactions,
)
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, a sequence of a user's requests at most `gap_seconds` apart.

    A session cannot split inside a time bucket as wide as the gap, so requests are pre-aggregated
    by bucket. The window then processes one row per bucket, however active the user is.
    """
    request = struct("ts", "action_url")
    buckets = (
        filter_not_null(events, "user_id", "ts", "action_url")
        .groupBy("user_id", time_bucket_index("ts", gap_seconds).alias("period"))
        .agg(
            F.min(request).alias("first"),
            F.max(request).alias("last"),
            count("*").alias("events"),
            count_if(is_search()).alias("searches"),
            count_if(is_payment()).alias("payments"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    return (
        buckets.withColumn(
            "idle", seconds_between(lag("last.ts").over(user_window), "first.ts")
        )
        .withColumn("session", count_if(col("idle") > gap_seconds).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first")["ts"].alias("session_start"),
            F.max("last")["ts"].alias("session_end"),
            *(F.sum(name).alias(name) for name in ("events", "searches", "payments")),
            F.min("first")["action_url"].alias("entry_url"),
            F.max("last")["action_url"].alias("exit_url"),
        )
        .drop("session")
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count users per UTC day who visited, searched, then viewed goods, then paid for those goods."""
    dated_events = filter_not_null(events, "user_id", "ts").withColumn(
        "event_day", utc_day("ts")
    )
    ts, is_paid = col("ts"), col("paid")
    first_search = F.min(when(is_search(), ts)).alias("first_search")
    user_days = materialize(
        dated_events.groupBy("user_id", "event_day").agg(first_search)
    )
    upper_funnel = user_days.groupBy("event_day").agg(
        count("*").alias("visitors"), count("first_search").alias("searched")
    )
    interactions = (
        balanced_join(
            get_goods_interactions(dated_events), user_days, ["user_id", "event_day"]
        )
        .filter(ts >= col("first_search"))
        .groupBy("event_day", "user_id", "goods_id")
        .agg(
            F.min(when(~is_paid, ts)).alias("first_view"),
            F.max(when(is_paid, ts)).alias("last_pay"),
        )
    )
    lower_funnel = (
        filter_not_null(interactions, "first_view")
        .groupBy("event_day", "user_id")
        .agg(bool_or(col("last_pay") >= col("first_view")).alias("bought"))
        .groupBy("event_day")
        .agg(count("*").alias("viewed"), count_if("bought").alias("paid"))
    )
    return upper_funnel.join(lower_funnel, "event_day", "left").fillna(0)


def count_paths(
    events: DataFrame, depth: int = 3, lookback_seconds: int = SESSION_GAP
) -> DataFrame:
    """Count payments by the action kinds of up to `depth` prior requests in `lookback_seconds`."""
    # Duplicates after the first `depth` all have the same path, so one weighted row covers them.
    max_copies = depth + 1
    weight = when(col("copy") == max_copies, col("copies") - depth).otherwise(1)
    steps = (
        deduplicate_steps(events, "action_url")
        .withColumn("copy", explode(sequence(lit(1), least("copies", lit(max_copies)))))
        .withColumn("kind", action_kind())
    )
    lag_offsets = {f"back_{n}": -n for n in range(depth, 0, -1)}
    sliced = slice_by_time(steps, "ts")
    order_cols = ["ts", "action_url", "copy"]
    lagged_steps = with_neighbours(
        sliced, ["user_id"], order_cols, ["ts", "kind"], **lag_offsets
    )
    recent_kinds = (
        when(seconds_between(step["ts"], "ts") <= lookback_seconds, step["kind"])
        for step in map(col, lag_offsets)
    )
    paths = (
        lagged_steps.filter(col("kind") == "pay")
        .groupBy(concat_ws(">", *recent_kinds, "kind").alias("path"))
        .agg(F.sum(weight).alias("payments"), count_distinct("user_id").alias("buyers"))
    )
    # Five action kinds yield only a few hundred paths, so an unpartitioned window is safe.
    total_payments = F.sum("payments").over(Window.partitionBy())
    return paths.withColumn("share", col("payments") / total_payments)


@query
def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's requests into sessions and summarize each session."""
    return sessionize(Shop(spark, data_dir).events())


@query
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily user funnel from search to goods page to payment."""
    return compute_funnel(Shop(spark, data_dir).events())


@query
def paths_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences of actions that lead up to payments."""
    return count_paths(Shop(spark, data_dir).events())
