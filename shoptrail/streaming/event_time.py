"""Streaming jobs that aggregate requests by event time.

Every job is a streaming aggregation, so hot keys are partially aggregated before the shuffle.
Lookups are joined outside the aggregation: each batch re-reads them, filtered to its own keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    session_window,
    when,
    window,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import (
    MINUTE,
    time_bucket_index,
    plus_seconds,
    seconds_between,
)
from shoptrail.functions.urls import is_payment
from shoptrail.operators.joins import KeySet
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import (
    ALLOWED_DELAY,
    SESSION_GAP,
    get_goods_interactions,
    payments,
    searches,
)
from shoptrail.plans.dashboard.feeds import TOP_KEYWORDS
from shoptrail.plans.logs.parsing import FIELDS
from shoptrail.plans.lookups.current import with_city, with_price
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.windowed import WindowedJob, is_on_time

# Length of the windows that hold pending views, and how many windows a view waits for a payment.
VIEW_SLOT = 15 * MINUTE
SLOTS_TO_PAY = 2


def dedupe_job(events: DataFrame, output: str) -> StreamJob:
    """Append deduplicated on-time requests to `requests`, and late rows to `late_events`.

    A request is emitted once no more duplicates can arrive. `dropDuplicates` would emit it
    immediately, but would also shuffle every duplicate to the same task.
    """
    job = WindowedJob(events, output)
    requests = job.with_watermark(job.timely).groupBy(*FIELDS).count().drop("count")
    if job.has_started("late_events"):
        # Folders that already have a separate late-events query must resume from its checkpoint.
        job.emit("requests", requests)
        job.append_to("late_events", events.filter(~is_on_time()))
    else:
        job.emit("requests", requests, late="late_events")
    return job


def hourly_city_job(
    events: DataFrame, locations: Callable[[], DataFrame], output: str
) -> StreamJob:
    """Append final hourly metrics per city to `city_hours`, and late rows to `late_events`.

    IPs are geolocated when their window closes; counts for IPs with no city yet go to `unlocated`.
    Visitor counts are exact: state holds a row per hour, IP and user rather than a set per city.
    """
    job = WindowedJob(events, output)
    unlocated = job.side_table("unlocated")
    counts = (
        job.with_watermark(job.timely)
        .groupBy(window("ts", "1 hour"), "ip", "user_id")
        .agg(count("*").alias("events"), count_if(is_payment()).alias("payments"))
        .select(
            F.col("window.start").alias("hour_start"),
            "ip",
            "user_id",
            "events",
            "payments",
        )
    )

    def aggregate_by_city(closed: DataFrame, _: DataFrame, load_id: str) -> DataFrame:
        enriched = materialize(
            with_city(closed, KeySet.of(closed, "ip").narrow(locations(), "ip"))
        )
        unlocated.append(
            enriched.filter(F.col("city").isNull()).select(closed.columns), load_id
        )
        return (
            filter_not_null(enriched, "city")
            .groupBy("hour_start", "city")
            .agg(
                F.sum("events").alias("events"),
                count_distinct("user_id").alias("visitors"),
                F.sum("payments").alias("payments"),
            )
        )

    job.emit("city_hours", counts, aggregate_by_city)
    job.append_to("late_events", events.filter(~is_on_time()))
    return job


def sliding_searches_job(
    events: DataFrame, output: str, k: int = TOP_KEYWORDS
) -> StreamJob:
    """Append the top `k` keywords per one-hour window (15-minute slide) to `hot_searches`."""
    job = WindowedJob(events, output)
    counts = (
        job.with_watermark(searches(job.timely))
        .groupBy(window("ts", "1 hour", "15 minutes"), "keyword")
        .agg(count("*").alias("searches"))
        .select(F.col("window.start").alias("window_start"), "keyword", "searches")
    )

    # All counts for a window are emitted in the same batch, so ranking per batch is safe.
    def rank_keywords(closed: DataFrame, *_: object) -> DataFrame:
        top_keywords = top_k_per_group(
            closed, ["window_start"], k, ["searches", "keyword"]
        )
        return top_keywords.select("window_start", "rank", "keyword", "searches")

    job.emit("hot_searches", counts, rank_keywords)
    return job


def session_spend_job(
    events: DataFrame, goods: Callable[[], DataFrame], output: str
) -> StreamJob:
    """Append each session to `sessions` once its user has been idle for `SESSION_GAP`.

    Payments are priced on arrival. Running totals are stored in `open_spend` per user and
    `SESSION_GAP`-sized time bucket; a user's sessions are too far apart to share a bucket.
    """
    job = WindowedJob(events, output)
    job.settings[
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    ] = "true"
    open_spend = job.side_table("open_spend")
    sessions = (
        job.with_watermark(filter_not_null(job.timely, "user_id"))
        .groupBy("user_id", session_window("ts", f"{SESSION_GAP} seconds"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("events"),
            count_if(is_payment()).alias("payments"),
        )
        .drop("session_window")
    )

    def attribute_spend(
        closed: DataFrame, payment_events: DataFrame, load_id: str
    ) -> DataFrame:
        period = time_bucket_index("ts", SESSION_GAP).alias("period")
        purchases = payments(payment_events).select("user_id", period, "goods_id")
        prices = KeySet.of(purchases, "goods_id").narrow(goods(), "goods_id")
        amounts = with_price(purchases, prices).selectExpr(
            "user_id", "period", "price AS amount"
        )
        # Skip this load's own commit so that a replayed batch starts from the same totals.
        if prior_commits := [
            commit for commit in open_spend.history() if commit.load != load_id
        ]:
            amounts = amounts.union(open_spend.read_commit(prior_commits[-1]))
        totals = amounts.groupBy("user_id", "period").agg(
            total("amount").alias("amount")
        )
        period_spend = materialize(totals)

        bounds = (
            time_bucket_index(col, SESSION_GAP)
            for col in ("session_start", "session_end")
        )
        periods = closed.withColumn("period", explode(sequence(*bounds)))
        open_spend.replace(
            period_spend.join(periods, ["user_id", "period"], "left_anti"), load_id
        )
        session_spend = periods.join(period_spend, ["user_id", "period"], "left")
        return session_spend.groupBy(closed.columns).agg(
            total("amount").alias("amount")
        )

    job.emit(
        "sessions",
        sessions,
        attribute_spend,
        wanted=is_payment() & F.col("user_id").isNotNull(),
    )
    return job


def abandoned_views_job(events: DataFrame, output: str) -> StreamJob:
    """Append views that the user did not pay for within 30 minutes to `abandoned_views`.

    To avoid joining views to payments, each payment is replicated into the preceding windows. Two
    timestamps then resolve every view in a window: its last payment and the first payment after it.
    """
    job = WindowedJob(events, output)
    is_paid = F.col("paid")
    event_ts = F.col("moment")
    slots_back = F.col("slots_back")
    slot_offsets = sequence(lit(0), when(is_paid, SLOTS_TO_PAY).otherwise(0))
    interactions = (
        get_goods_interactions(filter_not_null(job.timely, "user_id"))
        .select("user_id", "goods_id", is_paid, F.col("ts").alias("moment"))
        .withColumn("slots_back", explode(slot_offsets))
        .withColumn("ts", plus_seconds(event_ts, -VIEW_SLOT * slots_back))
    )
    payment_timeout = SLOTS_TO_PAY * VIEW_SLOT
    views = (
        job.with_watermark(interactions, ALLOWED_DELAY + payment_timeout)
        .groupBy(window("ts", f"{VIEW_SLOT} seconds"), "user_id", "goods_id")
        .agg(
            collect_set(when(~is_paid, event_ts)).alias("view_times"),
            F.max(when(is_paid & (slots_back == 0), event_ts)).alias("last_payment"),
            F.min(when(slots_back > 0, event_ts)).alias("next_payment"),
        )
        .withColumn("view_ts", explode("view_times"))
    )
    is_converted = (F.col("last_payment") >= F.col("view_ts")) | (
        seconds_between("view_ts", "next_payment") <= payment_timeout
    )
    abandoned = views.filter(~is_converted.eqNullSafe(True))
    job.emit("abandoned_views", abandoned.select("user_id", "goods_id", "view_ts"))
    return job


def _run_to_completion(
    shop: Shop, build_job: Callable[..., StreamJob], *args: object
) -> StreamJob:
    """Run a job over all stored events, sizing a new job's state partition count to the input."""
    with sized_tasks(shop.events()):
        return build_job(shop.stream("access_events"), *args).finish()


@query
def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events that were redelivered by log shipping."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return _run_to_completion(shop, dedupe_job, output).read("requests")


@query
def stream_hourly_city_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append final hourly activity metrics per city, routing late rows to a separate table."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return _run_to_completion(shop, hourly_city_job, shop.locations, output).read(
        "city_hours"
    )


@query
def stream_hot_searches_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top seven search keywords of the past hour, every 15 minutes."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return _run_to_completion(shop, sliding_searches_job, output).read("hot_searches")


@query
def stream_session_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each session with its total spend after 30 minutes of inactivity."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return _run_to_completion(shop, session_spend_job, shop.goods, output).read(
        "sessions"
    )


@query
def stream_abandoned_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit product views with no payment within 30 minutes, for sending reminders."""
    shop = Shop(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return _run_to_completion(shop, abandoned_views_job, output).read("abandoned_views")
