"""Data quality checks for missing, rejected and late records between web hosts and dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    is_valid_timestamp,
    period_start,
    plus_seconds,
    seconds_between,
    utc_day,
)
from shoptrail.functions.urls import paid_goods_id
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import (
    SLICE_COLUMN,
    slice_by_time,
    with_neighbours,
    with_running_sums,
)
from shoptrail.operators.reshape import filter_not_null, stack_columns, union_with_label
from shoptrail.plans.actions import ALLOWED_DELAY
from shoptrail.plans.logs.parsing import is_valid_line, get_line_field, parse_lines
from shoptrail.plans.lookups.current import Lookups
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize_with_metrics

# Offsets are unique within a shard, so this is also the maximum row count per slice.
OFFSETS_PER_SLICE = 16_384

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
DELAY_ACCURACY = 2_000


def audit_log_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Count valid lines, rejected lines, and lookup misses among valid lines for each log file."""
    lookup_keys = stack_columns(
        "lookup",
        "key",
        city=get_line_field("ip"),
        sex=get_line_field("user_id"),
        price=paid_goods_id(get_line_field("action_url")),
        none=when(~is_valid_line(), ""),
    )
    # Pre-aggregate by file and key so that a hot key is joined only once per file.
    key_counts = (
        lines.select(
            "web_host", "log_file", is_valid_line().alias("is_valid"), lookup_keys
        )
        .filter(col("key").isNotNull() & (col("is_valid") | (col("lookup") == "none")))
        .groupBy("web_host", "log_file", "lookup", "key")
        .count()
    )
    known_keys = union_with_label(
        "lookup",
        city=filter_not_null(lookups.locations, "city").selectExpr("ip AS key"),
        sex=filter_not_null(lookups.users, "sex_bucket").selectExpr("user_id AS key"),
        price=lookups.goods.selectExpr("goods_id AS key"),
    ).withColumn("is_known", lit(True))

    def count_lines(lookup: str, *match_flags: bool) -> Column:
        match_filter = col("is_known").isNotNull().isin(*match_flags)
        return total("count", (col("lookup") == lookup) & match_filter)

    by_file = balanced_join(key_counts, known_keys, ["key", "lookup"], "left").groupBy(
        "web_host", "log_file"
    )
    return by_file.agg(
        count_lines("city", True, False).alias("valid"),
        count_lines("none", False).alias("rejected"),
        count_lines("city", True).alias("with_city"),
        count_lines("city", False).alias("without_city"),
        count_lines("sex", True).alias("with_sex"),
        count_lines("sex", False).alias("without_sex"),
        count_lines("price", True, False).alias("payments"),
        count_lines("price", False).alias("unpriced"),
    )


def find_offset_gaps(
    records: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records in a shard."""
    offset = col("msg_offset")
    next_record = col("following")
    sliced = records.withColumn(SLICE_COLUMN, floor(offset / offsets_per_slice))
    paired = with_neighbours(
        sliced,
        ["topic", "shard"],
        ["msg_offset"],
        ["msg_offset", "broker_ts"],
        following=1,
    )
    gap_size = next_record["msg_offset"] - offset - 1
    return paired.filter(gap_size > 0).select(
        "topic",
        "shard",
        (offset + 1).alias("first_missing"),
        (next_record["msg_offset"] - 1).alias("last_missing"),
        gap_size.alias("missing"),
        col("broker_ts").alias("before_ts"),
        next_record["broker_ts"].alias("after_ts"),
    )


def find_outages(events: DataFrame, min_expected: float = 30) -> DataFrame:
    """Find minute ranges where a host logged nothing but at least `min_expected` lines were expected.

    `expected_lines` is estimated from the other hosts' traffic and this host's overall ratio to it,
    so low overnight traffic and shop closures are not flagged. `silent_until` is null if the host
    never recovered. Time before a host's first line and timestamps from a reset clock are ignored.
    """
    minute = period_start("ts", MINUTE).alias("minute")
    line_count = col("count")
    counts, metrics = materialize_with_metrics(
        events.filter(is_valid_timestamp("ts")).groupBy("web_host", minute).count(),
        whole=total(line_count),
    )
    running_totals = with_running_sums(
        slice_by_time(counts, "minute", HOUR), [], ["minute"], until=line_count
    )
    minute_total = F.sum(line_count).over(Window.partitionBy(SLICE_COLUMN, "minute"))
    # Each host partition has at most one row per minute.
    host_window = Window.partitionBy("web_host")
    ordered_window = host_window.orderBy("minute")
    host_total = F.sum(line_count).over(host_window)
    other_lines = lead("before", default=metrics["whole"]).over(ordered_window) - col(
        "until"
    )
    gaps = running_totals.withColumn("before", col("until") - minute_total).select(
        "web_host",
        plus_seconds("minute", MINUTE).alias("silent_from"),
        lead("minute").over(ordered_window).alias("silent_until"),
        other_lines.alias("other_lines"),
        (other_lines * try_divide(host_total, metrics["whole"] - host_total)).alias(
            "expected_lines"
        ),
    )
    return gaps.filter(col("expected_lines") >= min_expected)


def estimate_delays(events: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate delay quantiles, in seconds, per arrival day."""
    delay = seconds_between("ts", "received_at")
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], DELAY_ACCURACY)
    return (
        events.filter(col("ts").isNotNull())
        .groupBy(utc_day("received_at").alias("arrival_day"))
        .agg(
            count("*").alias("events"),
            count_if(delay > ALLOWED_DELAY).alias("late_events"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
        )
    )


@query
def reconcile_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per log file: valid lines, rejected lines and lookup misses."""
    shop = Shop(spark, data_dir)
    return audit_log_lines(shop.table("access_log"), shop.lookups())


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the message topics."""
    return find_offset_gaps(Shop(spark, data_dir).table("log_messages"))


@query
def silent_log_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages where a fleet host stopped logging while the others remained active."""
    return find_outages(parse_lines(Shop(spark, data_dir).table("fleet_log")))


@query
def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency from event time to arrival time."""
    return estimate_delays(Shop(spark, data_dir).events())
