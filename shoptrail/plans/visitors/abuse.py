"""Detection of bots, shared accounts and account rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    struct,
)

from shoptrail.catalog import query
from shoptrail.functions.geo import great_circle_km
from shoptrail.functions.times import HOUR, MINUTE, seconds_between
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import (
    slice_by_time,
    with_neighbours,
    with_trailing_sum,
)
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import deduplicate_steps
from shoptrail.plans.lookups.current import with_required_map_point
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def find_bursts(
    events: DataFrame, window_seconds: int = MINUTE, min_requests: int = 30
) -> DataFrame:
    """Return the IPs that reached `min_requests` within `window_seconds`, with their earliest peak.

    The `users` count distinguishes a shared gateway from a single bot.
    """
    valid_events = filter_not_null(events, "ip", "ts")
    rolling_counts = with_trailing_sum(
        valid_events.groupBy("ip", "ts").count(),
        "ip",
        "ts",
        "count",
        window_seconds,
        "load",
    )
    peaks = (
        rolling_counts.filter(col("load") >= min_requests)
        .groupBy("ip")
        .agg(
            F.max("load").alias("peak_requests"),
            min_by("ts", struct(-col("load"), "ts")).alias("peak_ts"),
        )
    )
    traffic = valid_events.groupBy("ip").agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )
    return peaks.join(traffic, "ip")


def detect_impossible_travel(
    events: DataFrame, locations: DataFrame, min_km: float = 300, max_kmh: float = 900
) -> DataFrame:
    """Find a user's consecutive requests over `min_km` apart that imply a speed above `max_kmh`."""
    position_cols = ["ts", "ip", "lng", "lat"]
    positions = slice_by_time(
        with_required_map_point(deduplicate_steps(events, "ip"), locations), "ts"
    )
    trips = with_neighbours(
        positions, ["user_id"], ["ts", "ip"], position_cols, to=1
    ).select(
        "user_id",
        col("ts").alias("from_ts"),
        col("ip").alias("from_ip"),
        col("to.ts").alias("to_ts"),
        col("to.ip").alias("to_ip"),
        great_circle_km(struct("lng", "lat"), col("to")).alias("km"),
    )
    reachable_km = seconds_between("from_ts", "to_ts") / HOUR * max_kmh
    return trips.filter(col("km") > greatest(lit(min_km), reachable_km))


def link_accounts(events: DataFrame, max_users_per_ip: int = 10) -> DataFrame:
    """Return each user's component id (its minimum user id) and size in the shared-IP graph.

    IPs with more than `max_users_per_ip` users are treated as gateways and ignored. Each user of any
    other IP gets an edge to its minimum user id, giving the same components as all pairwise edges.
    """
    user_ips = materialize(
        filter_not_null(events, "user_id").select("user_id", "ip").distinct()
    )
    shared_ips = (
        filter_not_null(user_ips, "ip")
        .groupBy("ip")
        .agg(count("*").alias("users"), F.min("user_id").alias("least_user"))
        .filter(col("users").between(2, max_users_per_ip))
    )
    edges = balanced_join(user_ips, shared_ips, "ip").select("user_id", "least_user")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    component_sizes = components.groupBy("component").count()
    return (
        user_ips.select("user_id")
        .distinct()
        .join(
            balanced_join(components, component_sizes, "component"), "user_id", "left"
        )
        .select(
            "user_id",
            coalesce("component", "user_id").alias("component"),
            coalesce("count", lit(1)).alias("component_users"),
        )
    )


@query
def ip_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose request rate suggests bot traffic that inflates dashboard metrics."""
    return find_bursts(Shop(spark, data_dir).events())


@query
def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that move between distant locations at an impossible speed."""
    shop = Shop(spark, data_dir)
    return detect_impossible_travel(shop.events(), shop.locations())


@query
def visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked through shared IP addresses into households or rings."""
    return link_accounts(Shop(spark, data_dir).events())
