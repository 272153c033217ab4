"""Find missing lookup keys and fill in missing cities from other sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, substring_index, when

from shoptrail.catalog import query
from shoptrail.functions.urls import paid_goods_id
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import stack_columns, union_with_label
from shoptrail.plans.lookups.current import Lookups, listed_places
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import publish

_IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def find_missing_keys(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Return event keys missing from each lookup, with counts and first and last timestamps."""
    event_keys = stack_columns(
        "lookup",
        "missing_key",
        goods=paid_goods_id(),
        user=col("user_id"),
        ip=col("ip"),
    )
    known_keys = union_with_label(
        "lookup",
        goods=lookups.goods.select(col("goods_id").alias("missing_key")),
        user=lookups.users.select(col("user_id").alias("missing_key")),
        ip=lookups.locations.select(col("ip").alias("missing_key")),
    )
    return (
        events.select("ts", event_keys)
        .filter(col("missing_key").isNotNull())
        .groupBy("lookup", "missing_key")
        .agg(
            count("*").alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(known_keys, ["lookup", "missing_key"], "left_anti")
    )


def merge_city_sources(
    service_locations: DataFrame, manual_locations: DataFrame
) -> DataFrame:
    """Return one city per IP and the sources' `agreement`, preferring the service over the list."""

    def select_cities(lookup: DataFrame, alias: str) -> DataFrame:
        valid_rows = lookup.filter(col("city").isNotNull() & (col("ip") != ""))
        return valid_rows.select("ip", col("city").alias(alias))

    service_city = col("service_city")
    list_city = col("list_city")
    agreement = (
        when(list_city.isNull(), "service_only")
        .when(service_city.isNull(), "list_only")
        .when(service_city == list_city, "same")
        .otherwise("conflict")
    )
    joined = select_cities(service_locations, "service_city").join(
        select_cities(manual_locations, "list_city"), "ip", "full"
    )
    city = coalesce(service_city, list_city).alias("city")
    return joined.select(
        "ip", city, service_city, list_city, agreement.alias("agreement")
    )


def infer_cities(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Impute missing cities for active IPv4 addresses using the most common city in their /24."""
    is_ipv4 = col("ip").rlike(_IPV4_PATTERN)
    subnet = substring_index("ip", ".", 3).alias("network")
    resolved_ips = locations.filter(is_ipv4 & col("city").isNotNull())
    top_city_per_subnet = (
        resolved_ips.groupBy(subnet, "city")
        .agg(count("*").alias("votes"))
        .groupBy("network")
        .agg(
            F.max(struct("votes", "city")).alias("winner"),
            F.sum("votes").alias("neighbours"),
        )
    )
    unresolved_ips = (
        events.filter(is_ipv4)
        .groupBy("ip")
        .agg(count("*").alias("events"))
        .join(resolved_ips, "ip", "left_anti")
        .select("ip", "events", subnet)
    )
    inferred = balanced_join(unresolved_ips, top_city_per_subnet, "network")
    return inferred.select("ip", "winner.city", "winner.votes", "neighbours", "events")


@query
def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the goods, users and IPs that appear in events but are missing from the lookups."""
    shop = Shop(spark, data_dir)
    return find_missing_keys(shop.events(), shop.lookups())


@query
def merge_ip_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a merged city lookup from the geolocation service and the manual IP list."""
    shop = Shop(spark, data_dir)
    merged = merge_city_sources(shop.locations(), listed_places(shop.table("ip_list")))
    return publish(merged, f"{resolve_output_folder(spark, output)}/ip_cities")


@query
def locate_unknown_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing cities for active IPs from other addresses in the same subnet."""
    shop = Shop(spark, data_dir)
    return infer_cities(shop.events(), shop.locations())
