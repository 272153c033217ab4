"""Compare the dashboard's city rankings across IP lookup sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, row_number, when

from shoptrail.catalog import query
from shoptrail.operators.reshape import union_with_label
from shoptrail.plans.lookups.current import CITY_SOURCES, choose_locations, with_city
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def cities_by_lookup(
    events: DataFrame, service_locations: DataFrame, manual_locations: DataFrame
) -> DataFrame:
    """Return `events` and `rank` per `lookup` and city. Unresolved cities are an empty string."""
    ip_counts = materialize(events.groupBy(nullif("ip", lit("")).alias("ip")).count())
    service_locations = materialize(service_locations)
    counts_by_source = {
        source: with_city(
            ip_counts,
            choose_locations(
                source, lambda: service_locations, lambda: manual_locations
            ),
        )
        for source in CITY_SOURCES
    }
    city = col("city")
    by_city = union_with_label("lookup", **counts_by_source).groupBy("lookup", city)
    # The window runs after aggregation, so each partition has only one row per city.
    rank_window = Window.partitionBy("lookup").orderBy(
        city.isNull(), desc("events"), city.desc()
    )
    rank = when(city.isNotNull(), row_number().over(rank_window).cast("long"))
    return (
        by_city.agg(F.sum("count").alias("events"))
        .withColumn("rank", rank)
        .fillna("", "city")
    )


@query
def compare_city_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per city using the geolocation service, the manual IP list and both merged."""
    shop = Shop(spark, data_dir)
    return cities_by_lookup(shop.log_events(), shop.locations(), shop.places())
