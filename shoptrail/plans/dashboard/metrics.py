"""Aggregations for the individual dashboard metrics.

Events are pre-aggregated by IP, user or goods id before each lookup join, so hot keys cannot skew
the join. An event with no match in a lookup is excluded from that metric only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shoptrail.functions.numbers import total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.plans.actions import payments, searches
from shoptrail.plans.lookups.current import with_required_city, with_price, with_sex

POINT_COLUMNS = ("point_ts", "point_ip", "lng", "lat")


def count_by_city(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Count `events` per city, with its latest valid map point, if any, in `POINT_COLUMNS`."""
    per_ip = events.groupBy("ip").agg(
        count("*").alias("events"), F.max("ts").alias("ts")
    )
    return combine_cities(
        with_required_city(per_ip, locations).select(
            "city", "events", *build_point_columns("ip")
        )
    )


def combine_cities(cities: DataFrame) -> DataFrame:
    """Sum event counts per city, keeping the latest map point."""
    combined = cities.groupBy("city").agg(
        F.sum("events").alias("events"), latest_point()
    )
    return combined.select("city", "events", "latest.*")


def build_point_columns(ip_col: str) -> list[Column]:
    """Build the `POINT_COLUMNS` for a geolocated row. All are null if it has no coordinates."""
    has_point = col("lng").isNotNull()
    column_pairs = zip(("ts", ip_col, "lng", "lat"), POINT_COLUMNS)
    return [when(has_point, col(source)).alias(name) for source, name in column_pairs]


def latest_point() -> Column:
    """Aggregate to the `latest` point by timestamp, then IP. Null timestamps sort lowest."""
    return F.max(struct(*POINT_COLUMNS)).alias("latest")


def sum_payments(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Return one row with the `amount` paid, counting one unit per payment at the current price."""
    sales = with_price(payments(events).groupBy("goods_id").count(), goods)
    return sales.agg(total(col("count") * col("price")).alias("amount"))


def count_by_sex(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row with `male` and `female` event counts (not distinct users)."""
    return with_sex(events.groupBy("user_id").count(), users).agg(
        total("count", col("sex") == MALE).alias("male"),
        total("count", col("sex") == FEMALE).alias("female"),
    )


def count_by_keyword(events: DataFrame) -> DataFrame:
    """Count `searches` per exact `keyword`, including the empty string."""
    return searches(events).groupBy("keyword").agg(count("*").alias("searches"))
