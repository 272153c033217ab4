"""Traffic, conversion and returning-visitor metrics for goods pages and stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.functions.times import utc_day
from shoptrail.functions.urls import is_store_visit, extract_store_id
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import get_goods_interactions
from shoptrail.plans.lookups.current import with_sex
from shoptrail.plans.shop import Shop


def compute_conversion(events: DataFrame) -> DataFrame:
    """Compute conversion per viewed goods id: viewers who paid at or after their first view."""
    ts, paid = col("ts"), col("paid")
    return (
        get_goods_interactions(filter_not_null(events, "user_id", "ts"))
        .groupBy("goods_id", "user_id")
        .agg(
            count_if(~paid).alias("views"),
            (F.max(when(paid, ts)) >= F.min(when(~paid, ts))).alias("bought"),
        )
        .filter(col("views") > 0)
        .groupBy("goods_id")
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("viewers"),
            count_if("bought").alias("converted"),
        )
        .withColumn("conversion_rate", col("converted") / col("viewers"))
    )


def compute_store_metrics(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count each store's visits, visitors, returning visitors (2+ UTC days) and visits by sex."""
    per_user = (
        events.filter(is_store_visit())
        .groupBy(extract_store_id().alias("store_id"), "user_id")
        .agg(
            count("*").alias("visits"),
            (utc_day(F.max("ts")) > utc_day(F.min("ts"))).alias("returned"),
        )
    )
    return (
        with_sex(per_user, users)
        .groupBy("store_id")
        .agg(
            F.sum("visits").alias("visits"),
            count("user_id").alias("visitors"),
            count(when(col("returned"), col("user_id"))).alias("returning_visitors"),
            total("visits", col("sex") == MALE).alias("male_visits"),
            total("visits", col("sex") == FEMALE).alias("female_visits"),
        )
    )


@query
def goods_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the view-to-purchase conversion rate of each goods page."""
    return compute_conversion(Shop(spark, data_dir).events())


@query
def store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's visits, visitors, returning visitors and audience by sex."""
    shop = Shop(spark, data_dir)
    return compute_store_metrics(shop.events(), shop.users())
