"""Daily dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.functions.times import utc_day
from shoptrail.functions.urls import is_search, paid_goods_id
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.lookups.current import with_price_if_paid, with_sex
from shoptrail.plans.shop import Shop


def compute_daily_metrics(
    events: DataFrame, goods: DataFrame, users: DataFrame
) -> DataFrame:
    """Return metrics for each UTC day with events, including daily and cumulative amounts paid."""
    event_counts = (
        filter_not_null(events, "ts")
        .groupBy(
            utc_day("ts").alias("event_day"),
            "user_id",
            paid_goods_id().alias("goods_id"),
        )
        .agg(count("*").alias("requests"), count_if(is_search()).alias("searches"))
    )
    daily_metrics = (
        with_sex(with_price_if_paid(event_counts, goods), users)
        .groupBy("event_day")
        .agg(
            total("requests").alias("events"),
            count_distinct("user_id").alias("visitors"),
            total("searches").alias("searches"),
            total("requests", col("goods_id").isNotNull()).alias("payments"),
            total(col("requests") * col("price")).alias("amount"),
            total("requests", col("sex") == MALE).alias("male_events"),
            total("requests", col("sex") == FEMALE).alias("female_events"),
        )
    )
    # The unpartitioned window processes only one row per calendar day.
    running_amount = (
        F.sum("amount").over(Window.orderBy("event_day")).alias("running_amount")
    )
    *leading_cols, male_col, female_col = daily_metrics.columns
    return daily_metrics.select(*leading_cols, running_amount, male_col, female_col)


@query
def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily events, visitors, searches, payments, amounts and event counts by sex."""
    shop = Shop(spark, data_dir)
    return compute_daily_metrics(shop.events(), shop.goods(), shop.users())
