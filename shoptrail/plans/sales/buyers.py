"""Recency, frequency and monetary value (RFM) scoring of buyers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import utc_day, utc_midnight
from shoptrail.operators.ranking import with_quantile_scores
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import payments
from shoptrail.plans.lookups.current import with_price
from shoptrail.plans.shop import Shop

REPORT_DATE = date(2024, 4, 1)


def score_buyers(events: DataFrame, goods: DataFrame, report_date: date) -> DataFrame:
    """Compute RFM scores from 1 (worst) to 5 for each user who paid before the report date."""
    history = filter_not_null(events, "user_id").filter(
        col("ts") < utc_midnight(report_date)
    )
    buyers = (
        with_price(payments(history), goods)
        .groupBy("user_id")
        .agg(
            datediff(lit(report_date), utc_day(F.max("ts"))).alias("recency_days"),
            count("*").alias("payments"),
            total("price").alias("amount"),
        )
    )
    return with_quantile_scores(
        buyers,
        levels=5,
        r_score=-col("recency_days"),
        f_score=col("payments"),
        m_score=col("amount"),
    )


@query
def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    shop = Shop(spark, data_dir)
    return score_buyers(shop.events(), shop.goods(), as_of)
