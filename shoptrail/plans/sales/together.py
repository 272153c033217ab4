"""Market basket analysis: co-purchased goods and frequent bundles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, count_distinct, size

from shoptrail.catalog import query
from shoptrail.functions.times import utc_day
from shoptrail.operators.baskets import top_k_cooccurring_items, find_frequent_itemsets
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import payments
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def find_co_purchases(events: DataFrame, k: int = 5, min_baskets: int = 2) -> DataFrame:
    """Return the top `k` co-purchased items (partners) for each goods id.

    A basket is one user's purchases on one UTC day. `confidence` is the share of the item's baskets
    that contain the partner, and `lift` divides that by the partner's share of all baskets.
    """
    basket_items = _get_basket_items(
        filter_not_null(events, "ts"), concat_ws("/", utc_day("ts"), "user_id")
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = balanced_join(
        top_k_cooccurring_items(basket_items, k, min_baskets), item_counts, "item"
    )
    confidence = col("shared") / col("count")
    return balanced_join(
        pairs, item_counts.toDF("partner", "partner_count"), "partner"
    ).select(
        col("item").alias("goods_id"),
        "rank",
        col("partner").alias("partner_id"),
        col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / (col("partner_count") / _count_baskets(basket_items))).alias(
            "lift"
        ),
    )


def find_frequent_bundles(
    events: DataFrame, max_size: int = 4, min_buyers: int = 3
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` goods bought in full by at least `min_buyers` users."""
    basket_items = _get_basket_items(events, col("user_id"))
    return find_frequent_itemsets(basket_items, max_size, min_buyers).select(
        array_join("items", "/").alias("bundle"),
        size("items").alias("bundle_size"),
        col("baskets").alias("buyers"),
        (col("baskets") / _count_baskets(basket_items)).alias("support"),
    )


def _get_basket_items(events: DataFrame, basket_key: Column) -> DataFrame:
    purchases = payments(filter_not_null(events, "user_id")).filter(
        col("goods_id") != ""
    )
    return materialize(
        purchases.select(basket_key, "goods_id").toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> Column:
    return basket_items.agg(count_distinct("basket")).scalar()


@query
def goods_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each goods id, list the five others most often bought with it by one user on one day."""
    return find_co_purchases(Shop(spark, data_dir).events())


@query
def frequent_goods_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles of two to four goods bought in full by at least three buyers."""
    return find_frequent_bundles(Shop(spark, data_dir).events())
