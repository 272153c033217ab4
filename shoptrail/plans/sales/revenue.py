"""Revenue breakdowns by city and sex, by goods and by buyer, at current prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    grouping,
    lit,
    nullif,
    percentile_approx,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.times import utc_day
from shoptrail.operators.ranking import rank_all, top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import payments
from shoptrail.plans.lookups.current import (
    Lookups,
    with_required_city,
    with_city,
    with_price,
    with_sex,
)
from shoptrail.plans.shop import Shop

# An item gets the first class whose threshold exceeds the revenue percentage ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
SPEND_ACCURACY = 1_000


def cube_by_city_and_sex(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate payments, buyers and amount at every grain; unknown is empty, rolled up is `*`."""
    spend = with_sex(_aggregate_spend(events, lookups.goods), lookups.users)
    enriched = with_city(spend, lookups.locations).fillna("", ["city", "sex"])
    grouped_dimensions = [when(grouping(name) == 0, name) for name in ("city", "sex")]
    cube = enriched.cube("city", "sex").agg(
        coalesce(
            nullif(concat_ws("_", *grouped_dimensions), lit("")), lit("all")
        ).alias("grain"),
        F.sum("payments").alias("payments"),
        count_distinct("user_id").alias("buyers"),
        F.sum("amount").alias("amount"),
    )
    labelled = cube.fillna("*", ["city", "sex"])
    return labelled.select("grain", "city", "sex", "payments", "buyers", "amount")


def find_daily_best_sellers(
    events: DataFrame, goods: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` known goods by revenue for each UTC day."""
    daily_sales = (
        payments(filter_not_null(events, "ts"))
        .groupBy(utc_day("ts").alias("event_day"), "goods_id")
        .agg(count("*").alias("payments"))
    )
    priced = filter_not_null(with_price(daily_sales, goods), "price")
    daily_revenue = priced.withColumn("amount", col("payments") * col("price"))
    top_k = top_k_per_group(daily_revenue, ["event_day"], k, ["amount", "goods_id"])
    return top_k.select("event_day", "rank", "goods_id", "payments", "amount")


def classify_catalogue(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Assign each goods id an ABC class, or `none` and a null share if revenue is not positive."""
    payment_counts = payments(events).groupBy("goods_id").count()
    catalogue = goods.join(payment_counts, "goods_id", "left").select(
        "goods_id",
        zero_if_null("count").alias("payments"),
        (zero_if_null("count") * col("price")).alias("amount"),
    )
    clamped_revenue = catalogue.withColumn("earned", greatest("amount", lit(0)))
    ranked = rank_all(clamped_revenue, ["earned", "goods_id"])
    # High-precision decimals keep the threshold comparison exact.
    preceding_total = (col("running_total") - col("earned")).cast("decimal(25, 0)")
    grand_total = col("grand_total").cast("decimal(25, 0)")
    classes = [
        when(preceding_total * 100 < grand_total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    has_revenue = col("earned") > 0
    return ranked.select(
        *catalogue.columns,
        when(has_revenue, col("running_total") / col("grand_total")).alias(
            "cumulative_share"
        ),
        when(has_revenue, coalesce(*classes, lit("C")))
        .otherwise("none")
        .alias("revenue_class"),
    )


def estimate_spend_quantiles_by_city(
    events: DataFrame, goods: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the buyer count and approximate p50 and p90 of spend per buyer in each city."""
    buyer_spend = (
        with_required_city(
            _aggregate_spend(filter_not_null(events, "user_id"), goods), locations
        )
        .groupBy("city", "user_id")
        .agg(F.sum("amount").alias("spend"))
    )
    quantiles = percentile_approx("spend", [0.5, 0.9], SPEND_ACCURACY)
    return buyer_spend.groupBy("city").agg(
        count("*").alias("buyers"), quantiles[0].alias("p50"), quantiles[1].alias("p90")
    )


def _aggregate_spend(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Aggregate `payments` and `amount` by user and IP."""
    return (
        with_price(payments(events), goods)
        .groupBy("user_id", "ip")
        .agg(count("*").alias("payments"), total("price").alias("amount"))
    )


@query
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break payments, buyers and revenue down by city and sex, with all subtotals."""
    shop = Shop(spark, data_dir)
    return cube_by_city_and_sex(shop.events(), shop.lookups())


@query
def top_goods_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten best-selling goods by revenue."""
    shop = Shop(spark, data_dir)
    return find_daily_best_sellers(shop.events(), shop.goods())


@query
def goods_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify goods as A, B or C by their contribution to revenue."""
    shop = Shop(spark, data_dir)
    return classify_catalogue(shop.events(), shop.goods())


@query
def approx_city_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of buyer spend in each city."""
    shop = Shop(spark, data_dir)
    return estimate_spend_quantiles_by_city(
        shop.events(), shop.goods(), shop.locations()
    )
