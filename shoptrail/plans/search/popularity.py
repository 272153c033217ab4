"""Keyword popularity: overall and by city, day and sex."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.functions.times import utc_day
from shoptrail.operators.ranking import rank_all, top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import searches
from shoptrail.plans.dashboard.feeds import TOP_KEYWORDS
from shoptrail.plans.dashboard.metrics import count_by_keyword
from shoptrail.plans.lookups.current import with_required_city, with_sex
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize, materialize_with_metrics


def rank_keywords(events: DataFrame) -> DataFrame:
    """Rank all keywords by search count and add their cumulative share of searches."""
    ranked = rank_all(count_by_keyword(events), ["searches", "keyword"])
    cumulative_share = col("running_total") / col("grand_total")
    return ranked.select(
        "rank", "keyword", "searches", cumulative_share.alias("cumulative_share")
    )


def find_top_keywords_by_city(
    events: DataFrame, locations: DataFrame, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the top `k` keywords per city, with their share of the city's searches."""
    geolocated = with_required_city(searches(events), locations)
    counts = materialize(
        geolocated.groupBy("city", "keyword").agg(count("*").alias("searches"))
    )
    city_totals = counts.groupBy("city").agg(F.sum("searches").alias("city_searches"))
    ranked = top_k_per_group(counts, ["city"], k, ["searches", "keyword"]).join(
        city_totals, "city"
    )
    share = col("searches") / col("city_searches")
    return ranked.select("city", "rank", "keyword", "searches", share.alias("share"))


def find_trending_keywords(
    events: DataFrame, k: int = TOP_KEYWORDS, min_searches: int = 3
) -> DataFrame:
    """Return the top `k` keywords per UTC day by day-over-day growth.

    Both days' counts use add-one smoothing, so that a new keyword's growth is finite.
    """
    daily_counts = (
        searches(filter_not_null(events, "ts"))
        .groupBy(utc_day("ts").alias("event_day"), "keyword")
        .agg(count("*").alias("searches"))
    )
    keyword_window = Window.partitionBy("keyword").orderBy(unix_date("event_day"))
    prev_day = keyword_window.rangeBetween(-1, -1)
    trending = (
        daily_counts.withColumn(
            "previous_searches", zero_if_null(F.max("searches").over(prev_day))
        )
        .withColumn("growth", (col("searches") + 1) / (col("previous_searches") + 1))
        .filter((col("searches") >= min_searches) & (col("growth") > 1))
    )
    ranked = top_k_per_group(
        trending, ["event_day"], k, ["growth", "searches", "keyword"]
    )
    return ranked.select(
        "event_day", "rank", "keyword", "searches", "previous_searches", "growth"
    )


def compute_sex_odds_ratios(
    events: DataFrame, users: DataFrame, min_searches: int = 10
) -> DataFrame:
    """Compute the male-to-female odds ratio of each keyword with at least `min_searches` searches.

    Adding 0.5 to every count keeps the ratio finite for keywords searched by only one sex.
    """
    by_keyword = filter_not_null(with_sex(searches(events), users), "sex").groupBy(
        "keyword"
    )
    counts, totals = materialize_with_metrics(
        by_keyword.agg(
            count_if(col("sex") == MALE).alias("male_searches"),
            count_if(col("sex") == FEMALE).alias("female_searches"),
        ),
        male_searches=total("male_searches"),
        female_searches=total("female_searches"),
    )

    def odds(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (totals[count_col] - col(count_col) + 0.5)

    frequent = counts.filter(
        col("male_searches") + col("female_searches") >= min_searches
    )
    return frequent.withColumn(
        "odds_ratio", odds("male_searches") / odds("female_searches")
    )


@query
def ranked_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every searched keyword and report the cumulative share of search volume."""
    return rank_keywords(Shop(spark, data_dir).events())


@query
def top_keywords_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top seven keywords for each city."""
    shop = Shop(spark, data_dir)
    return find_top_keywords_by_city(shop.events(), shop.locations())


@query
def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's seven fastest-rising keywords."""
    return find_trending_keywords(Shop(spark, data_dir).events())


@query
def keyword_sex_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each keyword is associated with male or female searchers."""
    shop = Shop(spark, data_dir)
    return compute_sex_odds_ratios(shop.events(), shop.users())
