"""Search outcomes: next actions, query refinements and revenue attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import DAY, MINUTE, seconds_between
from shoptrail.functions.urls import (
    is_goods_view,
    is_payment,
    is_search,
    paid_goods_id,
    searched_keyword,
    viewed_goods_id,
)
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import slice_by_time, with_running_max
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import searches, get_steps_with_next
from shoptrail.plans.lookups.current import with_price_if_paid
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize

REFINEMENT_GAP = 5 * MINUTE
ATTRIBUTION_WINDOW = DAY


def count_outcomes(events: DataFrame) -> DataFrame:
    """Count each keyword's searches by next action: goods view, search, other request or exit."""
    next_is_view = is_goods_view("next")
    next_is_search = is_search("next")
    return (
        searches(get_steps_with_next(events, "action_url"))
        .groupBy("keyword")
        .agg(
            F.sum("copies").alias("searches"),
            count_if(next_is_view).alias("viewed"),
            (count_if(next_is_search) + F.sum(col("copies") - 1)).alias(
                "searched_again"
            ),
            count_if(~next_is_view & ~next_is_search).alias("went_elsewhere"),
            count_if(col("next").isNull()).alias("exited"),
        )
        .withColumn("view_rate", col("viewed") / col("searches"))
    )


def find_landing_goods(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` goods that the most users viewed directly after searching for each keyword."""
    landings = (
        searches(get_steps_with_next(events, "action_url"))
        .filter(is_goods_view("next"))
        .groupBy("keyword", viewed_goods_id("next").alias("goods_id"))
        .agg(count_distinct("user_id").alias("users"), count("*").alias("landings"))
    )
    top_goods = top_k_per_group(
        landings, ["keyword"], k, ["users", "landings", "goods_id"]
    )
    return top_goods.select("keyword", "rank", "goods_id", "users", "landings")


def count_refinements(
    events: DataFrame, gap_seconds: int = REFINEMENT_GAP
) -> DataFrame:
    """Count keyword changes within `gap_seconds`, with each pair's share per original keyword."""
    steps = get_steps_with_next(
        searches(events).filter(col("keyword") != ""), "keyword", gap_seconds
    )
    pairs = materialize(
        steps.filter(col("next") != col("keyword"))
        .groupBy("keyword", col("next").alias("next_keyword"))
        .agg(count("*").alias("refinements"), count_distinct("user_id").alias("users"))
    )
    totals = pairs.groupBy("keyword").agg(F.sum("refinements").alias("outgoing"))
    share = col("refinements") / col("outgoing")
    return balanced_join(pairs, totals, "keyword").select(
        *pairs.columns, share.alias("share")
    )


def attribute_to_last_search(
    events: DataFrame, goods: DataFrame, lookback_seconds: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Aggregate payments by the keyword of the buyer's last search within `lookback_seconds`."""
    actions = filter_not_null(events, "user_id", "ts").filter(
        is_search() | is_payment()
    )
    actions_by_ts = (
        with_price_if_paid(actions.withColumn("goods_id", paid_goods_id()), goods)
        .groupBy("user_id", "ts")
        .agg(
            F.max(searched_keyword()).alias("keyword"),
            count("goods_id").alias("payments"),
            total("price").alias("amount"),
        )
    )
    search = when(col("keyword").isNotNull(), struct("ts", "keyword"))
    with sized_tasks(events):
        sliced = slice_by_time(materialize(actions_by_ts), "ts")
        return materialize(
            with_running_max(sliced, ["user_id"], ["ts"], search=search)
            .filter(
                (col("payments") > 0)
                & (seconds_between("search.ts", "ts") <= lookback_seconds)
            )
            .groupBy("search.keyword")
            .agg(
                F.sum("payments").alias("payments"),
                count_distinct("user_id").alias("buyers"),
                F.sum("amount").alias("amount"),
            )
        )


@query
def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per keyword whether searchers opened a goods page, searched again or left."""
    return count_outcomes(Shop(spark, data_dir).events())


@query
def keyword_landing_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five landing goods per keyword, for linking top searches to goods pages."""
    return find_landing_goods(Shop(spark, data_dir).events())


@query
def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which keyword users try next after each keyword, as a source of related searches."""
    return count_refinements(Shop(spark, data_dir).events())


@query
def search_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the buyer's last search and sum the revenue per keyword."""
    shop = Shop(spark, data_dir)
    return attribute_to_last_search(shop.events(), shop.goods())
