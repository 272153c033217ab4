"""Personalized recommendations based on communities in the user-goods interaction graph."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    sequence,
    size,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.times import utc_midnight
from shoptrail.operators.communities import detect_communities
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.ordered import slice_by_range, with_row_numbers
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import get_goods_interactions
from shoptrail.plans.models import CUTOFF_DATE
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize, materialize_with_count

_RANKS_PER_BLOCK = 1_000


def recommend(
    events: DataFrame, goods: DataFrame, cutoff_date: date, k: int = 10
) -> DataFrame:
    """Return the top `k` unseen goods for each user with views or payments before the cutoff.

    Community detection on the interaction graph groups users and goods into *sections*. An item's
    score is its section's share of the user's interactions times its popularity in that section.
    Only the top-ranked goods of a section can qualify, which avoids scoring users against the
    whole catalogue. Short lists are backfilled with the most popular goods, with negative scores.
    """
    history = get_goods_interactions(
        filter_not_null(events, "user_id").filter(col("ts") < utc_midnight(cutoff_date))
    )
    interactions = balanced_join(
        history.select("user_id", "goods_id"), goods, "goods_id", "left_semi"
    )
    with sized_tasks(events):
        return _recommend_from_interactions(materialize(interactions.distinct()), k)


def _recommend_from_interactions(interactions: DataFrame, k: int) -> DataFrame:
    edges = interactions.selectExpr("'u' || user_id", "'g' || goods_id", "1")
    catalogue = materialize(
        detect_communities(edges)
        .filter(col("node").startswith("g"))
        .selectExpr(
            "substr(node, 2) AS goods_id", "degree AS users", "community AS section"
        )
    )

    def select_top_unseen(candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(interactions, ["user_id", "goods_id"], "left_anti")
        top_k = top_k_per_group(unseen, ["user_id"], k, ["score", "goods_id"])
        return top_k.select("user_id", "rank", "goods_id", "score")

    personalized = materialize(
        select_top_unseen(_generate_candidates(interactions, catalogue, k))
    )
    complete_users = personalized.filter(col("rank") == k).select("user_id")
    fallback_interactions, fallback_count = materialize_with_count(
        interactions.join(complete_users, "user_id", "left_anti")
    )
    if not fallback_count:
        return personalized
    single_section = {"section": lit("")}
    popular = _generate_candidates(
        fallback_interactions, catalogue.withColumns(single_section), k
    ).withColumn("score", log("score"))
    backfilled = (
        personalized.join(complete_users, "user_id", "left_anti")
        .drop("rank")
        .unionByName(popular)
        .groupBy("user_id", "goods_id")
        .agg(F.max("score").alias("score"))
    )
    return personalized.join(complete_users, "user_id", "left_semi").unionByName(
        select_top_unseen(backfilled)
    )


def _generate_candidates(
    interactions: DataFrame, catalogue: DataFrame, k: int
) -> DataFrame:
    """Score the top n + `k` goods of each section in which a user has interacted with n goods.

    At least `k` of those are unseen, so the score of the last one is a lower bound for the user's
    top `k`. That bound (`floor`) prunes the candidates from the user's other sections. Ranks are
    exploded in blocks to spread skewed users, such as crawlers, across many tasks.
    """
    order = [desc("users"), desc("goods_id")]
    sliced = slice_by_range(catalogue, ["section", *order])
    section_totals = sliced.groupBy("section").agg(F.sum("users").alias("contacts"))
    numbered = with_row_numbers(sliced, ["section"], order, "place")
    ranked_goods = materialize(balanced_join(numbered, section_totals, "section"))
    top_user_counts = (
        ranked_goods.filter(col("place") <= 2 * k)
        .groupBy("section", "contacts")
        .agg(collect_list("users").alias("head"))
    )

    def score(user_count: Column) -> Column:
        return col("count") / col("activity") * user_count / col("contacts")

    user_sections = (
        balanced_join(interactions, sliced, "goods_id")
        .groupBy("user_id", "section")
        .count()
    )
    user_sections = materialize(user_sections)
    max_rank = col("count") + k
    user_thresholds = (
        balanced_join(
            user_sections.withColumn("place", max_rank),
            ranked_goods,
            ["section", "place"],
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("activity"),
            expr(
                "max_by(struct(count, users, contacts), count * users / contacts) AS sure"
            ),
        )
        .select("user_id", "activity", "sure.*")
        .select("user_id", "activity", zero_if_null(score(col("users"))).alias("floor"))
    )
    num_eligible = size(
        F.filter("head", lambda user_count: score(user_count) >= col("floor"))
    )
    first_rank = col("first")
    last_rank = col("last")
    rank_blocks = (
        balanced_join(
            balanced_join(user_sections, user_thresholds, "user_id"),
            top_user_counts,
            "section",
        )
        .withColumn(
            "last", least(max_rank, when(num_eligible < size("head"), num_eligible))
        )
        .filter(last_rank > 0)
        .select("user_id", "section", "count", "activity", "last")
        .withColumn(
            "first", explode(sequence(lit(1), last_rank, lit(_RANKS_PER_BLOCK)))
        )
        .hint("rebalance")
    )
    ranks = explode(
        sequence(first_rank, least(first_rank + _RANKS_PER_BLOCK - 1, last_rank))
    )
    candidates = balanced_join(
        rank_blocks.withColumn("place", ranks), ranked_goods, ["section", "place"]
    )
    return candidates.select("user_id", "goods_id", score(col("users")).alias("score"))


@query
def recommend_goods(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten goods per user based on views and payments."""
    shop = Shop(spark, data_dir)
    return recommend(shop.events(), shop.goods(), as_of)
