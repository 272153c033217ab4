"""Audience overlap between the top search keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    least,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from shoptrail.catalog import query
from shoptrail.operators.ranking import top_k
from shoptrail.plans.actions import searches
from shoptrail.plans.dashboard.feeds import TOP_KEYWORDS
from shoptrail.plans.dashboard.metrics import count_by_keyword
from shoptrail.plans.shop import Shop

# A sketch retains 2^16 hashes. Counts are exact below that and have a 0.4% standard error above it.
SKETCH_LG_K = 16


def estimate_overlaps(events: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """For each pair of the top `k` keywords, estimate how many users searched for either and both.

    Each audience is a theta sketch of bounded size, so user ids are never shuffled.
    """
    top_keywords = top_k(count_by_keyword(events), k, ["searches", "keyword"]).select(
        "keyword"
    )
    # Sketches ignore the empty string, which is a valid user id, so hash the ids first.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    audiences = (
        searches(events)
        .join(broadcast(top_keywords), "keyword")
        .groupBy("keyword")
        .agg(theta_sketch_agg(user_hash, SKETCH_LG_K).alias("users"))
        .agg(sort_array(collect_list(struct("keyword", "users"))).alias("hot"))
    )
    pairs = audiences.select("hot", posexplode("hot").alias("index", "a")).select(
        "a", explode(F.slice("hot", col("index") + 2, k)).alias("b")
    )
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users", SKETCH_LG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.keyword").alias("keyword_a"),
        col("b.keyword").alias("keyword_b"),
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("both_users"),
    )


@query
def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the top seven keywords."""
    return estimate_overlaps(Shop(spark, data_dir).events())
