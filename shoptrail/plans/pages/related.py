"""Related goods, based on shared viewers and consecutive views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null
from shoptrail.operators.communities import detect_communities
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import filter_not_null
from shoptrail.operators.similarity import find_similar_sets
from shoptrail.plans.actions import get_goods_views, get_steps_with_next
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize


def find_sections(events: DataFrame) -> DataFrame:
    """Group viewed goods into communities by consecutive views, labelled by their minimum id."""
    steps = get_steps_with_next(get_goods_views(events), "goods_id")
    with sized_tasks(events):
        transitions = materialize(steps.groupBy("goods_id", "next").count())
        communities = materialize(
            detect_communities(transitions.filter(col("goods_id") != col("next")))
        )
    labels = communities.groupBy("community").agg(F.min("node").alias("name"))
    labelled = balanced_join(communities, labels, "community").withColumnRenamed(
        "node", "goods_id"
    )
    return (
        transitions.select("goods_id")
        .distinct()
        .join(labelled, "goods_id", "left")
        .select(
            "goods_id",
            zero_if_null("degree").alias("link_weight"),
            coalesce("name", "goods_id").alias("community"),
        )
    )


def find_similar_goods(
    events: DataFrame, threshold: float = 0.3, min_viewers: int = 5
) -> DataFrame:
    """Return all goods pairs whose viewer sets have a Jaccard similarity of at least `threshold`."""
    goods_viewers = (
        get_goods_views(filter_not_null(events, "user_id"))
        .select("goods_id", "user_id")
        .distinct()
    )
    pairs = find_similar_sets(goods_viewers, threshold, min_viewers)
    return pairs.toDF("goods_a", "goods_b", "shared_viewers", "similarity")


@query
def goods_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover catalogue sections as groups of goods that visitors browse together."""
    return find_sections(Shop(spark, data_dir).events())


@query
def approx_similar_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of goods with high viewer overlap: substitutes or duplicate listings."""
    return find_similar_goods(Shop(spark, data_dir).events())
