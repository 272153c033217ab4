"""Clustering of keywords into topics based on consecutive searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.operators.communities import detect_communities
from shoptrail.operators.joins import balanced_join
from shoptrail.plans.actions import searches, get_steps_with_next
from shoptrail.plans.dashboard.metrics import count_by_keyword
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize


def find_topics(events: DataFrame) -> DataFrame:
    """Assign each non-empty keyword a `topic`, named after the topic's most searched keyword.

    Topics are the communities of a keyword graph whose edge weights count the users who searched
    both keywords consecutively within a session. An isolated keyword forms its own topic.
    `closest_keyword` is a keyword's highest-weight neighbour in its topic, and `cohesion` is the
    fraction of its edge weight within the topic; both are null for isolated keywords.
    """
    steps = get_steps_with_next(
        searches(events).filter(col("keyword") != ""), "keyword"
    )
    edges = materialize(
        steps.filter(col("keyword") != col("next"))
        .groupBy(
            least("keyword", "next").alias("a"), greatest("keyword", "next").alias("b")
        )
        .agg(count_distinct("user_id").alias("users"))
    )
    communities = detect_communities(edges).select(
        col("node").alias("keyword"), "community"
    )
    keywords = materialize(
        count_by_keyword(events)
        .filter(col("keyword") != "")
        .join(communities, "keyword", "left")
        .withColumn("community", coalesce("community", "keyword"))
    )
    topics = keywords.groupBy("community").agg(
        F.max(struct("searches", "keyword"))["keyword"].alias("topic"),
        count("*").alias("topic_keywords"),
        F.sum("searches").alias("topic_searches"),
    )
    return (
        balanced_join(keywords, topics, "community")
        .join(_summarize_keyword_links(edges, keywords), "keyword", "left")
        .drop("community")
    )


def _summarize_keyword_links(edges: DataFrame, keywords: DataFrame) -> DataFrame:
    directed_edges = edges.union(edges.select("b", "a", "users")).toDF(
        "keyword", "other", "users"
    )
    labels = keywords.select("keyword", "community")
    labelled_edges = balanced_join(
        balanced_join(directed_edges, labels, "keyword"),
        labels.toDF("other", "other_community"),
        "other",
    )
    same_community = col("community") == col("other_community")
    return labelled_edges.groupBy("keyword").agg(
        F.max(when(same_community, struct("users", "other")))["other"].alias(
            "closest_keyword"
        ),
        (total("users", same_community) / F.sum("users")).alias("cohesion"),
    )


@query
def related_keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related search keywords into topics for the hot-search board."""
    return find_topics(Shop(spark, data_dir).events())
