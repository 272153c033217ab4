"""Graph metrics for catalogue pages, based on page transitions.

A transition is a pair of consecutive requests by one user within a session. Each job first filters
out irrelevant request types, so a transition can skip over those requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.urls import (
    KIND_PREFIXES,
    is_catalog_page,
    is_payment,
    is_search,
)
from shoptrail.operators.reshape import filter_not_null, stack_columns
from shoptrail.operators.walks import (
    compute_hitting_probability,
    compute_shortest_hops,
    page_rank,
)
from shoptrail.plans.actions import get_steps_with_next
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize


def count_transitions(events: DataFrame, also: str | None = None) -> DataFrame:
    """Count transitions (`weight`) from each `source` to each `target`; a null target is an exit.

    Every request is the source of exactly one transition. Requests of the kind `also` are included
    alongside pages and collapsed into a single node, named after their common URL prefix.
    """
    prefix = KIND_PREFIXES.get(also)

    def to_node(url_col: str) -> Column:
        return when(col(url_col).startswith(lit(prefix)), lit(prefix)).otherwise(
            col(url_col)
        )

    def build_edge(target: Column, weight: Column) -> Column:
        return struct(target.alias("target"), weight.alias("weight"))

    source = to_node("action_url")
    steps = get_steps_with_next(
        events.filter(is_catalog_page() | (source == lit(prefix))), "action_url"
    )
    edges = array(
        build_edge(to_node("next"), lit(1)), build_edge(source, col("copies") - 1)
    )
    with sized_tasks(events):
        return materialize(
            steps.select(source.alias("source"), inline(edges))
            .filter(col("weight") > 0)
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )


def rank_pages(events: DataFrame) -> DataFrame:
    """Return each page's transitions in and out and PageRank (within 1%), ignoring self-loops."""
    transitions = count_transitions(events)
    is_cross_page = col("source") != col("target")
    endpoints = transitions.select(
        stack_columns("end", "node", source=col("source"), target=col("target")),
        when(is_cross_page, col("weight")).alias("weight"),
    )
    pages = (
        filter_not_null(endpoints, "node")
        .groupBy("node")
        .agg(
            total("weight", col("end") == "target").alias("moves_in"),
            total("weight", col("end") == "source").alias("outcomes"),
        )
    )
    return page_rank(pages, transitions.filter(is_cross_page)).toDF(
        "page", "moves_in", "moves_out", "score"
    )


def compute_click_depth(events: DataFrame) -> DataFrame:
    """Return each page's visits and shortest path length from a search (null if unreachable)."""
    transitions = count_transitions(events, also="search")
    pages = (
        transitions.filter(~is_search("source"))
        .groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("visits"))
    )
    search_node = (
        transitions.filter(is_search("source"))
        .select(col("source").alias("node"))
        .distinct()
    )
    return pages.join(
        compute_shortest_hops(search_node, transitions), "node", "left"
    ).select(
        col("node").alias("page"), "visits", col("hops").cast("int").alias("depth")
    )


def compute_payment_probability(events: DataFrame) -> DataFrame:
    """Return the probability (within 1%) that a random walk from each page reaches a payment."""
    transitions = count_transitions(events, also="pay").filter(~is_payment("source"))
    pages = transitions.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outcomes"),
        total("weight", is_payment("target")).alias("hits"),
    )
    probabilities = compute_hitting_probability(
        pages, transitions.filter(~is_payment("target"))
    )
    return probabilities.toDF("page", "visits", "direct_payments", "chance")


@query
def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score goods and store pages by how visitors navigate between them."""
    return rank_pages(Shop(spark, data_dir).events())


@query
def page_depth_from_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from search and identify unreachable pages."""
    return compute_click_depth(Shop(spark, data_dir).events())


@query
def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page by the probability that a visitor on it pays before leaving."""
    return compute_payment_probability(Shop(spark, data_dir).events())
