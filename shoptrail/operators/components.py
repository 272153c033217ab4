"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in roughly O(log n) iterations even on a long chain, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns each `node` linked to another node, with its component's smallest node as `component`.
    """
    edges = edges.toDF("node", "other").filter(col("node") != col("other"))
    while True:
        edges = materialize(edges.distinct())
        arcs = edges.union(edges.select("other", "node"))
        # Converged when each component is a star: every node but the smallest has degree one.
        nodes, metrics = materialize_with_metrics(
            arcs.groupBy("node").agg(
                least(F.min("other"), "node").alias("component"),
                count("*").alias("degree"),
            ),
            unsettled=count_if((col("component") < col("node")) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "component")
        edges = _small_star(_large_star(arcs, nodes))


def _large_star(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    arcs_to_larger = arcs.filter(col("other") > col("node"))
    return (
        balanced_join(arcs_to_larger, nodes, "node")
        .select("other", "component")
        .toDF("node", "other")
    )


def _small_star(arcs_to_smaller: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = arcs_to_smaller.groupBy("node").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        balanced_join(arcs_to_smaller, min_neighbours, "node")
        .select(source, "least")
        .toDF("node", "other")
    )
