"""Modularity-based community detection using the Louvain method, with parallel node moves.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Each node moves to the
neighbouring community with the highest modularity gain. Each community is then collapsed into one
node of a much smaller graph, and the process repeats.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
)

from shoptrail.functions.numbers import total
from shoptrail.operators.joins import balanced_join, repeated_join
from shoptrail.operators.sums import sum_in_blocks
from shoptrail.sources.scratch import materialize, materialize_with_metrics


def detect_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Detect communities in an undirected edge list with three columns: two endpoints and a weight.

    Returns each `node` with its weighted `degree` and its `community` label. Labels only propagate
    along edges. Both local moving and aggregation repeat until modularity converges, that is, until
    a step improves it by less than `tolerance`.
    """
    links = links.toDF("node", "other", "weight")
    # Assign node IDs in name order, since IDs are used to break ties.
    endpoints = links.select(explode(array("node", "other")).alias("name")).distinct()
    ids = materialize(
        endpoints.orderBy("name").withColumn("id", monotonically_increasing_id())
    )
    links, nodes, total_volume, modularity = _aggregate_graph(links, ids)
    assignments = nodes
    while total_volume:
        labels = _optimize_modularity(links, nodes, total_volume, tolerance).select(
            "node", "community"
        )
        links, nodes, _, new_modularity = _aggregate_graph(links, labels)
        if new_modularity > modularity:
            assignments = _relabel(assignments, "community", labels)
        if new_modularity < modularity + tolerance:
            break
        modularity = new_modularity
    names = ids.select("id", "name")
    named_assignments = _relabel(
        _relabel(assignments, "node", names), "community", names
    )
    return named_assignments.select("node", "degree", "community")


def _aggregate_graph(
    links: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame, int, float]:
    """Collapse nodes that share a label into one node.

    Returns the new graph's edges, nodes (each in its own community), total volume and modularity.
    """
    endpoints = "node", "other"
    links, edge_metrics = materialize_with_metrics(
        _relabel(_relabel(links, "node", labels), "other", labels)
        .groupBy(least(*endpoints).alias("node"), greatest(*endpoints).alias("other"))
        .agg(F.sum("weight").alias("weight")),
        whole=2 * total("weight"),
        inside=2 * total("weight", col("node") == col("other")),
    )
    total_volume = edge_metrics["whole"]
    nodes, node_metrics = materialize_with_metrics(
        links.select(explode(array(*endpoints)).alias("node"), "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"), col("node").alias("community")),
        by_chance=total(F.pow(col("degree") / max(total_volume, 1), 2)),
    )
    return (
        links,
        nodes,
        total_volume,
        edge_metrics["inside"] / max(total_volume, 1) - node_metrics["by_chance"],
    )


def _optimize_modularity(
    links: DataFrame, nodes: DataFrame, whole: int, tolerance: float
) -> DataFrame:
    """Run local moves until convergence. Each sweep reports the modularity of its input."""
    best_nodes, best_modularity = nodes, -1.0
    with _prepare_local_moves(links, nodes, whole) as move_nodes:
        while True:
            moved, metrics = materialize_with_metrics(
                move_nodes(nodes), modularity=total("share"), hoped_for=total("gain")
            )
            if metrics["modularity"] < best_modularity + tolerance:
                return nodes if metrics["modularity"] > best_modularity else best_nodes
            if metrics["hoped_for"] < tolerance:
                return moved
            best_nodes, best_modularity, nodes = (
                nodes,
                metrics["modularity"],
                moved.drop("share", "gain"),
            )


@contextmanager
def _prepare_local_moves(
    links: DataFrame, nodes: DataFrame, whole: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that moves every node to the community with the highest modularity gain.

    `whole` is the graph's total volume. A node's `share` is its modularity contribution before the
    move, and its `gain` is the improvement if no other node moved. Edges are partitioned once for
    all sweeps, which shuffle only the nodes and their edge weights to each community. A zero-weight
    self-loop, flagged by `stays`, keeps each node's current community among its candidates.

    Two neighbours that chose each other's community would oscillate forever, so a node only moves
    to a community whose volume (the sum of its members' degrees) is greater than that of its own.
    """
    non_loop_edges = links.filter("node != other")
    arcs = (
        non_loop_edges.union(non_loop_edges.select("other", "node", "weight"))
        .selectExpr("*", "0L AS degree", "0L AS stays")
        .union(
            nodes.selectExpr(
                "node", "node AS other", "0L AS weight", "degree", "1L AS stays"
            )
        )
    )
    num_arcs = arcs.count()
    schema = nodes.schema.toNullable().add("share", "double").add("gain", "double")

    def choose_communities(candidates: pa.Table) -> pa.Table:
        node, community, volume, weight, degree, is_current = (
            c.to_numpy() for c in candidates.columns
        )
        current = np.flatnonzero(is_current)
        last = np.searchsorted(node, node[current], "right") - 1
        degree = np.repeat(degree[current], np.diff(last, prepend=-1))
        gain = weight - degree / whole * (volume - is_current * degree)
        best = np.lexsort((community, volume, is_current, gain, node))[last]
        is_tied = volume[best] == volume[current]
        can_move = np.where(
            is_tied,
            community[best] > community[current],
            volume[best] > volume[current],
        )
        chosen = np.where(can_move, best, current)
        contribution = gain[current] / whole - (degree[current] / whole) ** 2
        move_gain = 2 * (gain[chosen] - gain[current]) / whole
        return pa.table(
            [
                node[current],
                degree[current],
                community[chosen],
                contribution,
                move_gain,
            ],
            schema.names,
        )

    def move_nodes(nodes: DataFrame) -> DataFrame:
        volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
        with_volumes = balanced_join(nodes, volumes, "community")
        keys = ["node", "option", "volume"]
        candidates = join_arcs(
            with_volumes.selectExpr("node AS other", "community AS option", "volume")
        )
        candidates = candidates.select(*keys, "weight", "degree", "stays")
        return sum_in_blocks(candidates, keys, num_arcs, choose_communities, schema)

    with repeated_join(arcs, ["other"], spread_by="node") as join_arcs:
        yield move_nodes


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = balanced_join(df, labels.toDF(column, "label"), column)
    return joined.withColumn(column, col("label")).drop("label")
