"""Random walks and shortest paths on a directed graph, implemented as iterative joins.

A graph consists of an edge table (`source`, `target`, `weight`) and a node table (`node`,
`outcomes`), where `outcomes` is a total count that includes the node's outgoing edge weights. Every
loop stops once the required accuracy is guaranteed, never after a fixed number of passes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.operators.joins import balanced_join, repeated_join
from shoptrail.operators.sums import sum_in_blocks
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Iterations to run as one query before materializing the result and checking convergence.
ITERATIONS_PER_PASS = 6

# Web graphs typically converge within this many passes or hops. Exceeding them suggests long
# chains, such as those left by a crawler, so each further pass halves the chain length.
TYPICAL_PASSES = 5
TYPICAL_HOPS = 8

# Minimum edge count at which a compressed shuffle pays off. Packed sums keep 28 of a double's 52
# mantissa bits, for a relative error of at most 2e-9 and no added risk of underflow.
LEAST_PACKED_TERMS = 250_000
_HEADROOM_BITS = 24


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Add each node's PageRank `score`, accurate to a relative `tolerance`. Scores sum to 1.

    Scores are proportional to the solution of x = 1 + damping * (incoming contributions), so
    dangling nodes need no special handling. If no node's residual (`slack`) exceeds e in magnitude,
    the relative error of every x is at most e.
    """
    nodes, num_nodes, transitions = _index_graph(nodes, edges)
    base = nodes.select(col("id").alias("node"), lit(1.0).alias("value"))
    terms = transitions.select("target", "source", damping * col("share"))
    terms = materialize(terms.toDF("node", "input", "factor"))
    value, residual = col("value"), col("slack")
    state = base.withColumns({"value": lit(0.0), "slack": lit(1.0)})
    with _jacobi_iteration(base, terms, slack_is_gain=True) as run_pass:
        while num_nodes:
            state, metrics = materialize_with_metrics(
                run_pass(state),
                values=F.sum(value),
                slacks=F.sum(residual),
                least=F.min(residual),
                most=F.max(residual),
            )
            # Rescale x so the residuals sum to zero, removing their slowest-decaying component.
            scale = num_nodes / (num_nodes - metrics["slacks"])
            error = max(
                abs(scale * metrics[bound] + 1 - scale) for bound in ("least", "most")
            )
            if (1 + error) <= (1 + tolerance) * (1 - error):
                state = state.withColumn("value", value / metrics["values"])
                break
            state = state.withColumns(
                {"value": value * scale, "slack": residual * scale + 1 - scale}
            )
    return nodes.join(state.selectExpr("node AS id", "value AS score"), "id").drop("id")


def compute_hitting_probability(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Add `chance`, the probability that a walk from each node hits the goal, within `tolerance`.

    Of a node's outcomes, `hits` reach the goal, its edges continue the walk, and the rest terminate
    it. Every walk must eventually terminate. The true probability lies between the fraction of
    walks that have hit the goal so far and that fraction plus `slack`, the fraction still active.
    """
    nodes, _, transitions = _index_graph(nodes, edges)
    base, terms = _eliminate_self_loops(
        nodes.selectExpr("id AS node", "hits / outcomes AS value"),
        materialize(transitions.toDF("node", "input", "factor")),
    )
    state = _solve_probabilities(base, terms, tolerance)
    value = col("value")
    slack = col("slack")
    probability = when(value > 0, least(value / (1 - slack), lit(1.0))).otherwise(0.0)
    return nodes.join(
        state.select("node", probability).toDF("id", "chance"), "id"
    ).drop("id")


def compute_shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes`, with its shortest distance in `hops`."""
    links = edges.filter(col("source") != col("target"))
    links = links.selectExpr("target AS node", "source AS input", "1 AS length")
    distances = start_nodes.select(
        "node", lit(0).alias("hops"), lit(True).alias("improved")
    )
    for iteration in count(1):
        frontier = distances.filter("improved").select(
            col("node").alias("input"), "hops"
        )
        frontier_links = balanced_join(links, frontier, "input")
        candidates = frontier_links.selectExpr("node", "hops + length AS offer")
        min_hops = least(F.min("offer"), F.min("hops"))
        previous_hops = F.min("hops")
        distances, metrics = materialize_with_metrics(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_hops.alias("hops"),
                (~min_hops.eqNullSafe(previous_hops)).alias("improved"),
            ),
            improvements=count_if("improved"),
        )
        if not metrics["improvements"]:
            break
        if iteration >= TYPICAL_HOPS:
            links = _contract_edges(links, start_nodes)
            # Reset the frontier, since contraction may have added an edge to any visited node.
            distances = distances.withColumn("improved", lit(True))
    return distances.select("node", "hops")


def _index_graph(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int, DataFrame]:
    """Return the nodes with an integer `id`, the node count, and the edges keyed by those ids.

    Each edge has its transition probability as `share`. Joining and grouping on integers is
    several times faster than on strings.
    """
    nodes, num_nodes = materialize_with_count(
        nodes.withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.selectExpr("node AS source", "id AS source_id", "outcomes")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    transitions = balanced_join(
        balanced_join(edges, sources, "source"), targets, "target"
    ).selectExpr(
        "source_id AS source", "target_id AS target", "weight / outcomes AS share"
    )
    return nodes, num_nodes, transitions


@contextmanager
def _jacobi_iteration(
    base: DataFrame, terms: DataFrame, slack_is_gain: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that iterates value <- base + A value and slack <- A slack for one pass.

    `terms` holds the matrix A. It is partitioned once, so each pass shuffles only the state.
    With `slack_is_gain`, slack is the increment that the next iteration adds to the value. Only
    that increment is propagated, and each node retains its value through a self-loop marked `own`.
    """
    constant = base.withColumn("slack", lit(0.0))
    estimated_rows = terms.count() + base.count()
    value_expr = "IF(own, value + slack, 0)" if slack_is_gain else "factor * value"
    if slack_is_gain:
        self_loops = base.selectExpr(
            "node", "node AS input", "0D AS factor", "true AS own"
        )
        terms = terms.unionByName(self_loops, allowMissingColumns=True)

    def sum_by_node(contributions: DataFrame) -> DataFrame:
        if estimated_rows >= LEAST_PACKED_TERMS:
            return sum_in_blocks(
                contributions, ["node"], estimated_rows, spare_bits=_HEADROOM_BITS
            )
        sums = F.sum("value").alias("value"), F.sum("slack").alias("slack")
        return contributions.groupBy("node").agg(*sums)

    def run_pass(state: DataFrame) -> DataFrame:
        for _ in range(ITERATIONS_PER_PASS):
            joined = join_terms(state.withColumnRenamed("node", "input"))
            contributions = joined.selectExpr(
                "node", f"{value_expr} AS value", "factor * slack AS slack"
            )
            state = sum_by_node(
                contributions if slack_is_gain else contributions.unionByName(constant)
            )
        return state

    with repeated_join(terms, ["input"], spread_by="node") as join_terms:
        yield run_pass


def _solve_probabilities(
    base: DataFrame, terms: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate until slack <= `tolerance` * value for every node that can reach the goal."""
    value, slack = col("value"), col("slack")
    state = base.withColumns({"value": lit(0.0), "slack": lit(1.0)})
    num_reaching_goal = 0
    num_passes = TYPICAL_PASSES
    converged_states = []
    while True:
        with _jacobi_iteration(base, terms) as run_pass:
            for _ in range(num_passes):
                state, metrics = materialize_with_metrics(
                    run_pass(state),
                    hopeful=count_if(value > 0),
                    vague=count_if((value > 0) & (slack > tolerance * value)),
                )
                # If a pass finds no new node with a path to the goal, the rest cannot reach it.
                if not metrics["vague"] and metrics["hopeful"] == num_reaching_goal:
                    return reduce(
                        lambda a, b: a.unionByName(b), converged_states, state
                    )
                num_reaching_goal = metrics["hopeful"]
        if terms.count() >= LEAST_PACKED_TERMS:
            # Remove converged nodes so a few slow ones don't force more passes over a large graph.
            # Their remaining error is deducted from the tolerance for the other nodes.
            error = tolerance / 10
            is_converged = slack <= error * value
            converged_states.append(state.filter(is_converged))
            base, terms = _eliminate_converged_nodes(base, terms, converged_states[-1])
            state = state.filter(~is_converged)
            tolerance = (1 + tolerance) / (1 + error) - 1
            num_reaching_goal = state.filter(value > 0).count()
        base, terms = _eliminate_self_loops(*_inline_single_term_equations(base, terms))
        num_passes = 1


def _eliminate_converged_nodes(
    base: DataFrame, terms: DataFrame, converged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the remaining nodes' equations, with `converged` values substituted as constants."""
    base = materialize(base.join(converged, "node", "left_anti"))
    active_terms = balanced_join(terms, base, "node", "left_semi")
    converged_values = converged.selectExpr("node AS input", "value")
    terms = materialize(balanced_join(active_terms, converged_values, "input", "left"))
    contributions = base.unionByName(
        terms.selectExpr("node", "factor * value AS value")
    )
    base = materialize(contributions.groupBy("node").agg(F.sum("value").alias("value")))
    return base, terms.filter(col("value").isNull()).drop("value")


def _find_single_input_nodes(edges: DataFrame, weight_col: str) -> DataFrame:
    """Return nodes of in-degree 1 as `input`, with predecessor `origin` and edge weight `relayed`."""
    incoming = edges.groupBy("node").agg(
        F.count("*"), F.min("input"), F.min(weight_col)
    )
    return (
        incoming.toDF("input", "links", "origin", "relayed")
        .filter("links = 1")
        .drop("links")
    )


def _contract_edges(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Rewire edges to bypass nodes of in-degree 1, except for start nodes."""
    chain_nodes = _find_single_input_nodes(edges, "length").join(
        start_nodes.toDF("input"), "input", "left_anti"
    )
    return materialize(
        balanced_join(edges, chain_nodes, "input", "left")
        .groupBy("node", coalesce("origin", "input").alias("input"))
        .agg(F.min(col("length") + zero_if_null("relayed")).alias("length"))
        .filter(col("node") != col("input"))
    )


def _inline_single_term_equations(
    base: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Substitute each single-term equation into the equations that reference it."""
    chain_nodes = _find_single_input_nodes(terms, "factor").join(
        base.withColumnRenamed("node", "input"), "input"
    )
    expanded = materialize(
        balanced_join(terms, chain_nodes, "input", "left")
        .groupBy("node", coalesce("origin", "input").alias("input"))
        .agg(
            total(col("factor") * col("value")).alias("value"),
            F.sum(col("factor") * coalesce("relayed", lit(1.0))).alias("factor"),
        )
    )
    contributions = base.unionByName(expanded.select("node", "value"))
    return contributions.groupBy("node").agg(
        F.sum("value").alias("value")
    ), expanded.drop("value")


def _eliminate_self_loops(
    base: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Solve each equation for its own node, so self-loops (page reloads) don't slow convergence."""
    is_self_loop = col("node") == col("input")
    self_loops = terms.filter(is_self_loop).select("node", col("factor").alias("stays"))

    def rescale(df: DataFrame, column: str) -> DataFrame:
        joined = balanced_join(df, self_loops, "node", "left")
        scaled = joined.withColumn(column, col(column) / (1 - zero_if_null("stays")))
        return materialize(scaled.drop("stays"))

    return rescale(base, "value"), rescale(terms.filter(~is_self_loop), "factor")
