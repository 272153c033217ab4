"""Tests for graph operators and page jobs, using exact linear solutions and synthetic graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from shoptrail.operators.communities import detect_communities
from shoptrail.operators.components import connected_components
from shoptrail.operators.walks import compute_hitting_probability, compute_shortest_hops
from shoptrail.plans.pages.graph import page_conversion_chance, page_importance
from shoptrail.plans.pages.related import goods_communities
from tests.compare import (
    assert_same_rows,
    collect_rows,
    select,
    get_shuffle_partition_counts,
)
from tests.made_up import make_df

TRANSITIONS_SCHEMA = "source string, target string, weight bigint"


def get_page_transitions(data_dir: str, page_expr: str, id_columns: str) -> list[tuple]:
    """Return (page, next page in the session) for requests with any non-null ID column."""
    sql = f"""SELECT {page_expr}, if(lead(ts) OVER trail <= ts + INTERVAL 1800 SECOND,
                                 lead({page_expr}) OVER trail, NULL)
              FROM user_requests WHERE coalesce({id_columns}) IS NOT NULL
              WINDOW trail AS (PARTITION BY user_id ORDER BY ts, action_url)"""
    return select(sql, data_dir)


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = [f"c{n}" for n in random.Random(1).sample(range(200), 200)]
    star = [f"s{n}" for n in range(50)]
    edges = [*pairwise(chain), *(("s7", leaf) for leaf in star), ("y", "x"), ("x", "y")]
    expected = [
        (node, min(group)) for group in (chain, star, ["x", "y"]) for node in group
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a string, b string", edges)), expected
    )


def test_shortest_hops_on_long_ring_with_shortcut(spark):
    ring = [(str(n), str((n + 1) % 300), 1) for n in range(300)]
    edges = make_df(
        spark,
        TRANSITIONS_SCHEMA,
        [*ring, ("20", "100", 1), ("island", "5", 1), ("9", None, 1)],
    )
    hops = compute_shortest_hops(make_df(spark, "node string", [("0",)]), edges)
    assert_same_rows(hops, [(str(n), n if n < 100 else n - 79) for n in range(300)])


def test_hitting_probability_on_long_chain_self_loop_and_cycle_without_hits(spark):
    nodes = [(str(n), 100, 0) for n in range(150)] + [
        ("150", 10**6, 1),
        ("x", 9, 0),
        ("y", 9, 0),
    ]
    edges = [(str(n), str(n + 1), 99) for n in range(150)]
    edges += [("150", "150", 10**6 - 2), ("x", "y", 9), ("y", "x", 8)]
    actual = compute_hitting_probability(
        make_df(spark, "node string, outcomes bigint, hits bigint", nodes),
        make_df(spark, TRANSITIONS_SCHEMA, edges),
    )
    expected = {str(n): 0.5 * 0.99 ** (150 - n) for n in range(151)} | {"x": 0, "y": 0}
    assert dict(collect_rows(actual.select("node", "chance"))) == pytest.approx(
        expected, rel=0.01
    )


def test_detects_communities_in_ring_of_cliques_and_isolated_pair(spark):
    groups = [[f"{group}{n}" for n in range(6)] for group in "abcde"] + [["y", "z"]]
    edges = [(*pair, 3) for group in groups for pair in combinations(group, 2)]
    edges += [(f"{a}0", f"{b}1", 1) for a, b in pairwise("abcdea")]
    communities = detect_communities(make_df(spark, TRANSITIONS_SCHEMA, edges))
    labels = {node: label for node, _, label in collect_rows(communities)}
    actual = [
        sorted(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    ]
    assert sorted(actual) == groups


def test_page_importance_solves_the_pagerank_equations(spark, sample_dir):
    transitions = get_page_transitions(sample_dir, "action_url", "viewed_id, store_id")
    index = {page: n for n, page in enumerate({page for page, _ in transitions})}
    counts = np.zeros((len(index), len(index)), dtype=int)
    for page, next_page in transitions:
        if next_page not in (None, page):
            counts[index[page], index[next_page]] += 1
    outgoing = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outgoing > 0, counts / np.maximum(outgoing, 1), 1 / len(index)
    )
    teleport = np.full(len(index), 0.15 / len(index))
    exact = np.linalg.solve(np.eye(len(index)) - 0.85 * transition_matrix.T, teleport)

    actual = {
        page: rest for page, *rest in collect_rows(page_importance(spark, sample_dir))
    }
    assert actual == {
        page: [counts[:, n].sum(), counts[n].sum(), pytest.approx(exact[n], rel=0.01)]
        for page, n in index.items()
    }
    assert sum(score for *_, score in actual.values()) == pytest.approx(1)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_conversion_probability_solves_the_markov_chain_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    page_expr = "if(paid_id IS NULL, action_url, 'pay')"
    transitions = get_page_transitions(
        data_dir, page_expr, "viewed_id, store_id, paid_id"
    )
    transitions = [transition for transition in transitions if transition[0] != "pay"]
    visits = Counter(a for a, _ in transitions)
    conversions = Counter(a for a, b in transitions if b == "pay")
    index = {page: n for n, page in enumerate(visits)}
    coefficients = np.diag(list(visits.values()))
    for page, next_page in transitions:
        if next_page in index:
            coefficients[index[page], index[next_page]] -= 1
    exact = np.linalg.solve(coefficients, [conversions[page] for page in index])

    actual = {
        page: rest
        for page, *rest in collect_rows(page_conversion_chance(spark, data_dir))
    }
    assert actual == {
        page: [visits[page], conversions[page], pytest.approx(exact[n], rel=0.01)]
        for page, n in index.items()
    }


def test_goods_communities_have_high_modularity(spark, sample_dir):
    transitions = get_page_transitions(sample_dir, "viewed_id", "viewed_id")
    edges = [(a, b) for a, b in transitions if b not in (None, a)]
    degree = Counter(goods for edge in edges for goods in edge)

    rows = collect_rows(goods_communities(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        {(a, degree[a]) for a, _ in transitions}
    )
    labels = {goods: community for goods, _, community in rows}
    assert all(
        labels[community] == community <= goods for goods, community in labels.items()
    )
    assert all(labels[goods] == goods for goods in labels if not degree[goods])
    coverage = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    volumes = Counter(labels[goods] for edge in edges for goods in edge)
    assert (
        coverage - sum((volume / degree.total()) ** 2 for volume in volumes.values())
        > 0.8
    )


def test_page_importance_scales_shuffle_partitions_and_partitions_by_block(
    spark, monkeypatch, busy_dir, written_plans
):
    monkeypatch.setattr(
        "shoptrail.operators.walks.LEAST_PACKED_TERMS", 1, raising=False
    )
    scores = dict(
        collect_rows(page_importance(spark, busy_dir).select("page", "score"))
    )
    exact = {"/item/7.html": 1 / 2.85, "/item/8.html": 1.85 / 2.85}
    assert scores == pytest.approx(exact, rel=0.01)
    assert get_shuffle_partition_counts(written_plans[0]) == {13}
    assert "Exchange hashpartitioning(block" in written_plans[-1]
