"""Tests for the large-graph random walk code path, using a small graph."""

import pytest

from shoptrail.operators.walks import compute_hitting_probability
from tests.compare import collect_rows
from tests.made_up import make_df


def test_blockwise_hitting_probabilities_stay_accurate_when_converged_nodes_are_pruned(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(
        "shoptrail.operators.walks.LEAST_PACKED_TERMS", 40, raising=False
    )
    nodes = [(str(n), 100, 0) for n in range(40)] + [
        ("40", 2, 1),
        ("x", 9, 0),
        ("y", 9, 0),
    ]
    edges = [(str(n), str(n + 1), 1) for n in range(40)] + [
        ("x", "y", 9),
        ("y", "x", 8),
    ]
    probabilities_df = compute_hitting_probability(
        make_df(spark, "node string, outcomes bigint, hits bigint", nodes),
        make_df(spark, "source string, target string, weight bigint", edges),
    )
    expected = {str(n): 0.5 * 0.01 ** (40 - n) for n in range(41)} | {"x": 0, "y": 0}
    actual = collect_rows(probabilities_df.select("node", "chance"))
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, rel=1e-6, abs=0
    )
    assert any("Exchange hashpartitioning(block" in plan for plan in written_plans)
