"""Tests for shuffle behavior in community detection."""

from shoptrail.plans.pages.related import goods_communities
from tests.compare import assert_same_rows, get_shuffle_partition_counts


def test_iterations_reuse_cached_edges_and_shuffle_by_block(
    spark, busy_dir, written_plans
):
    assert_same_rows(
        goods_communities(spark, busy_dir), [("7", 30, "7"), ("8", 30, "7")]
    )
    iteration_plans = [plan for plan in written_plans if "hoped_for" in plan]
    assert iteration_plans and all(
        "InMemoryTableScan" in plan for plan in iteration_plans
    )
    assert all("Exchange hashpartitioning(block" in plan for plan in iteration_plans)
    assert get_shuffle_partition_counts(written_plans[0]) == {13}
