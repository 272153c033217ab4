"""Test that event enrichment keeps partition sizes bounded."""

from shoptrail.plans.lookups.enrich import enrich_events
from tests.compare import assert_same_rows, get_shuffle_partition_counts


def test_enrichment_scales_partitions_with_input_size(spark, busy_dir, written_plans):
    agg_exprs = "count(*)", "count(keyword)", "sum(price)", "count(sex)", "count(city)"
    actual = enrich_events(spark, busy_dir).selectExpr(*agg_exprs)
    assert_same_rows(actual, [(120, 30, 3000, 4, 120)])
    assert get_shuffle_partition_counts(*written_plans) == {13}
