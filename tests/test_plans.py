"""Tests for the physical plan properties that jobs rely on at scale."""

import re

from shoptrail.plans.dashboard.totals import count_batch_totals, count_totals
from shoptrail.plans.lookups.enrich import enrich
from shoptrail.plans.sales.revenue import top_goods_per_day
from shoptrail.plans.search.outcomes import search_revenue_attribution
from shoptrail.plans.search.wording import normalized_keyword_counts
from shoptrail.plans.shop import Shop
from shoptrail.session import session_settings
from tests.compare import assert_same_rows, get_final_plan, get_shuffle_partition_counts


def test_totals_use_single_scan_and_no_python_udfs(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    plan = get_final_plan(count_totals(shop.log_events(), shop.lookups()))
    assert plan.count("ReadSchema: struct<line:string>") == 1
    assert "Python" not in plan


def test_top_goods_pushes_down_filters_prunes_columns_and_limits_before_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(top_goods_per_day(spark, sample_dir))
    assert "StringStartsWith(action_url,/pay)" in plan
    assert "ReadSchema: struct<ts:timestamp,action_url:string>" in plan
    assert "row_number(), 10, Partial" in plan


def test_keyword_normalization_udf_is_evaluated_once(spark, sample_dir):
    assert (
        get_final_plan(normalized_keyword_counts(spark, sample_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_lookups_are_filtered_by_batch_keys_before_parsing(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    small_batch_plan = get_final_plan(
        count_batch_totals(shop.events().limit(10), shop.lookups())
    )
    for key in ("ip", "user_id", "goods_id"):
        assert f"PushedFilters: [IsNotNull({key}), In({key}" in small_batch_plan
    large_batch_plan = get_final_plan(count_batch_totals(shop.events(), shop.lookups()))
    assert (
        large_batch_plan.rindex("from_json")
        < re.search(r"BroadcastHashJoin \[ip#.*LeftSemi", large_batch_plan).start()
    )


def test_price_join_input_is_filtered_to_payments(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(enrich(shop.events(), shop.lookups()))
    join_input_match = re.search(
        r"cast\(goods_id#\d+ as binary\) AS _recoded_key.*?FileScan", plan, re.S
    )
    payment_filter_pattern = (
        r"Filter CASE WHEN StartsWith\(\S+ /pay\) THEN isnotnull.* ELSE false"
    )
    assert re.search(payment_filter_pattern, join_input_match[0])


def test_attribution_prices_only_payments_and_scales_partitions(
    spark, busy_dir, written_plans
):
    assert_same_rows(
        search_revenue_attribution(spark, busy_dir), [("hat", 30, 30, 3000)]
    )
    assert re.search(
        r"StartsWith\(\S+ /pay\) THEN isnotnull.* ELSE false", written_plans[0]
    )
    assert get_shuffle_partition_counts(*written_plans) == {13}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
