"""Tests for partition sizing and the bot threshold in the bot-filtered dashboard."""

import pytest

from shoptrail.plans.dashboard.corrections import dashboard_without_robots
from tests.compare import assert_same_rows, get_shuffle_partition_counts
from tests.made_up import make_event, write_tables


def test_bot_filtered_totals_scale_partitions_with_input_size(
    spark, busy_dir, written_plans
):
    totals = dashboard_without_robots(spark, busy_dir).select("metric", "remaining")
    assert_same_rows(
        totals, [("amount", 3000), ("city", 120), ("keyword", 30), ("sex", 4)]
    )
    assert get_shuffle_partition_counts(
        *(plan for plan in written_plans if "remaining" in plan)
    ) == {13}


@pytest.mark.parametrize(("regulars", "remaining"), [(3_999, 0), (4_000, 8)])
def test_bot_threshold_uses_exact_90th_percentile(spark, tmp_path, regulars, remaining):
    # 40,000 synthetic accounts. One more regular user raises the 90th percentile from one active
    # minute to three, so the suspect's eight active minutes are no longer an outlier.
    events = [
        make_event("suspect", 60 * minute, "/search?keyword=hat") for minute in range(8)
    ]
    for user in range(39_999):
        minutes = range(3 if user < regulars else 1)
        events += [
            make_event(str(user), 60 * minute, "/item/7.html") for minute in minutes
        ]
    data_dir = write_tables(
        tmp_path,
        access_events=events,
        goods_prices=[],
        user_profiles=[],
        location_docs=[],
    )
    expected = [("amount", "", 0, 0), ("keyword", "hat", 8, remaining)]
    assert_same_rows(dashboard_without_robots(spark, data_dir), expected)
