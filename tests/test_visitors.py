"""Tests for user erasure across runs, guest stitching window boundaries and host outages."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.logs.audit import find_outages
from shoptrail.plans.visitors.erasure import erase_inactive_users
from shoptrail.plans.visitors.guests import stitch_guests
from tests.compare import assert_same_rows
from tests.made_up import (
    add_file,
    make_location_response,
    at,
    make_event,
    make_df,
    write_tables,
)


def test_no_output_file_contains_erased_values(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        access_events=[
            make_event("gone", 0, "/pay/7", "gone ip"),
            make_event("kept", 0, "/"),
        ],
        user_profiles=[(1, "gone", "男", at(0)), (2, "kept", "女", at(20 * 86_400))],
        location_docs=[(1, "gone ip", make_location_response("深圳市"), at(0))],
    )
    erase_inactive_users(spark, data_dir, output)
    add_file(data_dir, "access_events", [make_event(None, 0, "/", "gone ip")])
    stored_df = erase_inactive_users(spark, data_dir, output).select(
        "user_id", "sex", "city"
    )
    assert_same_rows(
        stored_df, [(None, "男", "深圳"), ("kept", "女", None), (None, None, "深圳")]
    )
    contents = [
        pq.read_table(file).to_pylist() for file in Path(output).rglob("*.parquet")
    ]
    assert "kept" in str(contents) and "gone" not in str(contents)
    with pytest.raises(ValueError, match="new folder"):
        erase_inactive_users(spark, data_dir, output, date(2024, 5, 1))


def test_guest_stitching_matches_user_events_within_30_minutes_inclusive(spark):
    offsets_by_ip = {
        "a": [-1800],
        "b": [1800, 1801],
        "c": [-1800.5, 1800.5],
        "d": [-1800, 1800],
    }
    rows = [make_event(None, 700, "/", ip) for ip in offsets_by_ip]
    for ip, offsets in offsets_by_ip.items():
        rows += [
            make_event(str(user_id), 700 + seconds, "/", ip)
            for user_id, seconds in enumerate(offsets)
        ]
    stitched_df = stitch_guests(make_df(spark, "access_events", rows)).select(
        "ip", "outcome", "user_id"
    )
    expected_matches = [("a", "matched", "0"), ("b", "matched", "0")]
    assert_same_rows(
        stitched_df,
        [*expected_matches, ("c", "unmatched", None), ("d", "ambiguous", None)],
    )


def test_reports_resolved_and_ongoing_outages_but_not_site_wide_inactivity(spark):
    active_minutes = [*range(100), *range(200, 300)]
    gaps_by_host = {
        "steady": [],
        "pausing": [*range(20, 60), 70],
        "dead": range(250, 300),
    }
    rows = [
        (host, at(60 * minute))
        for host in gaps_by_host
        for minute in active_minutes * 3
        if minute not in gaps_by_host[host]
    ]
    outages_df = find_outages(make_df(spark, "web_host string, ts timestamp", rows))
    expected = [("pausing", at(1200), at(3600)), ("dead", at(15_000), None)]
    assert_same_rows(
        outages_df.select("web_host", "silent_from", "silent_until"), expected
    )


def test_erasure_uses_two_shuffled_hash_joins_without_sorting_events(
    spark, busy_dir, written_plans
):
    counts_df = (
        erase_inactive_users(spark, busy_dir).groupBy("user_id", "sex", "city").count()
    )
    assert_same_rows(counts_df, [(None, "男", "深圳", 4), (None, None, "深圳", 116)])
    plan_above_scan = written_plans[-1].partition("FileScan")[0]
    assert re.findall(r"(\w+)Join ", plan_above_scan) == ["ShuffledHash"] * 2
    assert "Sort" not in plan_above_scan
