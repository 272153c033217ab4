"""Test dashboard rules against manually calculated results, and verify batch job reruns."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shoptrail.plans.dashboard import jobs
from shoptrail.plans.dashboard.editions import publish_feed_editions
from shoptrail.plans.dashboard.feeds import PublishedFeeds, read_feed
from shoptrail.plans.dashboard.restatement import DailyTotalsStore, restate_late_days
from shoptrail.plans.dashboard.totals import count_totals
from shoptrail.plans.logs.ingest import (
    ingest_access_log,
    ingest_lines,
    quarantine_log_lines,
)
from shoptrail.plans.logs.replay import replay_access_log
from shoptrail.plans.lookups import loads
from shoptrail.plans.lookups.current import decode_locations
from shoptrail.plans.shop import Shop
from shoptrail.sources.log_files import read_log_files
from shoptrail.sources.store import StoredTable
from shoptrail.streaming.dashboard import stream_dashboard
from shoptrail.streaming.locations import stream_location_upserts
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, select
from tests.made_up import (
    add_file,
    make_location_response,
    at,
    generate_edge_case_tables,
    make_event,
    write_tables,
)
from tests.pinned import EMPTY_FEEDS, EXPECTED_FEEDS, LINES, write_sample_shop


def read_all_feeds(output: str) -> dict[str, list]:
    return {name: read_feed(output, name) for name in EXPECTED_FEEDS}


def test_backfill_publishes_feeds_and_rerun_overwrites_them(spark, tmp_path, output):
    rejects = StoredTable(spark, f"{output}/backfill_rejects")
    jobs.backfill_dashboard(spark, write_sample_shop(tmp_path / "full", LINES), output)
    assert read_all_feeds(output) == EXPECTED_FEEDS
    assert_same_rows(rejects.read().select("line"), zip(LINES[-2:]))
    jobs.backfill_dashboard(spark, write_sample_shop(tmp_path / "empty", []), output)
    assert read_all_feeds(output) == EMPTY_FEEDS
    assert rejects.read().isEmpty()


def test_stream_publishes_expected_feeds(spark, tmp_path):
    feeds = stream_dashboard(spark, write_sample_shop(tmp_path, LINES))
    assert {
        name: json.loads(text) for name, text in collect_rows(feeds)
    } == EXPECTED_FEEDS


def test_feeds_from_stored_counters(spark, awkward_dir, output):
    rows = sorted(
        collect_rows(jobs.publish_dashboard_feeds(spark, awkward_dir, output))
    )
    counters = select(
        "SELECT * FROM counters ORDER BY total DESC, entry DESC", awkward_dir
    )
    cities = [row[1:] for row in counters if row[0] == "city"]
    geocoded_cities = [
        row for row in cities if row[2] is not None and abs(row[2]) <= 180
    ]
    expected = {
        "citysort": cities[:5],
        "cityloca": geocoded_cities,
        "transactionamount": [("", -5)],
        "sexratio": [("男", 0), ("女", 41)],
        "searchhot": [row[1:] for row in counters if row[0] == "keyword"][:7],
    }
    assert [row[:4] for row in rows] == sorted(
        (feed, n, *entry[:2])
        for feed in expected
        for n, entry in enumerate(expected[feed], 1)
    )
    feeds = read_all_feeds(output)
    assert feeds == {
        feed: [json.loads(r[4]) for r in rows if r[0] == feed] for feed in expected
    }
    assert [(point["lng"], point["lat"]) for point in feeds["cityloca"]] == [
        r[2:] for r in geocoded_cities
    ]


def test_counter_merge_is_idempotent(spark, awkward_dir, output):
    jobs.merge_stored_counters(spark, awkward_dir, output)
    rerun_df = jobs.merge_stored_counters(spark, f"{awkward_dir}/", output)
    assert_matches_sql(rerun_df, jobs.merge_stored_counters, awkward_dir)


def test_counter_merge_processes_each_file_once_even_after_backfill(
    spark, tmp_path, output
):
    def merge_and_get_amount():
        counters = jobs.merge_stored_counters(spark, data_dir, output)
        return collect_rows(counters.filter("metric = 'amount'"))[0][2:]

    data_dir = write_sample_shop(tmp_path, LINES)
    add_file(data_dir, "stored_counters", [("amount", "", "1000", None, None)])
    add_file(data_dir, "access_events", [make_event("1", 0, "/pay/7")])
    assert merge_and_get_amount() == (1000, 100, 1100)
    add_file(data_dir, "access_events", [make_event("1", 0, "/pay/7")])
    assert merge_and_get_amount() == merge_and_get_amount() == (1000, 200, 1200)
    jobs.backfill_dashboard(spark, data_dir, output)
    assert merge_and_get_amount() == (1450, 200, 1650)


@pytest.mark.parametrize("query", [restate_late_days, publish_feed_editions])
def test_load_split_across_two_runs_is_fully_counted(spark, tmp_path, output, query):
    tables = generate_edge_case_tables()
    events = tables.pop("access_events")
    assert events[799][-1].date() == events[800][-1].date()
    data_dir = write_tables(tmp_path, access_events=events[:800], **tables)
    query(spark, data_dir, output)
    add_file(data_dir, "access_events", events[800:])
    assert_matches_sql(query(spark, data_dir, output), query, data_dir)
    files = set(Path(output).rglob("*"))
    assert_matches_sql(query(spark, data_dir, output), query, data_dir)
    assert set(Path(output).rglob("*")) == files


def test_each_edition_matches_feeds_as_of_its_cutoff(
    spark, awkward_dir, tmp_path, output
):
    shop = Shop(spark, awkward_dir)
    baseline_dir = str(tmp_path / "plain")
    publish_feed_editions(spark, awkward_dir, output)
    cutoffs = {"editions/2024-03-10.json": "2024-03-11", "feeds.json": "2025-01-01"}
    for manifest, cutoff in cutoffs.items():
        events = shop.events().filter(f"received_at < '{cutoff} 00:00:00Z'")
        PublishedFeeds(spark, baseline_dir).publish(
            count_totals(events, shop.lookups())
        )
        files = json.loads(Path(output, manifest).read_bytes())["feeds"]
        edition = {
            name: json.loads(Path(output, files[name]).read_bytes()) for name in files
        }
        assert edition == read_all_feeds(baseline_dir)


def test_city_must_be_a_string_in_a_valid_json_response(spark, tmp_path):
    # Synthetic responses that are deliberately malformed.
    malformed = [make_location_response(city) for city in ([], False, 123, {"a": "bc"})]
    malformed += [
        make_location_response("北京市") + suffix
        for suffix in (",{}] junk", ',{"address":""}]', " x", "]")
    ]
    docs = [
        (n, "192.0.2.1", body, at(0))
        for n, body in enumerate([make_location_response("深圳市"), *malformed])
    ]
    shop = Shop(spark, write_tables(tmp_path, location_docs=docs))
    cities = decode_locations(shop.table("location_docs")).select("city")
    assert_same_rows(cities, [("深圳",), *[(None,)] * len(malformed)])
    locations = stream_location_upserts(spark, shop.data_dir).select(
        "city", "needs_refetch"
    )
    assert collect_rows(locations) == [("深圳", True)]


def test_reingesting_a_file_adds_no_duplicates(spark, awkward_dir, output):
    lines = Shop(spark, awkward_dir).table("access_log")
    ingest_lines(lines.filter(col("log_file") < "2"), output)
    assert_matches_sql(ingest_lines(lines, output), ingest_access_log, awkward_dir)
    quarantined_df = quarantine_log_lines(spark, awkward_dir, output)
    assert_matches_sql(quarantined_df, quarantine_log_lines, awkward_dir)
    partitions = {folder.name for folder in Path(output).glob("events/*/event_day=*")}
    assert partitions == {
        "event_day=2024-03-10",
        "event_day=__HIVE_DEFAULT_PARTITION__",
    }


def test_replay_exports_or_rejects_each_action_exactly_once(spark, awkward_dir, output):
    replay_access_log(spark, awkward_dir, output)
    exported_df = replay_access_log(spark, awkward_dir, output)
    log_df = read_log_files(
        spark, StoredTable(spark, f"{output}/replay_lines").folders()
    )
    assert_same_rows(log_df.select("line"), collect_rows(exported_df.select("line")))
    rejected_df = StoredTable(spark, f"{output}/unexported_actions").read()
    action_ids = exported_df.select("action_id").union(rejected_df.select("action_id"))
    assert_same_rows(
        action_ids, select("SELECT action_id FROM replay_actions", awkward_dir)
    )


def test_incremental_restatement_produces_same_revisions_after_crash(
    spark, awkward_dir, output
):
    restate_late_days(spark, awkward_dir, output, as_of=date(2024, 3, 11))
    restate_late_days(spark, awkward_dir, output, as_of=date(2024, 3, 14))
    # Remove the _SUCCESS marker to simulate the job being killed during the last write.
    Path(DailyTotalsStore(spark, output).revisions.folders()[-1], "_SUCCESS").unlink()
    assert DailyTotalsStore(spark, output).last_load() == date(2024, 3, 10)
    restate_late_days(spark, awkward_dir, output)
    rerun_df = restate_late_days(spark, awkward_dir, output)
    assert_matches_sql(rerun_df, restate_late_days, awkward_dir)
    sql = """SELECT ts::DATE, count(*), count(paid_id), count(DISTINCT user_id)
             FROM requests WHERE ts IS NOT NULL GROUP BY ALL"""
    daily_totals = DailyTotalsStore(spark, output).totals.read()
    metrics = daily_totals.select("event_day", "events", "payments", "visitors")
    assert_same_rows(metrics, select(sql, awkward_dir))
