"""Tests that streaming matches batch results across micro-batches, restarts and batch replays."""

from collections import Counter
from pathlib import Path

import pytest

from shoptrail.plans.dashboard.feeds import read_feed
from shoptrail.plans.dashboard.totals import get_totals_table
from shoptrail.plans.shop import Shop
from shoptrail.sources.topics import SHOP_TOPICS, decode_records, subscribe
from shoptrail.streaming import (
    alerts,
    dashboard,
    event_time,
    handover,
    locations,
    transport,
)
from shoptrail.streaming.followers import STREAM_JOB_SPECS
from shoptrail.streaming.hot_keywords import find_heavy_hitters, hot_keywords_job
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, select
from tests.made_up import add_file, at, make_event, uncommit_last_batch
from tests.pinned import write_sample_shop

QUERY_BY_TABLE = {
    "abandoned_views": event_time.stream_abandoned_views,
    "alerts": alerts.stream_payment_alerts,
    "city_hours": event_time.stream_hourly_city_activity,
    "city_points": dashboard.stream_city_points,
    "hot_searches": event_time.stream_hot_searches_sliding,
    "hourly_amounts": dashboard.stream_amount_live_prices,
    "known_cities": locations.stream_location_upserts,
    "requests": event_time.stream_dedupe_events,
    "sessions": event_time.stream_session_spend,
    "throughput": transport.stream_interval_throughput,
}


def run_stream_with_restart(build_job, source: str, data_dir: Path, output: str):
    """Stream a table's edge-case rows from three files, simulating a crash after the second."""
    tables = made_up.generate_edge_case_tables()
    rows = tables.pop(source)
    made_up.write_tables(data_dir, **tables)
    add_file(data_dir, source, rows[: len(rows) // 5])
    add_file(data_dir, source, rows[len(rows) // 5 : len(rows) // 2])
    build_job().catch_up()
    uncommit_last_batch(output)
    add_file(data_dir, source, rows[len(rows) // 2 :])
    return build_job().finish()


@pytest.mark.parametrize("table", QUERY_BY_TABLE)
def test_streaming_jobs_recover_from_crash(spark, tmp_path, output, table):
    shop, (source, build_job) = Shop(spark, str(tmp_path)), STREAM_JOB_SPECS[table]
    job = run_stream_with_restart(
        lambda: build_job(shop.stream(source, 1), shop, output),
        source,
        tmp_path,
        output,
    )
    assert_matches_sql(
        job.read(table).drop("last_fetch_id"), QUERY_BY_TABLE[table], tmp_path
    )
    if table in ("requests", "city_hours"):
        sql = """SELECT user_id, ip, ts, action_url, received_at
                 FROM (FROM requests EXCEPT ALL FROM timely_requests)"""
        assert_same_rows(job.read("late_events"), select(sql, tmp_path))


def test_dashboard_recovers_from_crash(spark, tmp_path, output):
    shop = Shop(spark, str(tmp_path))

    def build_job():
        lines_df = decode_records(
            subscribe(spark, shop.path("log_messages"), SHOP_TOPICS, 1)
        )
        return dashboard.dashboard_job(lines_df, shop.lookups, output, with_feeds=False)

    job = run_stream_with_restart(build_job, "log_messages", tmp_path, output)
    assert_matches_sql(job.read("totals"), dashboard.metric_sink, tmp_path)
    sql = """SELECT line FROM messages WHERE topic IN ('shop_web', 'shop_app')
             AND coalesce(length(string_split(line, chr(9))[4]), 0) < 4"""
    assert_same_rows(job.read("rejects").select("line"), select(sql, tmp_path))


def test_small_keyword_summary_stays_within_error_bound(spark, tmp_path, output):
    def build_job():
        return hot_keywords_job(
            Shop(spark, str(tmp_path)).stream("access_events", 1), output, 4
        )

    summary_df = run_stream_with_restart(
        build_job, "access_events", tmp_path, output
    ).read("keyword_summary")
    exact_counts = Counter(
        word for (word,) in select("SELECT keyword FROM requests", tmp_path)
    )
    del exact_counts[None]
    approx_counts = Counter(
        {
            word: count
            for word, count, _ in collect_rows(find_heavy_hitters(summary_df, 0))
        }
    )
    assert (
        len(approx_counts) <= 4
        and summary_df.first()["all_searches"] == exact_counts.total()
    )
    assert all(
        0 <= exact_counts[word] - approx_counts[word] <= exact_counts.total() / 5
        for word in exact_counts
    )


def test_out_of_order_event_merges_two_open_sessions_after_restart(
    spark, tmp_path, output
):
    shop = Shop(
        spark, made_up.write_tables(tmp_path, goods_prices=[(1, "7", "100", at(0))])
    )

    def process_events(*rows):
        add_file(tmp_path, "access_events", rows)
        job = event_time.session_spend_job(
            shop.stream("access_events"), shop.goods, output
        )
        return collect_rows(job.catch_up().read("sessions"))

    assert (
        process_events(
            make_event("1", 0, "/pay/7"), make_event("1", 2400, "/pay/7", delay=0)
        )
        == []
    )
    emitted = process_events(
        make_event("1", 1800, "/", delay=600), make_event("2", 9000, "/")
    )
    assert emitted == [("1", at(0), at(2400), 3, 2, 200)]


def test_input_behind_watermark_raises_and_is_persisted(spark, tmp_path, output):
    def add_event_and_build_job(seconds):
        add_file(tmp_path, "access_events", [make_event("1", seconds, "/pay/7")])
        return event_time.dedupe_job(
            Shop(spark, str(tmp_path)).stream("access_events"), output
        )

    add_event_and_build_job(5000).catch_up()
    job = add_event_and_build_job(0)
    with pytest.raises(RuntimeError, match="not in order"):
        job.catch_up()
    assert collect_rows(job.read("behind_watermark")) == [make_event("1", 0, "/pay/7")]


def test_finished_job_rejects_new_input(spark, tmp_path, output):
    add_file(tmp_path, "access_events", [make_event("1", 0, "/pay/7")])
    event_time.stream_dedupe_events(spark, str(tmp_path), output)
    paths_before = set(Path(output).rglob("*"))
    add_file(tmp_path, "access_events", [make_event("1", 9000, "/pay/7")])
    with pytest.raises(RuntimeError, match="finished"):
        event_time.stream_dedupe_events(spark, str(tmp_path), output)
    assert set(Path(output).rglob("*")) == paths_before


def test_counts_ip_geolocated_after_stream_start(spark, tmp_path, output):
    rows = [
        make_event("1", 0, "/pay/7", "known later"),
        make_event("1", 1, "/", "never known"),
    ]
    shop = Shop(
        spark, made_up.write_tables(tmp_path, location_docs=[], access_events=rows)
    )
    job = event_time.hourly_city_job(
        shop.stream("access_events"), shop.locations, output
    )
    with job.running(processingTime="1 second") as [query, _]:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "location_docs",
            [(1, "known later", made_up.make_location_response("深圳市"), at(2))],
        )
        add_file(tmp_path, "access_events", [make_event("2", 9000, "/")])
        query.processAllAvailable()
    assert collect_rows(job.read("city_hours")) == [(at(0), "深圳", 1, 1, 1)]
    assert collect_rows(job.read("unlocated")) == [(at(0), "never known", "1", 1, 0)]


def test_backfill_to_live_switch_counts_records_exactly_once_after_crash(
    spark, tmp_path, output
):
    tables = made_up.generate_edge_case_tables()
    # Timestamps are not monotonic in offset order, and one partition has nothing to backfill.
    records = [
        (
            *row[:-1],
            at(0 if i < 200 and i % 3 and row[:2] != ("shop_app", 1) else 20 * 86400),
        )
        for i, row in enumerate(tables.pop("log_messages"))
    ]
    data_dir = made_up.write_tables(tmp_path, log_messages=records[:400], **tables)
    handover.switch_backfill_to_live(spark, data_dir, output)
    uncommit_last_batch(output)
    add_file(tmp_path, "log_messages", records[400:])
    partitions_df = handover.switch_backfill_to_live(spark, data_dir, output)
    assert_matches_sql(partitions_df, handover.switch_backfill_to_live, data_dir)
    assert_matches_sql(
        get_totals_table(spark, output).read(), dashboard.metric_sink, data_dir
    )


def test_hot_searches_update_across_micro_batches(spark, tmp_path, output):
    shop = Shop(spark, write_sample_shop(tmp_path, []))
    for words in ["aabbccddeeffgghhiz", "ii", "x"]:
        add_file(
            tmp_path,
            "access_events",
            [make_event("1", 0, f"/search?keyword={word}") for word in words],
        )
    dashboard.totals_job(
        shop.stream("access_events", 1), shop.lookups, output
    ).catch_up()
    ranking = " ".join(
        entry["x"] + entry["y"] for entry in read_feed(output, "searchhot")
    )
    assert ranking == "i3 h2 g2 f2 e2 d2 c2"
    assert read_feed(output, "citysort") == [{"value": "21", "content": "深圳"}]


def test_recent_payments_and_alert_cooldowns_persist_across_restarts(
    spark, tmp_path, output
):
    def add_payments_and_build_job(*seconds):
        add_file(
            tmp_path,
            "access_events",
            [make_event("1", s, f"/pay/{s % 2}") for s in seconds],
        )
        return alerts.payment_alerts_job(
            Shop(spark, str(tmp_path)).stream("access_events"), output
        )

    add_payments_and_build_job(0, 298, 299, 299).catch_up()
    add_payments_and_build_job(300, 301, 3897, 3898).catch_up()
    job = add_payments_and_build_job(3899, 3900, 3900, 3901).finish()
    assert_same_rows(job.read("alerts"), [("1", at(301), 5, 2), ("1", at(3901), 6, 2)])


def test_running_dashboard_applies_new_prices_only_to_new_payments(
    spark, tmp_path, output
):
    tables = {
        "goods_prices": [(1, "7", "100", at(0))],
        "user_profiles": [],
        "location_docs": [],
    }
    shop = Shop(spark, made_up.write_tables(tmp_path, **tables))
    add_file(tmp_path, "access_events", [make_event("1", 0, "/pay/7")])
    job = dashboard.totals_job(
        shop.stream("access_events"), shop.lookups, output, with_feeds=False
    )
    with job.running(processingTime="1 second") as [query]:
        query.processAllAvailable()
        add_file(tmp_path, "goods_prices", [(2, "7", "5", at(1))])
        add_file(tmp_path, "access_events", [make_event("1", 2, "/pay/7")])
        query.processAllAvailable()
    assert collect_rows(job.read("totals").select("metric", "total")) == [
        ("amount", 105)
    ]
