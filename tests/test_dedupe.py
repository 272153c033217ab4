"""Tests for source scans and row routing in streaming deduplication. All requests are synthetic."""

import pytest

from shoptrail.plans.logs.parsing import FIELDS
from shoptrail.plans.shop import Shop
from shoptrail.streaming.event_time import dedupe_job
from shoptrail.streaming.windowed import WindowedJob, is_on_time
from tests.compare import assert_same_rows
from tests.made_up import add_file, at, make_event


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends a file of events and returns the full event stream."""

    def append_events(*rows):
        add_file(tmp_path, "access_events", rows)
        return Shop(spark, str(tmp_path)).stream("access_events")

    return append_events


def test_late_rows_require_no_extra_scan(arrive, output):
    rows = [make_event("1", n, "/", delay=200 * n) for n in range(10)]
    with dedupe_job(arrive(*rows), output).running(False, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()
    num_input_rows = sum(
        batch.numInputRows for query in queries for batch in query.recentProgress
    )
    assert num_input_rows == 2 * len(rows)


def test_routes_edge_case_rows_without_copying_backlog(arrive, output, written_plans):
    on_time = [
        make_event(None, 0, None, None),
        make_event("", 0, "", ""),
        make_event("1", 0, "/", delay=600),
    ]
    late = [
        make_event("1", 0, "/", delay=601),
        ("1", "ip", None, "/", at(0)),
        (None,) * 5,
    ]
    job = dedupe_job(arrive(*on_time * 2, *late * 2), output).finish()
    assert_same_rows(job.read("requests"), [row[:4] for row in on_time])
    assert_same_rows(job.read("late_events"), late * 2)
    assert job.read("behind_watermark").isEmpty()
    assert not any("FileScan parquet [closed" in plan for plan in written_plans)


def test_early_and_late_rows_neither_advance_nor_fall_behind_watermark(
    arrive, output, monkeypatch
):
    monkeypatch.setattr("shoptrail.streaming.job.BATCHES_PER_REWRITE", 0)
    first = make_event("1", 5_000, "/")
    second = make_event("1", 5_001, "/")
    early = make_event("2", 9_000, "/", delay=-4_000)
    late = make_event("2", 0, "/", delay=5_002)
    dedupe_job(arrive(early, first), output).catch_up(emit_due=False)
    job = dedupe_job(arrive(first, second, late), output).finish()
    assert_same_rows(job.read("requests"), [first[:4], second[:4]])
    assert_same_rows(job.read("late_events"), [early, late])
    assert job.read("behind_watermark").isEmpty()


def test_rows_arriving_during_final_flush_are_retained(arrive, output, monkeypatch):
    first = make_event("1", 5_000, "/")
    last = make_event("1", 9_000, "/")
    late = make_event("2", 0, "/", delay=9_001)
    behind_watermark = make_event("3", 0, "/")
    job = dedupe_job(arrive(first, last), output).catch_up()
    original_catch_up = job.catch_up

    def catch_up_then_append(emit_due=True):
        original_catch_up(emit_due)
        arrive(last, late, behind_watermark)

    monkeypatch.setattr(job, "catch_up", catch_up_then_append)
    with pytest.raises(RuntimeError, match="not in order"):
        job.finish()
    assert_same_rows(job.read("requests"), [first[:4], last[:4]])
    assert_same_rows(job.read("late_events"), [late])
    assert_same_rows(job.read("behind_watermark"), [behind_watermark])


def test_resumes_from_output_with_file_sink_for_late_rows(spark, arrive, output):
    on_time = make_event("1", 0, "/")
    late = make_event("1", 0, "/", delay=601)
    events = arrive(on_time, late)
    initial_job = WindowedJob(events, output)
    requests = (
        initial_job.with_watermark(initial_job.timely)
        .groupBy(*FIELDS)
        .count()
        .drop("count")
    )
    initial_job.emit("requests", requests)
    initial_job.append_to("late_events", events.filter(~is_on_time()))
    initial_job.catch_up(emit_due=False)
    job = dedupe_job(arrive(on_time, late), output).finish()
    assert_same_rows(job.read("requests"), [on_time[:4]])
    assert_same_rows(spark.read.parquet(job.path("late_events")), [late, late])
