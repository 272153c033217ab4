"""Tests that approximate results stay within their stated error bounds."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds

from shoptrail.plans.geography.cities import (
    approx_visitor_rollup,
    roll_up_visitors,
    summarize_city_days,
)
from shoptrail.plans.logs.audit import approx_delivery_delays
from shoptrail.plans.lookups.current import get_current_locations
from shoptrail.plans.sales.revenue import approx_city_spend_quantiles
from shoptrail.plans.search.audiences import approx_audience_overlap, estimate_overlaps
from shoptrail.streaming.hot_keywords import approx_hot_keywords
from tests.compare import assert_same_rows, collect_rows, select
from tests.made_up import IPS, make_location_response, at, make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, quantile, error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + error) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - error) * len(
        values
    )


def test_delivery_delays(spark, data_dir):
    sql = """SELECT received_at::DATE, list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
             FROM requests WHERE ts IS NOT NULL GROUP BY ALL"""
    delays = dict(select(sql, data_dir))
    rows = collect_rows(approx_delivery_delays(spark, data_dir))
    assert sorted(day for day, *_ in rows) == sorted(delays)
    for day, events, late, *estimates in rows:
        assert (events, late) == (
            len(delays[day]),
            sum(delay > 600 for delay in delays[day]),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, delays[day], quantile, 0.002)


def test_city_spend_quantiles(spark, data_dir):
    sql = """SELECT city, list(spend) FROM (
                 SELECT city, user_id, coalesce(sum(price), 0)::BIGINT AS spend
                 FROM requests JOIN locations USING (ip) LEFT JOIN goods ON paid_id = goods_id
                 WHERE city || user_id || paid_id IS NOT NULL GROUP BY ALL) GROUP BY city"""
    spends = dict(select(sql, data_dir))
    rows = collect_rows(approx_city_spend_quantiles(spark, data_dir))
    assert {city: buyers for city, buyers, *_ in rows} == {
        c: len(s) for c, s in spends.items()
    }
    for city, _, median, p90 in rows:
        assert_is_quantile(median, spends[city], 0.5, 0.01)
        assert_is_quantile(p90, spends[city], 0.9, 0.01)


def test_visitor_rollup(spark, data_dir):
    sql = """SELECT city, grain, coalesce(period, min(ts)::DATE), count(*), count(DISTINCT user_id)
             FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                          unnest([ts::DATE, date_trunc('week', ts)::DATE, NULL]) AS period
                   FROM user_requests JOIN locations USING (ip))
             WHERE city IS NOT NULL GROUP BY city, grain, period"""
    exact = {row[:-1]: row[-1] for row in select(sql, data_dir)}
    actual = {
        row[:-1]: row[-1]
        for row in collect_rows(approx_visitor_rollup(spark, data_dir))
    }
    assert actual == pytest.approx(exact, rel=0.03)


def test_audience_overlap_is_exact_for_small_audiences(spark, data_dir):
    sql = """SELECT keyword, list(user_id) FROM requests WHERE keyword IS NOT NULL
             GROUP BY keyword ORDER BY count(*) DESC, keyword DESC LIMIT 7"""
    users = {keyword: set(ids) - {None} for keyword, ids in select(sql, data_dir)}
    pairs = combinations(sorted(users), 2)
    expected = [
        (a, b, len(users[a] | users[b]), len(users[a] & users[b])) for a, b in pairs
    ]
    assert_same_rows(approx_audience_overlap(spark, data_dir), expected)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def make_search_events(keyword, start, end):
        return spark.range(start, end).select(
            col("id").cast("string").alias("user_id"),
            lit(IPS[0]).alias("ip"),
            timestamp_seconds(lit(start)).alias("ts"),
            lit(f"/search?keyword={keyword}").alias("action_url"),
        )

    events = make_search_events("a", 0, 300_000).union(
        make_search_events("b", 200_000, 500_000)
    )
    guests = make_search_events("c", 0, 5).withColumn(
        "user_id", lit(None).cast("string")
    )
    overlaps = {
        row[:2]: row[2:]
        for row in collect_rows(estimate_overlaps(events.union(guests)))
    }
    assert overlaps["a", "b"] == pytest.approx((500_000, 100_000), abs=10_000)
    assert overlaps["a", "c"] == (pytest.approx(300_000, rel=0.02), 0)

    docs = make_df(
        spark, "location_docs", [(1, IPS[0], make_location_response("深圳市"), at(0))]
    )
    locations = get_current_locations(docs)
    summaries = summarize_city_days(events, locations)
    assert summaries.agg(F.max(length("sketch"))).first()[0] < 17_000
    overall = roll_up_visitors(summaries).filter("grain = 'all'").first()
    assert overall["visitors"] == pytest.approx(500_000, rel=0.03)


def test_hot_keywords(spark, data_dir):
    sql = "SELECT keyword, count(*) FROM requests WHERE keyword IS NOT NULL GROUP BY keyword"
    exact = dict(select(sql, data_dir))
    total = sum(exact.values())
    rows = collect_rows(approx_hot_keywords(spark, data_dir))
    assert {word for word, *_ in rows} >= {
        word for word in exact if exact[word] > 0.004 * total
    }
    for word, estimate, all_searches in rows:
        assert all_searches == total
        assert exact[word] >= 0.002 * total
        assert 0 <= exact[word] - estimate <= 0.001 * total
