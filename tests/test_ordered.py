"""Tests that sliced operators match window and Python reference results and split skewed keys."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct

from shoptrail.operators import ordered, ranking
from shoptrail.session import session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_df

SCHEMA = "key string, ts timestamp, value bigint"


def build_key_window():
    return Window.partitionBy("key").orderBy("ts")


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Prevent AQE from coalescing the small test data into a single range partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sizes = {"hot": 400, "sparse": 30, "single": 1}
    return [
        (key, at(half_seconds / 2), rng.randrange(-3, 9))
        for key, size in sizes.items()
        for half_seconds in rng.sample(range(30_000), size)
    ]


@pytest.fixture(params=["time", "range"])
def sliced(request, spark, rows):
    df = make_df(spark, SCHEMA, rows)
    if request.param == "time":
        return ordered.slice_by_time(df, "ts")
    return ordered.slice_by_range(df, ["key", "ts"])


def test_skewed_key_is_distributed_across_slices(sliced):
    assert (
        sliced.groupBy("key", ordered.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


@pytest.mark.parametrize("offsets", [{"a": 1}, {"a": -3, "b": -1}, {"a": -1, "b": 2}])
def test_neighbours_match_lead_and_lag(sliced, offsets):
    actual = ordered.with_neighbours(sliced, ["key"], ["ts"], ["value"], **offsets)
    expected_columns = {
        name: lead(struct("value"), n).over(build_key_window())
        for name, n in offsets.items()
    }
    assert_same_rows(actual, collect_rows(sliced.withColumns(expected_columns)))


def test_running_sums(sliced):
    actual = ordered.with_running_sums(sliced, ["key"], ["ts"], so_far=col("value"))
    expected = sliced.select("key", "ts", F.sum("value").over(build_key_window()))
    assert_same_rows(actual.select("key", "ts", "so_far"), collect_rows(expected))


@pytest.mark.parametrize("seconds", [60, 700])
def test_trailing_sum(spark, rows, seconds):
    df = make_df(spark, SCHEMA, rows)
    actual = ordered.with_trailing_sum(df, "key", "ts", "value", seconds, "recent")

    def sum_window(key, ts):
        return sum(
            v
            for k, t, v in rows
            if k == key and 0 <= (ts - t).total_seconds() < seconds
        )

    assert_same_rows(
        actual, [(key, ts, value, sum_window(key, ts)) for key, ts, value in rows]
    )


def test_as_of_join_includes_equal_timestamps_and_keeps_unmatched_rows(spark, rows):
    left_rows = [(key, ts) for key, ts, _ in rows[::7]] + [
        ("hot", at(-1)),
        ("unknown", at(5)),
    ] * 2
    history = [(key, ts, int(ts.timestamp()) + 500 * value) for key, ts, value in rows]
    actual = ordered.as_of_join(
        make_df(spark, "key string, ts timestamp", left_rows),
        make_df(spark, SCHEMA, history),
        "key",
        "ts",
        "value",
    )
    expected = [
        (key, ts, max((v for k, t, v in history if k == key and t <= ts), default=None))
        for key, ts in left_rows
    ]
    assert_same_rows(actual, expected)


def test_rank_all_across_range_partitions(spark, rows):
    ranked = ranking.rank_all(make_df(spark, SCHEMA, rows), ["value", "key", "ts"])
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0], row[1]), reverse=True)
    values = [value for *_, value in sorted_rows]
    expected = [
        (*row, n, sum(values[:n]), sum(values)) for n, row in enumerate(sorted_rows, 1)
    ]
    assert_same_rows(ranked, expected)


def test_quantile_scores_across_range_partitions(spark, rows):
    scored = ranking.with_quantile_scores(
        make_df(spark, SCHEMA, rows), 5, score=col("value")
    )
    expected = [
        (*row, 1 + 5 * sum(r[2] < row[2] for r in rows) // len(rows)) for row in rows
    ]
    assert_same_rows(scored, expected)


def test_quantiles_per_group_across_range_partitions(spark, rows):
    quantiles = [0.01, 0.5, 0.9, 1.0]
    non_null_rows = rows + [("untied", at(0), value) for value in range(200)]
    df = make_df(
        spark,
        SCHEMA,
        non_null_rows + [("sparse", at(0), None), ("blank", at(0), None)] * 20,
    )
    sorted_values = {
        key: sorted(v for k, _, v in non_null_rows if k == key)
        for key, *_ in non_null_rows
    }
    expected = [
        (key, [values[math.ceil(quantile * len(values)) - 1] for quantile in quantiles])
        for key, values in sorted_values.items()
    ]
    assert_same_rows(
        ranking.quantiles_per_group(df, ["key"], "value", quantiles), expected
    )
