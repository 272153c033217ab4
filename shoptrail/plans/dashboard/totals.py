"""The dashboard's all-time totals table, the source for all five feeds.

It holds a `total` per `metric` and `entry`: events per `city` and per `sex`, searches per
`keyword`, and the `amount` paid, whose entry is empty. City rows also hold the latest valid map
point. Partial aggregates over disjoint sets of events can be merged in any order, so backfills,
incremental loads and streaming jobs produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shoptrail.functions.geo import parse_map_point
from shoptrail.functions.numbers import parse_integer_or_zero
from shoptrail.functions.urls import paid_goods_id, searched_keyword
from shoptrail.operators.joins import KeySet
from shoptrail.operators.reshape import stack_columns, union_with_label
from shoptrail.plans.dashboard.metrics import latest_point, build_point_columns
from shoptrail.plans.lookups.current import Lookups
from shoptrail.sources.scratch import materialize_with_metrics
from shoptrail.sources.store import KeyedTable


def count_totals(events: DataFrame, lookups: Lookups, *by: str) -> DataFrame:
    """Compute all totals in a single pass over the events.

    `by` lists optional event columns to group by. Without them, the result always includes an
    amount row.
    """
    return _join_lookups(_count_by_key(events, by), lookups, by)


def count_batch_totals(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute totals like `count_totals`, pre-filtering the lookups to the batch's join keys."""
    key = col("key")
    needs_lookup = col("metric") != "keyword"
    per_key, key_stats = materialize_with_metrics(
        _count_by_key(events), **KeySet.measures(when(needs_lookup, key))
    )
    keys = KeySet(per_key.filter(needs_lookup).select(key), **key_stats)
    filtered_lookups = map(keys.narrow, lookups, ("goods_id", "user_id", "ip"))
    return _join_lookups(per_key, Lookups(*filtered_lookups))


def combine_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Sum totals per metric and entry, keeping the latest map point."""
    grouped = totals.groupBy(*by, "metric", "entry")
    combined = grouped.agg(F.sum("total").alias("total"), latest_point())
    return combined.select(*by, "metric", "entry", "total", "latest.*")


def _count_by_key(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = stack_columns(
        "metric",
        "key",
        city=col("ip"),
        sex=col("user_id"),
        keyword=searched_keyword(),
        amount=paid_goods_id(),
    )
    return (
        events.select(*by, "ts", keys)
        .filter(col("key").isNotNull())
        .groupBy(*by, "metric", "key")
        .agg(count("*").alias("events"), F.max("ts").alias("ts"))
    )


def _join_lookups(
    per_key: DataFrame, lookups: Lookups, by: Sequence[str] = ()
) -> DataFrame:
    combined_lookup = union_with_label(
        "metric",
        city=lookups.locations.selectExpr("ip AS key", "city AS entry", "lng", "lat"),
        sex=lookups.users.selectExpr("user_id AS key", "sex_bucket AS entry"),
        amount=lookups.goods.selectExpr("goods_id AS key", "'' AS entry", "price"),
    )
    entry = when(col("metric") == "keyword", col("key")).otherwise(col("entry"))
    partial_totals = per_key.join(combined_lookup, ["metric", "key"], "left").select(
        *by,
        "metric",
        entry.alias("entry"),
        (col("events") * coalesce("price", lit(1))).alias("total"),
        *build_point_columns("key"),
    )
    matched = partial_totals.filter(col("entry").isNotNull())
    if not by:
        zero_row = per_key.sparkSession.sql(
            "SELECT 'amount' AS metric, '' AS entry, 0L AS total"
        )
        matched = matched.unionByName(zero_row, allowMissingColumns=True)
    return combine_totals(matched, *by)


def parse_counters(counters: DataFrame) -> DataFrame:
    """Parse counters exported as text into the totals schema.

    Their map points have no timestamp, so a point from any event takes precedence.
    """
    point = parse_map_point("lng", "lat")
    return counters.select(
        "metric",
        "entry",
        parse_integer_or_zero("total").alias("total"),
        lit(None).cast("timestamp").alias("point_ts"),
        lit(None).cast("string").alias("point_ip"),
        point["lng"].alias("lng"),
        point["lat"].alias("lat"),
    )


def get_totals_table(
    spark: SparkSession, output: str, max_pending: int = 0
) -> KeyedTable:
    """Return the totals table in a dashboard's output folder."""
    path = f"{output}/totals"
    keys = ["metric", "entry"]
    return KeyedTable(
        spark, path, sort_by=keys, combine=combine_totals, max_pending=max_pending
    )
