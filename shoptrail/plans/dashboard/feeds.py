"""Build the five feeds consumed by the dashboard widgets and serialize them to JSON.

Field names and types match the schema the widgets expect: the two rankings encode counts as
strings, and the map's `value` and `type` are always 1.
"""

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    translate,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.operators.joins import KeySet
from shoptrail.operators.ranking import top_k, top_k_per_group
from shoptrail.operators.reshape import union_with_label
from shoptrail.plans.dashboard import metrics
from shoptrail.plans.shop import Shop
from shoptrail.sources.filesystem import FileSystem
from shoptrail.sources.scratch import materialize
from shoptrail.sources.store import KeyedTable, StoredTable

TOP_CITIES = 5
TOP_KEYWORDS = 7

# Manifest in the dashboard output folder. Lists the current feed paths, relative to that folder.
MANIFEST = "feeds.json"

# Maps each published feed name to the fields of its JSON elements.
FEED_FIELDS = {
    "citysort": ("value", "content"),
    "cityloca": ("lat", "lng", "value", "type"),
    "transactionamount": ("name", "value"),
    "sexratio": ("x", "y"),
    "searchhot": ("x", "y"),
}


def build_city_ranking_feed(cities: DataFrame, *by: str) -> DataFrame:
    """Build the top cities feed from (`city`, `events`) rows."""
    return _select_top_k(cities, by, TOP_CITIES, ["events", "city"]).select(
        *by,
        "rank",
        col("events").cast("string").alias("value"),
        col("city").alias("content"),
    )


def build_city_map_feed(cities: DataFrame, *by: str) -> DataFrame:
    """Rank all (`city`, `events`, `lng`, `lat`) rows, then keep those with coordinates."""
    # The window input is already aggregated to one row per city.
    window = Window.partitionBy(*by).orderBy(desc("events"), desc("city"))
    ranked = cities.withColumn("rank", row_number().over(window)).filter(
        col("lng").isNotNull()
    )
    constants = (lit(1).alias(name) for name in ("value", "type"))
    return ranked.select(*by, "rank", "city", "events", "lat", "lng", *constants)


def build_amount_feed(amount: DataFrame, *by: str) -> DataFrame:
    """Format the single `amount` row as a feed element with an empty name."""
    return amount.select(*by, lit("").alias("name"), col("amount").alias("value"))


def build_sex_ratio_feed(counts: DataFrame, *by: str) -> DataFrame:
    """Unpivot the (`male`, `female`) row to two rows, male first. The widget computes the ratio."""

    def row(rank: int, label: str, count: str) -> Column:
        return struct(
            lit(rank).alias("rank"), lit(label).alias("x"), col(count).alias("y")
        )

    return counts.select(
        *by, inline(array(row(1, MALE, "male"), row(2, FEMALE, "female")))
    )


def hot_searches(keywords: DataFrame, *by: str) -> DataFrame:
    """Build the top keywords feed from (`keyword`, `searches`) rows."""
    return _select_top_k(keywords, by, TOP_KEYWORDS, ["searches", "keyword"]).select(
        *by,
        "rank",
        col("keyword").alias("x"),
        col("searches").cast("string").alias("y"),
    )


def feed_elements(totals: DataFrame, *by: str) -> DataFrame:
    """Build all five feeds as rows of `feed`, `position`, `entry`, `total` and JSON `element`.

    As in the individual feed builders, `by` lists the columns that identify a totals snapshot.
    """

    def select_metric(metric: str, entry_col: str, total_col: str) -> DataFrame:
        filtered = totals.filter(col("metric") == metric)
        return filtered.withColumnsRenamed({"entry": entry_col, "total": total_col})

    def sum_counter(metric: str, entry: str, name: str) -> Column:
        return total(
            "total", (col("metric") == metric) & (col("entry") == entry)
        ).alias(name)

    cities = select_metric("city", "city", "events")
    counters = totals.filter(col("metric").isin("amount", "sex")).groupBy(*by)
    amount = build_amount_feed(counters.agg(sum_counter("amount", "", "amount")), *by)
    sex_counts = counters.agg(
        sum_counter("sex", MALE, "male"), sum_counter("sex", FEMALE, "female")
    )
    # Feed name -> (DataFrame, entry column, total column).
    feeds = {
        "citysort": (build_city_ranking_feed(cities, *by), "content", "value"),
        "cityloca": (
            build_city_map_feed(cities.filter(col("lng").isNotNull()), *by),
            "city",
            "events",
        ),
        "transactionamount": (amount.withColumn("rank", lit(1)), "name", "value"),
        "sexratio": (build_sex_ratio_feed(sex_counts, *by), "x", "y"),
        "searchhot": (
            hot_searches(select_metric("keyword", "keyword", "searches"), *by),
            "x",
            "y",
        ),
    }
    elements = {
        name: df.select(
            *by,
            col("rank").alias("position"),
            col(entry_col).alias("entry"),
            col(total_col).cast("long").alias("total"),
            to_json(struct(*FEED_FIELDS[name])).alias("element"),
        )
        for name, (df, entry_col, total_col) in feeds.items()
    }
    return union_with_label("feed", **elements)


def render_feed_lines(elements: DataFrame, *by: str) -> DataFrame:
    """Render the JSON arrays as ordered lines, so no task holds an entire feed in memory."""
    comma = when(col("position") > 1, ",").otherwise("")
    body = elements.select(
        *by, "feed", "position", concat(comma, "element").alias("value")
    )
    # The amount feed has exactly one row per snapshot, so use it to generate every feed's brackets.
    brackets = (
        elements.filter(col("feed") == "transactionamount")
        .withColumn("feed", explode(lit(list(FEED_FIELDS))))
        .select(*by, "feed", expr("stack(2, 0, '[', NULL, ']') AS (position, value)"))
    )
    return (
        body.union(brackets)
        .repartition(*by, "feed")
        .sortWithinPartitions(*by, "feed", asc_nulls_last("position"))
        .select("value", *by, "feed")
    )


def list_feed_files(spark: SparkSession, output: str, folder: str) -> dict[str, str]:
    """Map each feed in `folder`, a subfolder of `output`, to its file path relative to `output`."""
    paths = FileSystem(spark, output).matching(f"{folder}/feed=*/part-*")
    relative_dir = folder.removeprefix(f"{output}/")
    segments = (path.split("/")[-2:] for path in paths)
    return {
        part.removeprefix("feed="): f"{relative_dir}/{part}/{name}"
        for part, name in segments
    }


def read_feed(output: str | Path, name: str) -> list[dict]:
    """Read the current version of a feed from a local or mounted output folder, without Spark."""
    manifest = json.loads(Path(output, MANIFEST).read_bytes())
    return json.loads(Path(output, manifest["feeds"][name]).read_bytes())


class PublishedFeeds:
    """Manages the five JSON feeds, their manifest and their elements table in an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.elements = StoredTable(spark, f"{output}/feed_elements")
        self.files = StoredTable(
            spark, f"{output}/feeds", partition_by="feed", format="text"
        )

    def publish(self, totals: DataFrame, version: int | None = None) -> DataFrame:
        """Atomically replace all five feeds from one totals snapshot and return their elements."""
        self.elements.replace(feed_elements(totals), note=version)
        elements = self.elements.read()
        self.files.replace(render_feed_lines(elements))
        manifest = {
            "feeds": list_feed_files(self.spark, self.output, self.files.folders()[0])
        }
        FileSystem(self.spark, self.output).write_json(
            f"{self.output}/{MANIFEST}", manifest
        )
        self.elements.prune()
        self.files.prune()
        return elements

    def follow(self, totals: KeyedTable) -> DataFrame:
        """Publish feeds from the stored totals, ranking keywords incrementally when possible.

        Counts only increase, so if the feeds are exactly one incremental commit behind, the only
        candidates are the previous top keywords and the keywords updated by that commit.
        """
        latest_commit = totals.history()[-1]
        df = totals.read()
        if (
            latest_commit.since
            and self.elements.latest_note() == latest_commit.number - 1
        ):
            is_keyword = col("metric") == "keyword"
            previous_top = (
                self.elements.read().filter(col("feed") == "searchhot").select("entry")
            )
            updated = (
                totals.read_commit(latest_commit).filter(is_keyword).select("entry")
            )
            candidates = KeySet.of(previous_top.union(updated), "entry")
            keywords = candidates.narrow(df.filter(is_keyword), "entry")
            df = materialize(df.filter(~is_keyword).unionByName(keywords))
        return self.publish(df, latest_commit.number)

    def read(self) -> DataFrame:
        """Return one row per `feed` with its complete `json` array."""
        (folder,) = self.files.folders()
        documents = self.spark.read.text(folder, wholetext=True)
        return documents.select("feed", translate("value", "\n", "").alias("json"))


def _select_top_k(
    df: DataFrame, by: Sequence[str], k: int, order_by: Sequence[str]
) -> DataFrame:
    return top_k_per_group(df, by, k, order_by) if by else top_k(df, k, order_by)


@query
def feed_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active cities in the raw log."""
    shop = Shop(spark, data_dir)
    return build_city_ranking_feed(
        metrics.count_by_city(shop.log_events(), shop.locations())
    )


@query
def feed_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per active city in the raw log, ranked by activity."""
    shop = Shop(spark, data_dir)
    return build_city_map_feed(
        metrics.count_by_city(shop.log_events(), shop.locations())
    ).drop("events")


@query
def feed_transaction_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payment amount in the raw log."""
    shop = Shop(spark, data_dir)
    return build_amount_feed(metrics.sum_payments(shop.log_events(), shop.goods()))


@query
def feed_sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's event counts by user sex."""
    shop = Shop(spark, data_dir)
    return build_sex_ratio_feed(metrics.count_by_sex(shop.log_events(), shop.users()))


@query
def feed_hot_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven most searched keywords in the raw log."""
    return hot_searches(metrics.count_by_keyword(Shop(spark, data_dir).log_events()))
