"""Snapshots of the five feeds after each daily load, and the rank changes between snapshots.

`load_totals` stores the incremental totals for each load day and tracks the processed files. A
snapshot is the cumulative sum up to its day, so new rows never require rescanning old events.
They trigger a rebuild of the snapshots for their load day and all later days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.times import utc_day
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.plans.dashboard.feeds import (
    MANIFEST,
    TOP_KEYWORDS,
    feed_elements,
    list_feed_files,
    render_feed_lines,
)
from shoptrail.plans.dashboard.metrics import POINT_COLUMNS
from shoptrail.plans.dashboard.totals import combine_totals, count_totals
from shoptrail.plans.lookups.current import SERVICE, Lookups
from shoptrail.plans.shop import Shop
from shoptrail.sources.filesystem import FileSystem
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.store import StoredTable


class FeedSnapshots:
    """Manages the daily feed snapshots in an output folder.

    `feeds.json` is the manifest of the latest snapshot's five files. Each snapshot also has its own
    manifest at `editions/<day>.json`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.loads = StoredTable(spark, f"{output}/load_totals")
        self.files = StoredTable(
            spark, f"{output}/editions", ["load_day", "feed"], format="text"
        )
        self.rankings = StoredTable(spark, f"{output}/rankings")

    def count(self, events: DataFrame, lookups: Lookups) -> None:
        """Aggregate the unprocessed files of an events table and append totals per load day."""
        new_events, files = self.loads.new_files(events)
        if files or not self.loads.exists():
            dated = new_events.withColumn("load_day", utc_day("received_at"))
            days = dated.agg(collect_set(col("load_day").cast("string"))).first()[0]
            load_totals = count_totals(dated, lookups, "load_day")
            self.loads.append(load_totals, note={"files": files, "days": days})

    def publish(self) -> None:
        """Rebuild stale snapshots.

        The rankings are written last and act as the checkpoint: their note records the last
        published commit of `load_totals`.
        """
        checkpoint = self.rankings.latest_note() or 0
        commits = self.loads.history()
        commit_days = {
            commit.number: self.loads.note(commit)["days"] for commit in commits
        }
        if max(commit_days) == checkpoint:
            return
        days = sorted(set().union(*commit_days.values()))
        changed = [
            day
            for num, dates in commit_days.items()
            if num > checkpoint
            for day in dates
        ]
        stale = [day for day in days if changed and day >= min(changed)]

        calendar = lit([date.fromisoformat(day) for day in days]).cast("array<date>")
        snapshots = materialize(_compute_cumulative_totals(self.loads.read(), calendar))
        elements = materialize(feed_elements(snapshots, "load_day"))
        self.files.append(
            render_feed_lines(elements.filter(col("load_day").isin(stale)), "load_day")
        )
        fs = FileSystem(self.spark, self.output)
        folder = self.files.folders()[-1]
        for day in stale:
            feeds = list_feed_files(self.spark, self.output, f"{folder}/load_day={day}")
            for name in [f"editions/{day}.json", *[MANIFEST] * (day == days[-1])]:
                fs.write_json(
                    f"{self.output}/{name}", {"load_day": day, "feeds": feeds}
                )
        self.rankings.replace(
            _compute_rank_changes(elements, calendar), note=max(commit_days)
        )


def _compute_cumulative_totals(loads: DataFrame, calendar: Column) -> DataFrame:
    """Compute cumulative totals for each day in `calendar`, pruning keywords that cannot rank.

    Totals only increase, so a keyword outside the top k of those searched on the same day cannot
    enter the feed until it is searched again. Only a few keywords need to be forward-filled.
    """
    date_spine = loads.sparkSession.range(1).select(explode(calendar).alias("load_day"))
    zero_amounts = date_spine.selectExpr(
        "*", "'amount' AS metric", "'' AS entry", "0L AS total"
    )
    daily = combine_totals(
        loads.unionByName(zero_amounts, allowMissingColumns=True), "load_day"
    )
    # Each (metric, entry) has at most one row per day.
    window = Window.partitionBy("metric", "entry").orderBy("load_day")
    point = F.max(struct(*POINT_COLUMNS)).over(window)
    running = daily.select(
        "metric",
        "entry",
        col("load_day").alias("since"),
        lead("load_day").over(window).alias("until"),
        F.sum("total").over(window).alias("total"),
        *(point[name].alias(name) for name in ("lng", "lat")),
    )
    is_keyword = col("metric") == "keyword"
    top = top_k_per_group(
        running.filter(is_keyword), ["since"], TOP_KEYWORDS, ["total", "entry"]
    )
    since, until = col("since"), col("until")
    valid_days = F.filter(
        calendar, lambda day: (day >= since) & (until.isNull() | (day < until))
    )
    candidates = running.filter(~is_keyword).union(top.drop("rank"))
    return candidates.withColumn("load_day", explode(valid_days))


def _compute_rank_changes(elements: DataFrame, calendar: Column) -> DataFrame:
    snapshot_index = array_position(calendar, col("load_day"))
    window = Window.partitionBy("feed", "entry").orderBy("load_day")
    in_previous_snapshot = lag(snapshot_index).over(window) == snapshot_index - 1
    return elements.filter(col("feed").isin("citysort", "searchhot")).select(
        "load_day",
        "feed",
        col("position").alias("rank"),
        "entry",
        "total",
        when(in_previous_snapshot, lag("position").over(window)).alias("previous_rank"),
    )


@query
def publish_feed_editions(
    spark: SparkSession, data_dir: str, output: str | None = None, cities: str = SERVICE
) -> DataFrame:
    """Publish a feed snapshot for each daily load and return city and keyword rank changes."""
    shop = Shop(spark, data_dir)
    snapshots = FeedSnapshots(spark, resolve_output_folder(spark, output))
    snapshots.count(shop.events(), shop.lookups(cities))
    snapshots.publish()
    return snapshots.rankings.read()
