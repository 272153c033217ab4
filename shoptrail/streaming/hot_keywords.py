"""Approximate top search keywords over an unbounded stream, using a fixed-size summary.

Uses a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable Summaries"
(2012). With k counters and N searches, counts are never overestimated and are underestimated by
at most N / (k + 1), regardless of batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.plans.actions import searches
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import KeyedTable
from shoptrail.streaming.job import StreamJob

MAX_COUNTERS = 2_000


def hot_keywords_job(
    events: DataFrame, output: str, counters: int = MAX_COUNTERS
) -> StreamJob:
    """Maintain `keyword_summary`: one row with `all_searches` and up to `counters` counters."""
    job = StreamJob(events.sparkSession, output)
    merge = partial(_merge_summaries, counters=counters)
    summary = KeyedTable(job.spark, job.path("keyword_summary"), combine=merge)

    def upsert_summary(batch: DataFrame, load_id: str) -> None:
        summary.upsert(
            _summarize(batch, batch.agg(total("searches")), counters), load_id
        )

    unit_counts = searches(events).select("keyword", lit(1).alias("searches"))
    job.store_batches(summary, unit_counts, upsert_summary)
    return job


def find_heavy_hitters(summary: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return the keywords whose estimated count exceeds `min_share` of all searches."""
    counts = summary.select(inline("counters"), "all_searches")
    return counts.filter(col("searches") > min_share * col("all_searches"))


def _merge_summaries(summaries: DataFrame, counters: int) -> DataFrame:
    counts = summaries.select(inline("counters"))
    return _summarize(counts, summaries.agg(total("all_searches")), counters)


def _summarize(counts: DataFrame, all_searches: DataFrame, counters: int) -> DataFrame:
    """Keep up to `counters` top counts, decrementing each by the largest evicted count."""
    top_counts = (
        counts.groupBy("keyword")
        .agg(F.sum("searches").alias("searches"))
        .orderBy(desc("searches"), "keyword")
        .limit(counters + 1)
        .agg(
            sort_array(collect_list(struct("searches", "keyword")), asc=False).alias(
                "top"
            )
        )
    )
    cutoff = zero_if_null(get("top", counters)["searches"])
    decremented = transform(
        F.filter("top", lambda counter: counter["searches"] > cutoff),
        lambda counter: struct(
            counter["keyword"].alias("keyword"),
            (counter["searches"] - cutoff).alias("searches"),
        ),
    )
    return top_counts.select(
        all_searches.scalar().alias("all_searches"), decremented.alias("counters")
    )


@query
def approx_hot_keywords(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the most searched keywords without keeping a counter for every keyword."""
    events = Shop(spark, data_dir).stream("access_events")
    job = hot_keywords_job(events, resolve_output_folder(spark, output))
    return find_heavy_hitters(job.finish().read("keyword_summary"))
