"""City traffic analysis: rankings, distinct visitor rollups and spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    next_day,
    pmod,
    sqrt,
    unix_seconds,
    xxhash64,
)

from shoptrail.catalog import query
from shoptrail.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    period_start,
    utc_day,
)
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.reshape import filter_not_null, stack_columns
from shoptrail.plans.lookups.current import with_required_city
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import publish

# Each HyperLogLog sketch has 2^14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_LG_K = 14


def rank_cities(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank all cities by event count, with distinct visitors and share of geolocated traffic."""
    cities = (
        with_required_city(events.groupBy("ip", "user_id").count(), locations)
        .groupBy("city")
        .agg(
            F.sum("count").alias("events"), count_distinct("user_id").alias("visitors")
        )
    )
    share = (col("events") / col("grand_total")).alias("share")
    return rank_all(cities, ["events", "city"]).select(
        "rank", "city", "events", "visitors", share
    )


def count_city_hours(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Count `events` per `city` and UTC `hour_start`, omitting hours with no events."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    per_ip = filter_not_null(events, "ts").groupBy("ip", hour_start).count()
    geolocated = with_required_city(per_ip, locations)
    return geolocated.groupBy("city", "hour_start").agg(F.sum("count").alias("events"))


def find_spikes(
    city_hours: DataFrame, days: int = 7, min_events: int = 20, min_score: float = 5
) -> DataFrame:
    """Find hours whose event count far exceeds that of the same hour on the preceding `days`.

    The score is `(events - baseline) / sqrt(variance + baseline + 1)`, where `baseline` is the mean
    over that lookback window. The `baseline + 1` term accounts for random noise in small counts.
    """
    lookback = (
        Window.partitionBy("city", pmod(unix_seconds("hour_start"), lit(DAY)))
        .orderBy(time_bucket_index("hour_start", DAY))
        .rangeBetween(-days, -1)
    )
    events = col("events").cast("double")
    past_sum = col("past")
    sum_squares = col("squares")
    rolling_sums = city_hours.withColumns(
        {
            "past": F.sum(events).over(lookback),
            "squares": F.sum(events * events).over(lookback),
        }
    )
    # Scaling by `days` keeps every term an integer, so a score at the threshold is exact.
    scaled_variance = (
        days * sum_squares - past_sum * past_sum + days * past_sum + days * days
    )
    scored = rolling_sums.filter(past_sum > 0).select(
        *city_hours.columns,
        (past_sum / days).alias("baseline"),
        ((days * events - past_sum) / sqrt(scaled_variance)).alias("score"),
    )
    return scored.filter((events >= min_events) & (col("score") > min_score))


def summarize_city_days(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute an exact `events` count and a mergeable user HLL `sketch` per city and UTC day."""
    # Hash user ids first: sketches ignore the empty string, which is a valid user id.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_LG_K)
    return (
        with_required_city(filter_not_null(events, "user_id", "ts"), locations)
        .groupBy("city", utc_day("ts").alias("day"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )


def roll_up_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into event counts and visitor estimates by day, week and all time."""
    week_start = next_day(date_sub("day", 7), "Monday")
    null_date = lit(None).cast("date")
    periods = stack_columns(
        "grain", "period", day=col("day"), week=week_start, all=null_date
    )
    return (
        summaries.select("*", periods)
        .groupBy("city", "grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
        .drop("period")
    )


@query
def ranked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by event count, with distinct visitors and share of geolocated traffic."""
    shop = Shop(spark, data_dir)
    return rank_cities(shop.events(), shop.locations())


@query
def city_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a city's traffic far exceeds its baseline for that time of day."""
    shop = Shop(spark, data_dir)
    return find_spikes(count_city_hours(shop.events(), shop.locations()))


@query
def approx_visitor_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an HLL sketch per city and day, then estimate distinct visitors from the sketches."""
    shop = Shop(spark, data_dir)
    summaries = summarize_city_days(shop.events(), shop.locations())
    return roll_up_visitors(
        publish(summaries, f"{resolve_output_folder(spark, output)}/city_days")
    )
