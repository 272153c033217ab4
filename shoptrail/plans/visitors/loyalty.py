"""Cohort retention, rolling active users and concurrent users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_index,
    period_start,
    utc_day,
)
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.shop import Shop

WINDOW_DAYS = (1, 7, 28)


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute retention by day offset, with cohorts defined by each user's first active day."""
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    active_counts = (
        _get_active_days(events)
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    cohorts = active_counts.withColumn("cohort_users", cohort_size)
    return cohorts.withColumn("retention", col("active_users") / col("cohort_users"))


def count_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users in the rolling windows ending on each day with activity.

    A user is counted only via their latest active day, which is carried forward until the next one.
    This turns the distinct counts into sums and avoids exploding to one row per user per day.
    """
    max_days = max(WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(datediff(lead("day").over(user_window), "day"), lit(max_days))
    is_new = lag("day").over(user_window).isNull()
    age = col("age")
    counts = (
        _get_active_days(events)
        .select("day", days_covered.alias("days"), is_new.alias("is_new"))
        .groupBy("day", "days", "is_new")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("event_day"))
        .agg(
            total("count", col("is_new") & (age == 0)).alias("new_users"),
            *(
                total("count", age < days).alias(f"users_{days}d")
                for days in WINDOW_DAYS
            ),
        )
    )
    stickiness = col("users_1d") / col(f"users_{max_days}d")
    return counts.filter(col("users_1d") > 0).withColumn("stickiness", stickiness)


def count_online_users(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute each UTC hour's peak and mean of the users seen in the trailing `window_minutes`.

    As in `count_active_users`, each active minute is carried forward until the user's next one.
    """
    minute, users = col("minute"), col("users")
    next_active = lead(minute).over(Window.partitionBy("user_id").orderBy(minute))
    return (
        filter_not_null(events, "user_id", "ts")
        .select("user_id", time_bucket_index("ts", MINUTE).alias("minute"))
        .distinct()
        .withColumn("last", least(next_active, minute + window_minutes) - 1)
        .select(explode(sequence(minute, "last")).alias("minute"))
        .groupBy(timestamp_seconds(minute * MINUTE).alias("minute"))
        .agg(count("*").alias("users"))
        .groupBy(period_start(minute, HOUR).alias("hour_start"))
        .agg(
            F.max(users).alias("peak_users"),
            min_by(minute, struct(-users, minute)).alias("peak_minute"),
            (F.sum(users) / (HOUR // MINUTE)).alias("mean_users"),
        )
    )


def _get_active_days(events: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and UTC day, bounding each user's window partition."""
    return (
        filter_not_null(events, "user_id", "ts")
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
    )


@query
def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many of each day's new users return on each later day."""
    return compute_retention(Shop(spark, data_dir).events())


@query
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and four-week active users for every day."""
    return count_active_users(Shop(spark, data_dir).events())


@query
def concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak and mean concurrent users for every hour."""
    return count_online_users(Shop(spark, data_dir).events())
