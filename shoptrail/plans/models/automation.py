"""Identify bots and resellers with unsupervised outlier detection on accounts and IP addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    nvl2,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null
from shoptrail.functions.times import MINUTE, time_bucket_index
from shoptrail.functions.urls import is_payment
from shoptrail.operators.ranking import quantiles_per_group
from shoptrail.operators.reshape import filter_not_null, stack_columns
from shoptrail.plans.lookups.current import with_city
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize

# Maps each signal to the verdict that an unusually high value suggests.
SIGNALS = {
    "peak_minute": "robot",
    "active_minutes": "robot",
    "payments": "reseller",
    "payments_per_look": "reseller",
    "cities": "shared_account",
}

# Conventional z-score threshold for outliers.
OUTLIER_THRESHOLD = 3.5

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Log-scale floor for near-constant signals: one standard deviation is at least a factor of 1.3.
_MIN_STDDEV = 0.26

# Pseudocount of non-payment requests, so that a single direct purchase is not flagged.
_PRIOR_VIEWS = 5


def score_actors(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the signals, anomaly `score`, `verdict` and `weight` for each account and IP address.

    The score is the highest robust z-score among an actor's log-scaled signals, relative to its
    `kind`. The median and standard deviation are estimated from quantiles, so outliers do not
    distort them. The weight, used to downweight an actor's events, is 1 up to the outlier
    threshold and halves with each additional standard deviation.
    """
    with sized_tasks(events):
        actors = materialize(_compute_actor_signals(events, locations))
        baselines = materialize(_compute_baselines(actors))

    def score_signal(name: str) -> Column:
        median, p90 = (col(f"usual_{name}")[index] for index in (0, 1))
        stddev = greatest((p90 - median) / _P90_Z_SCORE, lit(_MIN_STDDEV))
        z_score = (log1p(name) - median) / stddev
        return struct(z_score.alias("score"), lit(SIGNALS[name]).alias("suspicion"))

    top_signal = greatest(*map(score_signal, SIGNALS))
    excess_score = greatest(top_signal["score"] - OUTLIER_THRESHOLD, lit(0.0))
    # Broadcast the baselines, which have only two rows (one per actor kind).
    return actors.join(broadcast(baselines), "kind").select(
        *actors.columns,
        top_signal["score"].alias("score"),
        when(excess_score > 0, top_signal["suspicion"])
        .otherwise("ordinary")
        .alias("verdict"),
        F.pow(lit(0.5), excess_score).alias("weight"),
    )


def _compute_actor_signals(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the signals for each account and IP address.

    An IP's signals are computed per account, treating its guests as one account, then averaged
    weighted by event count. This avoids flagging high-traffic gateways shared by normal users.
    """
    minute_counts = events.groupBy(
        "user_id", "ip", time_bucket_index("ts", MINUTE).alias("minute")
    ).agg(count("*").alias("events"), count_if(is_payment()).alias("payments"))
    actor_keys = stack_columns(
        "kind", "actor", account=col("user_id"), address=col("ip")
    )
    activity = filter_not_null(
        materialize(with_city(minute_counts, locations)).select("*", actor_keys),
        "actor",
    )
    group_cols = ["kind", "actor", "user_id"]
    payments = col("payments")
    sums = F.sum("events").alias("events"), F.sum(payments).alias("payments")
    per_minute = activity.groupBy(*group_cols, "minute").agg(*sums)
    per_city = activity.select(*group_cols, "city").distinct()
    actor_user_signals = (
        per_minute.unionByName(per_city, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *sums,
            zero_if_null(F.max(nvl2("minute", "events", lit(None)))).alias(
                "peak_minute"
            ),
            count("minute").alias("active_minutes"),
            count("city").alias("cities"),
        )
        .withColumn(
            "payments_per_look", payments / (col("events") - payments + _PRIOR_VIEWS)
        )
    )
    weight = col("events").cast("double")
    weighted_means = (
        (F.sum(col(name) * weight) / F.sum(weight)).alias(name) for name in SIGNALS
    )
    return actor_user_signals.groupBy("kind", "actor").agg(
        F.sum("events").alias("events"), *weighted_means
    )


def _compute_baselines(actors: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of each log-scaled signal per actor kind.

    The quantiles are exact because approximations depend on partitioning, which would make
    verdicts near the outlier threshold nondeterministic.
    """
    log_signals = stack_columns(
        "signal", "value", **{name: log1p(name) for name in SIGNALS}
    )
    signal_values = actors.select("kind", log_signals)
    quantiles = quantiles_per_group(
        signal_values, ["kind", "signal"], "value", [0.5, 0.9]
    )
    pivot_cols = (
        F.max(when(col("signal") == name, col("quantiles"))).alias(f"usual_{name}")
        for name in SIGNALS
    )
    return quantiles.groupBy("kind").agg(*pivot_cols)


@query
def score_automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and IP addresses for bot or reseller behavior, to downweight their events."""
    shop = Shop(spark, data_dir)
    return score_actors(shop.events(), shop.locations())
