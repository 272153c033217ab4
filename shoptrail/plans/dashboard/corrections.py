"""Model-based dashboard corrections: bot filtering and imputation of missing user sex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import stack_columns
from shoptrail.plans.dashboard.totals import count_totals
from shoptrail.plans.lookups.current import Lookups, with_sex
from shoptrail.plans.models.automation import score_actors
from shoptrail.plans.models.user_sex import predict_sex
from shoptrail.plans.shop import Shop
from shoptrail.session import sized_tasks
from shoptrail.sources.scratch import materialize


def compute_totals_excluding(
    events: DataFrame, lookups: Lookups, actors: DataFrame
) -> DataFrame:
    """Return each `total` and the value `remaining` after excluding the given accounts and IPs.

    IP exclusions apply only to guest events; signed-in users are filtered by account.
    """

    def exclude_actors(df: DataFrame, actor_kind: str, join_key: str) -> DataFrame:
        excluded = actors.filter(col("kind") == actor_kind).select(
            col("actor").alias(join_key)
        )
        return balanced_join(df, excluded, join_key, "left_anti")

    signed_in_events = exclude_actors(
        events.filter(col("user_id").isNotNull()), "account", "user_id"
    )
    filtered_events = signed_in_events.unionByName(
        exclude_actors(events.filter(col("user_id").isNull()), "address", "ip")
    )
    filtered_totals = count_totals(filtered_events, lookups).selectExpr(
        "metric", "entry", "total AS remaining"
    )
    joined = count_totals(events, lookups).join(
        filtered_totals, ["metric", "entry"], "left"
    )
    totals = joined.select(
        "metric", "entry", "total", zero_if_null("remaining").alias("remaining")
    )
    with sized_tasks(events):
        return materialize(totals)


def impute_sex_split(
    events: DataFrame, users: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return, per sex, the dashboard's `counted_events` and the imputed `expected_events` it omits.

    Events of users with no recorded sex are allocated proportionally using `male_chance`.
    Guests are excluded from both counts.
    """
    user_counts = with_sex(
        events.groupBy("user_id").count().join(predictions, "user_id"), users
    )
    probabilities = {MALE: col("male_chance"), FEMALE: 1 - col("male_chance")}
    metrics_by_sex = {
        sex: struct(
            total("count", col("sex") == sex).alias("counted_events"),
            total(col("count") * probability, col("sex").isNull()).alias(
                "expected_events"
            ),
        )
        for sex, probability in probabilities.items()
    }
    return user_counts.agg(stack_columns("label", "figures", **metrics_by_sex)).select(
        col("label").alias("sex"), "figures.*"
    )


@query
def dashboard_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dashboard total before and after excluding bot traffic."""
    shop = Shop(spark, data_dir)
    scored_actors = score_actors(shop.events(), shop.locations())
    bots = materialize(
        scored_actors.filter(col("verdict") == "robot").select("kind", "actor")
    )
    return compute_totals_excluding(shop.events(), shop.lookups(), bots)


@query
def estimated_sex_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event counts by sex, including users whose profile has no recorded sex."""
    shop = Shop(spark, data_dir)
    return impute_sex_split(
        shop.events(), shop.users(), predict_sex(shop.events(), shop.users())
    )
