"""Naive Bayes prediction of a user's sex from their requested URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, ln, sqrt, when

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.profiles import FEMALE, MALE
from shoptrail.functions.text import lower_ascii
from shoptrail.functions.urls import paid_goods_id, viewed_goods_id
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize

# Pseudocount of users added to each interest, split according to the class prior.
SMOOTHING = 8.0


def predict_sex(events: DataFrame, users: DataFrame) -> DataFrame:
    """Predict each active user's `male_chance` with naive Bayes over their distinct interests.

    The model consists only of counts of labelled users, so subtracting a user's own label gives an
    exact leave-one-out prediction. Interests are highly correlated, so the summed log-likelihood
    ratio is divided by the square root of their count to keep probabilities away from 0 and 1.
    """
    interest = coalesce(viewed_goods_id(), paid_goods_id(), lower_ascii("action_url"))
    interests = (
        filter_not_null(events, "user_id")
        .select("user_id", interest.alias("interest"))
        .distinct()
    )
    labels = users.filter(col("sex").isin(MALE, FEMALE)).selectExpr(
        "user_id", "sex AS known_sex"
    )
    labelled = materialize(balanced_join(interests, labels, "user_id", "left"))

    is_male, is_female = (
        col("known_sex").eqNullSafe(sex).cast("long") for sex in (MALE, FEMALE)
    )
    count_exprs = total(is_male).alias("men"), total(is_female).alias("women")
    num_men, num_women = (
        labelled.select("user_id", "known_sex").distinct().agg(*count_exprs).first()
    )
    interest_counts = labelled.groupBy("interest").agg(*count_exprs)

    prior = (num_men - is_male + 1) / (num_men - is_male + num_women - is_female + 2)
    prior_log_odds = ln(prior / (1 - prior))
    odds = (col("men") - is_male + SMOOTHING * prior) / (
        col("women") - is_female + SMOOTHING * (1 - prior)
    )
    scaled_log_ratio = zero_if_null(F.sum(ln(odds) - prior_log_odds)) / sqrt(count("*"))
    return (
        balanced_join(labelled, interest_counts, "interest", "left")
        .groupBy("user_id", "known_sex")
        .agg((1 / (1 + exp(-prior_log_odds - scaled_log_ratio))).alias("male_chance"))
        .withColumn(
            "predicted_sex", when(col("male_chance") >= 0.5, MALE).otherwise(FEMALE)
        )
    )


@query
def predict_user_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sex from browsing history so that the dashboard can cover users without a profile."""
    shop = Shop(spark, data_dir)
    return predict_sex(shop.events(), shop.users())
