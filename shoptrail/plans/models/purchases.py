"""Logistic regression models of purchase propensity and price sensitivity."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exp,
    lit,
    ln,
    log1p,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import total
from shoptrail.functions.times import utc_day
from shoptrail.functions.urls import is_payment, is_search
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import get_goods_interactions
from shoptrail.plans.lookups.current import with_price
from shoptrail.plans.models import CUTOFF_DATE
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize_with_metrics

HORIZON_DAYS = 7

# Half-life of the exponential decay applied to a user's full history.
HALF_LIFE_DAYS = 28


def predict_buyers(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict each previously seen user's probability of paying in the week from the cutoff.

    The model is trained on features as of one week earlier, whose labels are known by the cutoff.
    Later rows only populate `paid_next_week`, for evaluation.
    """
    user_days, activity_metrics = materialize_with_metrics(
        filter_not_null(events, "user_id", "ts")
        .groupBy("user_id", datediff(lit(cutoff_date), utc_day("ts")).alias("days_ago"))
        .agg(
            count("*").alias("events"),
            count_if(is_payment()).alias("payments"),
            count_if(is_search()).alias("searches"),
        ),
        days=collect_set("days_ago"),
    )
    training_data, label_counts = materialize_with_metrics(
        _build_user_features(user_days, activity_metrics["days"], HORIZON_DAYS),
        users=count("*"),
        buyers=count_if("paid_next_week"),
    )
    scoring_data = _build_user_features(user_days, activity_metrics["days"], 0)
    if 0 < label_counts["buyers"] < label_counts["users"]:
        probability = _fit_purchase_probability(training_data)
    else:
        probability = lit((label_counts["buyers"] + 1) / (label_counts["users"] + 2))
    return scoring_data.select(
        "user_id", "past_payments", "paid_next_week", probability.alias("pay_chance")
    )


def _fit_purchase_probability(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over `features`."""
    model = LogisticRegression(regParam=0.005).fit(
        training_data.select(
            array_to_vector(col("features")).alias("features"),
            col("paid_next_week").cast("double").alias("label"),
        )
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_user_features(
    user_days: DataFrame, observed_days: list[int], offset_days: int
) -> DataFrame:
    """Build each user's `features` and next-week label as of `offset_days` before the cutoff.

    Counts are normalized to weekly rates over the days on which the shop has data, so that they
    stay comparable in the shorter history used for training.
    """
    age = col("days_ago") - offset_days
    has_payment = col("payments") > 0
    weight = when(age > 0, F.pow(0.5, age / HALF_LIFE_DAYS))
    observed_ages = [day - offset_days for day in observed_days if day > offset_days]
    effective_weeks = (
        max(1, sum(0.5 ** (days / HALF_LIFE_DAYS) for days in observed_ages)) / 7
    )
    count_columns = ("events", "payments", "searches")
    requests, payments, searches = (total(weight * col(name)) for name in count_columns)
    features = array(
        log1p(total(weight) / effective_weeks),
        log1p(total(weight, has_payment) / effective_weeks),
        log1p(requests / effective_weeks),
        # Smooth the ratios with a prior of one typical eight-request session.
        ln((payments + 1) / (requests + 8)),
        ln((searches + 2) / (requests + 8)),
        F.max(weight),
    )
    user_features = user_days.groupBy("user_id").agg(
        bool_or(age > 0).alias("is_known"),
        total("payments", age > 0).alias("past_payments"),
        bool_or(age.between(1 - HORIZON_DAYS, 0) & has_payment).alias("paid_next_week"),
        features.alias("features"),
    )
    return user_features.filter("is_known")


def fit_price_effect(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Fit logit(P(viewer buys)) = intercept + slope * ln(price) and return the fit as one row.

    Each case is a user and a viewed goods id with a positive price. Both coefficients are null if
    price separates purchases from non-purchases, since no finite estimate exists under separation.
    """
    per_goods = (
        get_goods_interactions(filter_not_null(events, "user_id"))
        .groupBy("goods_id", "user_id")
        .agg(bool_or(~col("paid")).alias("viewed"), bool_or("paid").alias("paid"))
        .filter("viewed")
        .groupBy("goods_id")
        .agg(count("*").alias("cases"), count_if("paid").alias("bought"))
    )
    cases = col("cases")
    bought = col("bought")
    log_price = col("log_price")
    sold_log_price = when(bought > 0, log_price)
    unsold_log_price = when(bought < cases, log_price)
    per_price, metrics = materialize_with_metrics(
        with_price(per_goods, goods)
        .filter(col("price") > 0)
        .groupBy(ln("price").alias("log_price"))
        .agg(F.sum(cases).alias("cases"), F.sum(bought).alias("bought")),
        cases=total(cases),
        bought=total(bought),
        overlap=(F.min(sold_log_price) < F.max(unsold_log_price))
        & (F.min(unsold_log_price) < F.max(sold_log_price)),
    )
    intercept = slope = None
    if metrics["overlap"]:
        training_data = per_price.withColumns(
            {"features": array_to_vector(array(log_price)), "label": bought / cases}
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="cases", tol=1e-9, maxIter=100
        )
        model = regression.fit(training_data)
        intercept = model.intercept
        slope = float(model.coefficients[0])
    return events.sparkSession.range(1).select(
        *(lit(metrics[name]).cast("long").alias(name) for name in ("cases", "bought")),
        lit(intercept).cast("double").alias("intercept"),
        lit(slope).cast("double").alias("slope"),
    )


@query
def predict_next_week_buyers(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Predict which known visitors will pay in the coming week."""
    return predict_buyers(Shop(spark, data_dir).events(), as_of)


@query
def fit_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how price affects the probability that a viewer buys."""
    shop = Shop(spark, data_dir)
    return fit_price_effect(shop.events(), shop.goods())
