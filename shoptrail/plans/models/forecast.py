"""Hourly traffic forecasts per city."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from shoptrail.catalog import query
from shoptrail.functions.numbers import zero_if_null, total
from shoptrail.functions.times import (
    HOUR,
    is_valid_timestamp,
    plus_seconds,
    seconds_between,
    utc_midnight,
)
from shoptrail.plans.geography.cities import count_city_hours
from shoptrail.plans.models import CUTOFF_DATE
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize

HOURS_PER_WEEK = 168

# Days below this fraction of typical daily traffic are treated as artifacts of clock errors.
SPARSE_DAY_THRESHOLD = 0.02

# Prior standard deviation of a city's seasonal amplitude around the global amplitude.
AMPLITUDE_PRIOR = 0.25


def forecast_cities(city_hours: DataFrame, cutoff_date: date) -> DataFrame:
    """Forecast one week from the cutoff for each city seen before it, alongside `actual` counts.

    A single city's hourly counts are too noisy to estimate weekly seasonality, so it is pooled
    across all cities. Each city has its own mean level and seasonal amplitude; the noisier the
    city, the more its amplitude shrinks towards the global one.

    Training uses all history except rows with bad timestamps: before 2000 or on a sparse day.
    """
    start = utc_midnight(cutoff_date)
    hour = col("hour")
    events = col("events").cast("double")
    hours_from_start = (seconds_between(start, "hour_start") / HOUR).cast("int")
    counts = materialize(city_hours.withColumn("hour", hours_from_start))
    valid_history = counts.filter((hour < 0) & is_valid_timestamp("hour_start"))
    # Collects only one row per calendar hour to the driver.
    hourly_totals = _pad_to_full_weeks(
        dict(valid_history.groupBy(hour).sum("events").collect())
    )
    seasonality, observed = _estimate_weekly_seasonality(hourly_totals)
    observed_days = np.flatnonzero(observed[::24]) - len(observed) // 24
    in_history = floor(hour / 24).isin(observed_days.tolist())
    deviation = get(lit(seasonality - 1), pmod(hour, lit(HOURS_PER_WEEK)))
    num_hours = max(1, int(observed.sum()))
    seasonal_sum_squares = float(
        ((np.resize(seasonality, len(observed))[observed] - 1) ** 2).sum()
    )

    level = total(events, in_history) / num_hours
    variance = total(events * events, in_history) / num_hours - level * level + 1
    prior_weight = variance / AMPLITUDE_PRIOR**2
    amplitude = (level * total(events * deviation, in_history) + prior_weight) / (
        level * level * seasonal_sum_squares + prior_weight
    )
    city_params = (
        counts.filter(hour < 0)
        .groupBy("city")
        .agg(level.alias("level"), amplitude.alias("swing"))
    )
    horizon = city_params.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    )
    return horizon.join(counts.filter(hour >= 0), ["city", "hour"], "left").select(
        "city",
        plus_seconds(start, hour * HOUR).alias("hour_start"),
        zero_if_null("events").alias("actual"),
        greatest(col("level") * (1 + col("swing") * deviation), lit(0.0)).alias(
            "forecast"
        ),
    )


def _pad_to_full_weeks(counts: dict[int, int]) -> np.ndarray:
    """Zero-pad the hourly counts before the cutoff to full weeks and zero out sparse days."""
    hourly = np.zeros(-(min(counts, default=-1) // HOURS_PER_WEEK) * HOURS_PER_WEEK)
    hourly[list(counts)] = list(counts.values())
    daily = hourly.reshape(-1, 24).sum(axis=1)
    # The event-weighted mean of daily volume is robust to sparse days.
    typical_volume = daily @ daily / max(daily.sum(), 1)
    return hourly * np.repeat(daily >= SPARSE_DAY_THRESHOLD * typical_volume, 24)


def _estimate_weekly_seasonality(hourly: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 168 factors (weekday times hour of day) and a mask of the hours on days with data."""
    days = hourly.reshape(-1, 7, 24)
    daily = days.sum(axis=2)
    has_data = daily > 0
    by_hour = days.sum(axis=(0, 1)) + 1
    by_weekday = np.ones(7)
    if has_data.any():
        expected = has_data.sum(axis=0) * daily[has_data].mean()
        np.divide(daily.sum(axis=0), expected, out=by_weekday, where=expected > 0)
    return np.outer(by_weekday, by_hour / by_hour.mean()).ravel(), np.repeat(
        has_data, 24
    )


@query
def forecast_city_traffic(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast every city's hourly activity for the coming week."""
    shop = Shop(spark, data_dir)
    return forecast_cities(count_city_hours(shop.events(), shop.locations()), as_of)
