"""Identity stitching: matching guest requests to signed-in users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.times import MICROS_PER_SECOND, time_bucket_index
from shoptrail.operators.joins import balanced_join
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.actions import SESSION_GAP
from shoptrail.plans.shop import Shop


def stitch_guests(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Match each guest request to a user if exactly one was seen on its IP within `gap_seconds`.

    This avoids a range join with signed-in requests: a match is unique exactly when the minimum and
    maximum user ids are equal. Time buckets are as wide as a guest's match window, so each window
    covers the end of one bucket and the start of the next. Running aggregates compute both parts,
    and even a gateway IP's rows are spread over many buckets, which limits skew.
    """
    bucket_seconds = 2 * gap_seconds
    ts_us = unix_micros("ts")
    gap_us = gap_seconds * MICROS_PER_SECOND
    agg_funcs = {"least": F.min, "greatest": F.max}
    guests = events.filter(col("user_id").isNull()).select("ip", "ts", "action_url")
    signed_in_users = (
        filter_not_null(events, "user_id", "ip", "ts")
        .groupBy("ip", ts_us.alias("moment"))
        .agg(*(agg_func("user_id").alias(name) for name, agg_func in agg_funcs.items()))
    )
    guest_keys = filter_not_null(guests, "ip", "ts").select("ip", "ts").distinct()
    probes = guest_keys.withColumn(
        "moment", explode(array(ts_us - gap_us, ts_us + gap_us))
    )
    bucket_window = Window.partitionBy("ip", "slice")

    def build_running_agg(name: str) -> Column:
        following, preceding = (
            bucket_window.orderBy(order("moment")) for order in (desc, asc)
        )
        agg = agg_funcs[name](name)
        return when(col("moment") < ts_us, agg.over(following)).otherwise(
            agg.over(preceding)
        )

    user_id_bounds = (
        probes.unionByName(signed_in_users, allowMissingColumns=True)
        .withColumn(
            "slice", time_bucket_index(timestamp_micros("moment"), bucket_seconds)
        )
        .withColumns({name: build_running_agg(name) for name in agg_funcs})
        .filter(col("ts").isNotNull())
        .groupBy("ip", "ts")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    is_matched = col("least") == col("greatest")
    outcome = (
        when(is_matched, "matched")
        .when(~is_matched, "ambiguous")
        .otherwise("unmatched")
    )
    return balanced_join(guests, user_id_bounds, ["ip", "ts"], "left").select(
        *guests.columns,
        outcome.alias("outcome"),
        when(is_matched, col("least")).alias("user_id"),
    )


@query
def stitch_guest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign guest requests to the only account active on the same IP around that time."""
    return stitch_guests(Shop(spark, data_dir).events())
