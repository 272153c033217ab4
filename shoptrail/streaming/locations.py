"""An IP-to-city lookup built from location service responses, tolerant of failed fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shoptrail.catalog import query
from shoptrail.functions.geo import short_city_name
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.lookups.current import parse_answers
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.store import KeyedTable
from shoptrail.streaming.job import BATCHES_PER_REWRITE, StreamJob


def location_job(docs: DataFrame, output: str) -> StreamJob:
    """Upsert each IP's latest response with a city into `known_cities`, in any arrival order.

    `needs_refetch` flags IPs whose latest response overall (`last_fetch_id`) has no city.
    """
    job = StreamJob(docs.sparkSession, output)
    cities = KeyedTable(
        job.spark,
        job.path("known_cities"),
        combine=_get_latest_usable_responses,
        max_pending=BATCHES_PER_REWRITE,
    )
    has_city = col("city").isNotNull()
    responses = (
        parse_answers(filter_not_null(docs, "ip"))
        .withColumn("city", short_city_name("full_name"))
        .select(
            "ip",
            "city",
            *(
                when(has_city, col(name)).alias(name)
                for name in ("fetch_id", "fetched_at")
            ),
            col("fetch_id").alias("last_fetch_id"),
        )
    )
    job.store_batches(
        cities,
        responses,
        lambda batch, load_id: cities.upsert(
            _get_latest_usable_responses(batch), load_id
        ),
    )
    return job


def _get_latest_usable_responses(answers: DataFrame) -> DataFrame:
    latest = answers.groupBy("ip").agg(
        F.max(struct("fetch_id", "city", "fetched_at")).alias("usable"),
        F.max("last_fetch_id").alias("last_fetch_id"),
    )
    is_stale = ~col("usable.fetch_id").eqNullSafe(col("last_fetch_id"))
    response_cols = ("usable.city", "usable.fetch_id", "usable.fetched_at")
    return latest.select(
        "ip", *response_cols, is_stale.alias("needs_refetch"), "last_fetch_id"
    )


@query
def stream_location_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the city lookup current without letting failed responses overwrite a known city."""
    job = location_job(
        Shop(spark, data_dir).stream("location_docs"),
        resolve_output_folder(spark, output),
    )
    return job.finish().read("known_cities").drop("last_fetch_id")
