"""Queries for each pipeline stage from raw record to feed, for tracing metrics to source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shoptrail.catalog import query
from shoptrail.functions.geo import short_city_name
from shoptrail.functions.numbers import parse_integer_or_zero, parse_decimal
from shoptrail.operators.ranking import top_k
from shoptrail.plans.actions import payments, searches
from shoptrail.plans.dashboard import feeds, metrics
from shoptrail.plans.logs.parsing import FIELDS
from shoptrail.plans.lookups import current
from shoptrail.plans.shop import Shop
from shoptrail.sources.topics import decode_records


@query
def message_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker record's value into a log line."""
    return decode_records(Shop(spark, data_dir).table("log_messages"))


@query
def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid log line into its four fields."""
    return Shop(spark, data_dir).log_events().select("line_id", *FIELDS)


@query
def filter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to payment requests."""
    return payments(Shop(spark, data_dir).log_events()).select("line_id", *FIELDS)


@query
def filter_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to search requests."""
    return searches(Shop(spark, data_dir).log_events()).select("line_id", *FIELDS)


@query
def extract_goods_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the goods id that each logged payment is attributed to."""
    return payments(Shop(spark, data_dir).log_events()).select(
        "line_id", "action_url", "goods_id"
    )


@query
def extract_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keyword from each logged search."""
    return searches(Shop(spark, data_dir).log_events()).select(
        "line_id", "action_url", "keyword"
    )


@query
def sex_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile record with the sex bucket used by the dashboard."""
    return current.decode_profiles(Shop(spark, data_dir).table("user_profiles"))


@query
def decode_location_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored geolocation response, current or not, into a city and map point."""
    return current.decode_locations(Shop(spark, data_dir).table("location_docs"))


@query
def trim_city_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List full and short city names from geolocation responses to spot incorrect trimming."""
    responses = current.parse_answers(Shop(spark, data_dir).table("location_docs"))
    name_counts = responses.groupBy("full_name").agg(count("*").alias("answers"))
    return name_counts.select(
        "full_name", short_city_name("full_name").alias("city"), "answers"
    )


@query
def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored counters as numbers, using 0 for invalid totals and null for bad coordinates."""
    counters = Shop(spark, data_dir).table("stored_counters")
    coordinates = {name: parse_decimal(name) for name in ("lng", "lat")}
    return counters.withColumns(
        {"total": parse_integer_or_zero("total"), **coordinates}
    )


@query
def join_goods_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged payment with the current price of its goods."""
    shop = Shop(spark, data_dir)
    enriched = current.with_price(payments(shop.log_events()), shop.goods())
    return enriched.select("line_id", "goods_id", "price")


@query
def join_user_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged request with the user's sex."""
    shop = Shop(spark, data_dir)
    return current.with_sex(shop.log_events(), shop.users()).select(
        "line_id", "user_id", "sex"
    )


@query
def join_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged request with the city and map point of its IP."""
    shop = Shop(spark, data_dir)
    enriched = current.with_city(shop.log_events(), shop.locations())
    return enriched.select("line_id", "ip", "city", "lng", "lat")


@query
def city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged requests per city."""
    return _count_logged_cities(spark, data_dir).select("city", "events")


@query
def city_latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid map point for each city in the log."""
    cities = _count_logged_cities(spark, data_dir)
    return cities.filter(col("lng").isNotNull()).select("city", "lng", "lat")


@query
def transaction_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all logged payments."""
    shop = Shop(spark, data_dir)
    return metrics.sum_payments(shop.log_events(), shop.goods())


@query
def activity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged requests by user sex, as one row with male and female columns."""
    shop = Shop(spark, data_dir)
    return metrics.count_by_sex(shop.log_events(), shop.users())


@query
def sex_counts_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the request counts by sex into two rows, male first."""
    return feeds.build_sex_ratio_feed(activity_by_sex(spark, data_dir)).toDF(
        "rank", "sex", "events"
    )


@query
def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged searches per keyword."""
    return metrics.count_by_keyword(Shop(spark, data_dir).log_events())


@query
def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by logged request count."""
    ranked = top_k(city_activity(spark, data_dir), feeds.TOP_CITIES, ["events", "city"])
    return ranked.select("rank", "city", "events")


@query
def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven keywords by logged search count."""
    ranked = top_k(
        keyword_counts(spark, data_dir), feeds.TOP_KEYWORDS, ["searches", "keyword"]
    )
    return ranked.select("rank", "keyword", "searches")


@query
def join_city_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, event count and coordinates of each city that has a map point."""
    map_feed = feeds.build_city_map_feed(_count_logged_cities(spark, data_dir))
    return map_feed.select("rank", "city", "events", "lng", "lat")


def _count_logged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return metrics.count_by_city(shop.log_events(), shop.locations())
