"""Build the current price, sex and location lookups and join them to events.

Each lookup is derived from a change log in which the write with the highest ID wins, even if it is
invalid. The left joins keep every event exactly once and return null for unmatched keys.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    nullif,
    schema_of_variant,
    split,
    when,
)

from shoptrail.functions.geo import parse_map_point, short_city_name
from shoptrail.functions.numbers import zero_if_null, parse_integer
from shoptrail.functions.profiles import normalize_dashboard_sex
from shoptrail.operators.joins import balanced_join, latest_per_key
from shoptrail.operators.reshape import filter_not_null

# IP-to-city sources: the geolocation service, the manual IP list, or both (the service wins).
CITY_SOURCES = SERVICE, LIST, MERGED = ("service", "list", "merged")

# Response schema of the IP geolocation service. `x` is the longitude and `y` the latitude. The city
# is read as a variant, because a string field would also coerce numbers and arrays to text.
ANSWER_SCHEMA = """
    address string,
    content struct<
        address: string,
        address_detail: struct<
            city: variant, city_code: int, district: string,
            province: string, street: string, street_number: string>,
        point: struct<x: string, y: string>>,
    status int
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class Lookups(NamedTuple):
    """The three lookup tables used by the dashboard, each with one row per key."""

    goods: DataFrame
    users: DataFrame
    locations: DataFrame


def decode_prices(writes: DataFrame) -> DataFrame:
    """Parse each write's price as an integer, defaulting to 0 when `price_valid` is false."""
    price = parse_integer("price")
    return writes.select(
        "goods_id",
        zero_if_null(price).alias("price"),
        price.isNotNull().alias("price_valid"),
        "write_id",
    )


def decode_profiles(writes: DataFrame) -> DataFrame:
    """Return each profile write with the normalized `sex_bucket` used by the dashboard."""
    return writes.select(
        "user_id", "sex", normalize_dashboard_sex("sex").alias("sex_bucket"), "write_id"
    )


def parse_answers(docs: DataFrame) -> DataFrame:
    """Parse each response `body`, adding `status`, `province`, city `full_name` and raw `point`.

    All four are null unless the body is exactly one valid JSON object. `full_name` is also null
    if the city is not a JSON string.
    """
    # `from_json` ignores trailing text. To detect it, wrap the body in an array and require a
    # sentinel as the next element. The sentinel is the body's own hash, which it cannot contain.
    sentinel = md5("body")
    wrapped = concat(lit("["), "body", lit(',{"address":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped, f"array<struct<{ANSWER_SCHEMA}>>", _STRICT_JSON)
    response = when(get("elements", 1)["address"] == sentinel, get("elements", 0))
    address_detail = response["content"]["address_detail"]
    is_city_string = schema_of_variant(address_detail["city"]) == "STRING"
    return docs.withColumn("elements", elements).select(
        *docs.columns,
        response["status"].alias("status"),
        address_detail["province"].alias("province"),
        when(is_city_string, address_detail["city"].cast("string")).alias("full_name"),
        response["content"]["point"].alias("point"),
    )


def decode_locations(docs: DataFrame) -> DataFrame:
    """Extract each response's status, province, short city name and, if valid, coordinates."""
    city = short_city_name("full_name").alias("city")
    responses = parse_answers(docs).withColumn(
        "point", parse_map_point("point.x", "point.y")
    )
    return responses.select("ip", "fetch_id", "status", "province", city, "point.*")


def get_current_prices(writes: DataFrame) -> DataFrame:
    """Return the latest `price`, `price_valid` and `write_id` for each goods ID."""
    return latest_per_key(decode_prices(writes), "goods_id", "write_id")


def get_current_profiles(writes: DataFrame) -> DataFrame:
    """Return the latest `sex`, `sex_bucket` and `write_id` for each user ID."""
    return latest_per_key(decode_profiles(writes), "user_id", "write_id")


def get_current_locations(docs: DataFrame) -> DataFrame:
    """Return the latest location per IP, decoding first to avoid shuffling response bodies."""
    return latest_per_key(decode_locations(docs), "ip", "fetch_id")


def listed_places(ip_list: DataFrame) -> DataFrame:
    """Return the latest `city` per IP from the manual `ip<TAB>place` list (names already short)."""
    fields = split("line", "\t", 3)
    ip, city = (nullif(get(fields, index), lit("")) for index in (0, 1))
    entries = ip_list.select(ip.alias("ip"), city.alias("city"), "line_id")
    return latest_per_key(entries, "ip", "line_id")


def choose_locations(
    source: str,
    load_service: Callable[[], DataFrame],
    load_manual: Callable[[], DataFrame],
) -> DataFrame:
    """Return the IP-to-city lookup for one of `CITY_SOURCES`. Manual entries lack coordinates."""
    if source not in CITY_SOURCES:
        raise ValueError(f"expected one of {', '.join(CITY_SOURCES)}, got {source!r}")
    if source == SERVICE:
        return load_service()
    manual_locations = load_manual().selectExpr(
        "ip", "city", "double(NULL) AS lng", "double(NULL) AS lat"
    )
    if source == LIST:
        return manual_locations
    service_locations = filter_not_null(load_service(), "city").select(
        *manual_locations.columns, lit(1).alias("preference")
    )
    combined = service_locations.union(
        manual_locations.withColumn("preference", lit(0))
    )
    return latest_per_key(combined, "ip", "preference").drop("preference")


def with_price(df: DataFrame, goods: DataFrame) -> DataFrame:
    """Add `price` with a left join on `goods_id`."""
    return balanced_join(df, goods.select("goods_id", "price"), "goods_id", "left")


def with_price_if_paid(df: DataFrame, goods: DataFrame) -> DataFrame:
    """Like `with_price`, but null keys bypass the join. Use when `goods_id` is mostly null."""
    non_payments = df.filter(col("goods_id").isNull())
    return with_price(filter_not_null(df, "goods_id"), goods).unionByName(
        non_payments, allowMissingColumns=True
    )


def with_sex(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the dashboard's normalized `sex` with a left join on `user_id`."""
    sex_lookup = users.select("user_id", col("sex_bucket").alias("sex"))
    return balanced_join(df, sex_lookup, "user_id", "left")


def with_city(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `city`, `lng` and `lat` with a left join on `ip`."""
    return balanced_join(df, locations.select("ip", "city", "lng", "lat"), "ip", "left")


def with_required_city(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Like `with_city`, but drop rows without a city."""
    return with_city(df, locations).filter(col("city").isNotNull())


def with_required_map_point(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Like `with_city`, but drop rows without coordinates."""
    return with_city(df, locations).filter(col("lng").isNotNull())
