"""City name and geospatial expressions. No conversion between coordinate systems is applied."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    char_length,
    cos,
    floor,
    greatest,
    least,
    left,
    lit,
    ln,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

from shoptrail.functions import ColumnOrName, as_column
from shoptrail.functions.numbers import parse_decimal

# Web Mercator bounds, in degrees.
MAX_LONGITUDE = 180.0
MAX_LATITUDE = 85.05112878

EARTH_RADIUS_KM = 6371.0


def short_city_name(name: ColumnOrName) -> Column:
    """Strip a city name's last character, normally `市`; return null if nothing remains."""
    length = char_length(name)
    return when(length > 1, left(name, length - 1))


def parse_map_point(lng_text: ColumnOrName, lat_text: ColumnOrName) -> Column:
    """Parse a `lng`/`lat` struct; return null if either value is non-numeric or out of bounds."""
    lng = parse_decimal(lng_text)
    lat = parse_decimal(lat_text)
    in_bounds = (F.abs(lng) <= MAX_LONGITUDE) & (F.abs(lat) <= MAX_LATITUDE)
    return when(in_bounds, struct(lng.alias("lng"), lat.alias("lat")))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in kilometres between two `lng`/`lat` structs."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav_angle = haversine(end["lat"] - start["lat"]) + cos_lat_product * haversine(
        end["lng"] - start["lng"]
    )
    # Clamp to 1, which floating-point error can slightly exceed for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def tile_x(lng: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile x index for a longitude."""
    return _tile_index((as_column(lng) + 180) / 360, zoom)


def tile_y(lat: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile y index for a latitude, counted from the north."""
    phi = radians(lat)
    return _tile_index((1 - ln(tan(phi) + 1 / cos(phi)) / math.pi) / 2, zoom)


def _tile_index(fraction: Column, zoom: int) -> Column:
    n_tiles = 2**zoom
    return greatest(lit(0), least(lit(n_tiles - 1), floor(fraction * n_tiles))).cast(
        "int"
    )
