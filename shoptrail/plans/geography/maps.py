"""Grid-based traffic aggregations, independent of city boundaries: heatmap tiles and hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    struct,
)

from shoptrail.catalog import query
from shoptrail.functions.geo import tile_x, tile_y
from shoptrail.operators.components import connected_components
from shoptrail.plans.lookups.current import with_required_map_point
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize

ZOOMS = (4, 8, 12)

# A cell ID is x * _GRID_COLUMN_STRIDE + y. Adjacency is symmetric, so the offsets only need to
# cover four of a cell's eight neighbors.
_GRID_COLUMN_STRIDE = 2**32
_FORWARD_NEIGHBOR_OFFSETS = (
    1,
    _GRID_COLUMN_STRIDE - 1,
    _GRID_COLUMN_STRIDE,
    _GRID_COLUMN_STRIDE + 1,
)


def count_tiles(
    events: DataFrame, locations: DataFrame, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Count events and distinct visitors per non-empty Web Mercator tile at each zoom level."""
    tiles = (
        struct(
            lit(zoom).alias("zoom"),
            tile_x("lng", zoom).alias("tile_x"),
            tile_y("lat", zoom).alias("tile_y"),
        )
        for zoom in zooms
    )
    return (
        with_required_map_point(events.groupBy("ip", "user_id").count(), locations)
        .select(inline(array(*tiles)), "user_id", "count")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("count").alias("events"), count_distinct("user_id").alias("visitors")
        )
    )


def find_hotspots(
    events: DataFrame,
    locations: DataFrame,
    cells_per_degree: int = 8,
    min_events: int = 20,
) -> DataFrame:
    """Cluster adjacent dense cells, reporting each cluster's minimum cell and event centroid."""

    def cell_index(coordinate_col: str) -> Column:
        return floor(col(coordinate_col) * cells_per_degree).cast("int")

    dense_cells = materialize(
        with_required_map_point(events.groupBy("ip").count(), locations)
        .groupBy(cell_index("lng").alias("cell_x"), cell_index("lat").alias("cell_y"))
        .agg(
            F.sum("count").alias("events"),
            *(F.sum(col(axis) * col("count")).alias(axis) for axis in ("lng", "lat")),
        )
        .filter(col("events") >= min_events)
        .withColumn("node", col("cell_x") * _GRID_COLUMN_STRIDE + col("cell_y"))
    )
    neighbor_ids = array(
        *(col("node") + offset for offset in _FORWARD_NEIGHBOR_OFFSETS)
    )
    edges = dense_cells.select("node", explode(neighbor_ids).alias("other")).join(
        dense_cells.select(col("node").alias("other")), "other", "left_semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("cell_x", "cell_y")).alias("least"),
            count("*").alias("cells"),
            F.sum("events").alias("events"),
            *((F.sum(axis) / F.sum("events")).alias(axis) for axis in ("lng", "lat")),
        )
        .select("least.*", "cells", "events", "lng", "lat")
    )


@query
def map_tile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity per map tile at three zoom levels, for a heatmap."""
    shop = Shop(spark, data_dir)
    return count_tiles(shop.events(), shop.locations())


@query
def activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-traffic grid cells into hotspots."""
    shop = Shop(spark, data_dir)
    return find_hotspots(shop.events(), shop.locations())
