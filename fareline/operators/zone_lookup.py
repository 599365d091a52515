"""Point-in-polygon lookup using an equi-join on map tiles.

The spatial index has one row per tile. It lists the zones that intersect the tile, each with only the edges that an
eastward ray from the tile can cross. Each point therefore joins one row and tests a few edges, with no join fan-out.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fareline.functions.geo import Point
from fareline.functions.numbers import clamp, is_finite
from fareline.operators.joins import salted_join
from fareline.session import checkpoint

# Tiles are sized so that the index holds at most 2 * TILES_PER_EDGE + 4 entries per edge, regardless of zone shape.
TILES_PER_EDGE = 32

# The index is broadcast up to this many edges (1.4 million entries). Above that, points are shuffled by tile and
# adaptive query execution splits the skewed tiles.
MAX_BROADCAST_EDGES = 20_000

_MIN_TILE_DEGREES = 1e-6


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of zones on square ``tiles`` with side ``degrees``. ``is_small`` means it can be broadcast."""

    tiles: DataFrame
    degrees: float
    is_small: bool

    @classmethod
    def build(
        cls, zones: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
    ) -> "ZoneIndex":
        """Index ``zone_id`` by ``outline``, skipping outlines with fewer than three vertices or an invalid coordinate."""
        edges = _extract_zone_edges(zones)
        height = _clamp_coordinate(col("edge.y2")) - _clamp_coordinate(col("edge.y1"))
        width = col("zone_width")
        num_edges, avg_area, avg_extent = (
            edges.agg(count("*"), avg(height * width), avg(height + width))
            .fillna(0)
            .first()
        )
        degrees = max(
            math.sqrt(avg_area / TILES_PER_EDGE),
            2 * avg_extent / TILES_PER_EDGE,
            _MIN_TILE_DEGREES,
        )
        tiles = _build_tile_index(edges, degrees).select(
            _tile_key(col("tile_x"), col("tile_y")).alias("tile"), "zones"
        )
        return cls(checkpoint(tiles), degrees, num_edges <= max_broadcast_edges)

    def locate(self, df: DataFrame, point: Point, output_col: str) -> DataFrame:
        """Add ``output_col``: the lowest ID among the zones containing ``point`` (boundary included), or null if none."""
        tiled_df = df.withColumn(
            "tile",
            _tile_key(
                *(
                    when(point.is_valid(), _tile_coordinate(coord, self.degrees))
                    for coord in point
                )
            ),
        )
        if self.is_small:
            joined_df = tiled_df.join(broadcast(self.tiles), "tile", "left")
        else:
            joined_df = salted_join(tiled_df, self.tiles, "tile", df.columns)
        containing_zones = F.filter(
            "zones",
            lambda zone: zone["edges"].isNull() | _contains_point(zone["edges"], point),
        )
        return joined_df.select(
            *df.columns, array_min(containing_zones["zone_id"]).alias(output_col)
        )


def _tile_key(x: Column, y: Column) -> Column:
    """Pack tile coordinates into a single join key. Nulls map to a sentinel that matches no tile."""
    return coalesce(x * 2**32 + y, lit(2**62))


def _extract_zone_edges(zones: DataFrame) -> DataFrame:
    """Extract the edges of all valid outlines, oriented northward so adjacent zones agree on a shared boundary."""
    outline = col("outline")

    def is_valid_vertex(vertex: Column) -> Column:
        return is_finite(vertex["longitude"]) & is_finite(vertex["latitude"])

    def build_edge(vertex: Column, index: Column) -> Column:
        endpoints = [
            struct(end["latitude"].alias("y"), end["longitude"].alias("x"))
            for end in (vertex, get_previous_vertex(index))
        ]
        south = least(*endpoints)
        north = greatest(*endpoints)
        return struct(
            south["x"].alias("x1"),
            south["y"].alias("y1"),
            north["x"].alias("x2"),
            north["y"].alias("y2"),
        )

    def get_previous_vertex(index: Column) -> Column:
        return outline[pmod(index - 1, size(outline))]

    longitudes = outline["longitude"]
    return zones.filter((size(outline) >= 3) & forall(outline, is_valid_vertex)).select(
        "zone_id",
        (
            _clamp_coordinate(array_max(longitudes))
            - _clamp_coordinate(array_min(longitudes))
        ).alias("zone_width"),
        explode(transform(outline, build_edge)).alias("edge"),
    )


def _build_tile_index(edges: DataFrame, degrees: float) -> DataFrame:
    """Collect the ``zones`` that intersect each tile. A zone that covers the whole tile has null ``edges``."""
    edge = col("edge")
    tile_x = col("tile_x")
    tile_y = col("tile_y")
    edges_by_tile_row = edges.select(
        "zone_id",
        edge,
        _tile_coordinate(least(edge["x1"], edge["x2"]), degrees).alias("west"),
        _tile_coordinate(greatest(edge["x1"], edge["x2"]), degrees).alias("east"),
        explode(
            sequence(
                _tile_coordinate(edge["y1"], degrees),
                _tile_coordinate(edge["y2"], degrees),
            )
        ).alias("tile_y"),
    )
    zone_tiles = (
        edges_by_tile_row.repartition(tile_y)
        .withColumn(
            "row_start", F.min("west").over(Window.partitionBy(tile_y, "zone_id"))
        )
        .withColumn("tile_x", explode(sequence("row_start", "east")))
        .groupBy(tile_x, tile_y, "zone_id")
        .agg(
            collect_list(edge).alias("edges"),
            bool_or(col("west") <= tile_x).alias("on_border"),
        )
    )
    tile_center = Point((tile_x + 0.5) * degrees, (tile_y + 0.5) * degrees)
    zone = struct("zone_id", when(col("on_border"), col("edges")).alias("edges"))
    return (
        zone_tiles.filter(col("on_border") | _contains_point(col("edges"), tile_center))
        .groupBy(tile_x, tile_y)
        .agg(collect_list(zone).alias("zones"))
    )


def _contains_point(edges: Column, point: Point) -> Column:
    """Test by ray casting whether ``point`` is on an edge or west of an odd number of edges."""
    x, y = point

    def count_crossings(edge: Column) -> Column:
        """Return 1 if the ray crosses the edge, else 0. A point on the edge gives null, which propagates through the sum."""
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            when((y < y1) | (y > y2), 0)
            .when(cross_product > 0, (y < y2).cast("int"))
            .when((cross_product < 0) | ~x.between(least(x1, x2), greatest(x1, x2)), 0)
        )

    return coalesce(
        aggregate(edges, lit(0), lambda acc, edge: acc + count_crossings(edge)) % 2
        == 1,
        lit(True),
    )


def _clamp_coordinate(coordinate: Column) -> Column:
    return clamp(coordinate, -180.0, 180.0)


def _tile_coordinate(coordinate: Column, degrees: float) -> Column:
    return floor(_clamp_coordinate(coordinate) / degrees)
