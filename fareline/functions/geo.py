"""Geospatial helpers for coordinates in degrees: validation, grid cells and distances."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, floor, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_MILE = 1609.344

# Grid resolutions: a cell is about 1 km wide and a block about 100 m.
CELLS_PER_DEGREE = 100
BLOCKS_PER_DEGREE = 1000

# Key columns that identify a grid cell.
CELL_COLUMNS = ("cell_x", "cell_y")


class Point(NamedTuple):
    """A pair of coordinate columns."""

    longitude: Column
    latitude: Column

    def is_valid(self) -> Column:
        """Check that the point is in range and not (0, 0), which means no GPS fix. May be null if a coordinate is."""
        in_range = self.longitude.between(-180, 180) & self.latitude.between(-90, 90)
        return in_range & ((self.longitude != 0) | (self.latitude != 0))

    def cell(
        self, prefix: str = "cell", per_degree: int = CELLS_PER_DEGREE
    ) -> tuple[Column, Column]:
        """Return the point's grid cell as the columns ``<prefix>_x`` and ``<prefix>_y``."""
        return (
            floor(self.longitude * per_degree).alias(f"{prefix}_x"),
            floor(self.latitude * per_degree).alias(f"{prefix}_y"),
        )

    def metres_to(self, other: "Point") -> Column:
        """Return the great-circle distance to ``other`` in metres, using the haversine formula."""
        sin_lat = sin(radians(other.latitude - self.latitude) / 2)
        sin_lon = sin(radians(other.longitude - self.longitude) / 2)
        hav = (
            sin_lat * sin_lat
            + cos(radians(self.latitude))
            * cos(radians(other.latitude))
            * sin_lon
            * sin_lon
        )
        return 2 * EARTH_RADIUS_METRES * atan2(sqrt(hav), sqrt(F.abs(1 - hav)))


def pickup_point() -> Point:
    return Point(col("pickup_longitude"), col("pickup_latitude"))


def dropoff_point() -> Point:
    return Point(col("dropoff_longitude"), col("dropoff_latitude"))


def has_valid_route() -> Column:
    """Check that both the pickup and dropoff coordinates are valid."""
    return pickup_point().is_valid() & dropoff_point().is_valid()
