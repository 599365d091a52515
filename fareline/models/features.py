"""Trip features for the models. Each expression is safe to evaluate on any row, including dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when

from fareline.functions.geo import (
    METRES_PER_MILE,
    Point,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.numbers import clamp, is_finite
from fareline.functions.times import is_weekend

# An area is two grid cells wide.
AREAS_PER_DEGREE = 50


def straight_line_miles() -> Column:
    """Return the straight-line distance from pickup to dropoff in miles, or null if either point is invalid."""
    return when(
        has_valid_route(), pickup_point().metres_to(dropoff_point()) / METRES_PER_MILE
    )


def log_bucket(value: Column, low: float, high: float, per_doubling: int = 2) -> Column:
    """Return the log-scale bucket index of ``value``, or null if it is not finite."""
    return when(
        is_finite(value), floor(log2(clamp(F.abs(value), low, high)) * per_doubling)
    )


def area_id(point: Point) -> Column:
    """Return the ID of the grid area containing ``point``, or null if the point is invalid."""
    x, y = point.cell(per_degree=AREAS_PER_DEGREE)
    return when(point.is_valid(), x * (360 * AREAS_PER_DEGREE) + y)


def hour_and_day_type() -> Column:
    """Encode the pickup hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return col("pickup_hour") + 24 * is_weekend(col("pickup_date")).cast("int")
