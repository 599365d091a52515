"""Find rides that could have been pooled with another ride with a similar pickup time, origin and destination.

Points are converted to 3D Cartesian coordinates, so one bucket size works at any latitude and across the date line.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    lit,
    radians,
    sequence,
    sin,
    struct,
    when,
    xxhash64,
)

from fareline.functions.geo import (
    EARTH_RADIUS_METRES,
    Point,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.numbers import floor_to
from fareline.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)
from fareline.operators.trips import filter_valid_pickup_times
from fareline.session import checkpoint

_COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
_RIDE_KEYS = ("at", *_COORDINATE_COLUMNS)

# Search box width as a multiple of the search radius. Wider boxes hold more candidates; narrower ones need more probes.
_BOX_SIZE_IN_RADII = 6


def count_shareable_rides(
    trips: DataFrame, max_minutes: int = 5, max_metres: float = 500
) -> DataFrame:
    """Count each hour's ``rides`` and those with a partner within ``max_minutes`` and ``max_metres`` at both endpoints.

    Trips are deduplicated on pickup time and coordinates. Rides are first bucketed into boxes small enough that any two
    in the same box are partners, which resolves dense areas without generating pairs. Only rides that are alone in
    their box need the proximity join, and their number near any place and time is bounded regardless of data volume.
    """
    valid_trips = filter_valid_pickup_times(trips.filter(has_valid_route()))
    rides = checkpoint(
        valid_trips.select(
            to_micros(col("pickup_ts")).alias("at"), *_COORDINATE_COLUMNS
        ).distinct()
    )
    axes = [col("at"), *_to_cartesian(pickup_point()), *_to_cartesian(dropoff_point())]
    radii = [max_minutes * MICROS_PER_MINUTE, *[max_metres] * 6]

    chord = 2 * EARTH_RADIUS_METRES * math.sin(max_metres / (2 * EARTH_RADIUS_METRES))
    widths = [
        0.999 * width
        for width in (max_minutes * MICROS_PER_MINUTE, *[chord / math.sqrt(3)] * 6)
    ]
    hour = floor_to(col("at"), MICROS_PER_HOUR).alias("hour")
    by_box = rides.groupBy(
        hour, *(floor(axis / width) for axis, width in zip(axes, widths))
    )
    box_counts = by_box.agg(
        count("*").alias("rides"), *(F.min(name).alias(name) for name in _RIDE_KEYS)
    )
    boxes = checkpoint(box_counts.select("hour", "rides", *_RIDE_KEYS))

    matched_counts = (
        _filter_rides_with_partner(boxes.filter(col("rides") == 1), rides, axes, radii)
        .groupBy("hour")
        .count()
    )
    colocated_count = F.sum(when(col("rides") > 1, col("rides")).otherwise(0))
    hourly_counts = boxes.groupBy("hour").agg(
        F.sum("rides").alias("rides"), colocated_count.alias("in_crowds")
    )
    shareable_count = (col("in_crowds") + coalesce("count", lit(0))).alias(
        "shareable_rides"
    )
    hour_start = from_micros(col("hour")).alias("hour_start")
    return hourly_counts.join(matched_counts, "hour", "left").select(
        hour_start, "rides", shareable_count
    )


def _filter_rides_with_partner(
    probe_rides: DataFrame, rides: DataFrame, axes: list[Column], radii: list[float]
) -> DataFrame:
    """Return the ``probe_rides`` with a partner in ``rides``, by semi-joining on every box within the search radius."""
    widths = [_BOX_SIZE_IN_RADII * radius for radius in radii]
    box_cols = []
    for i, (axis, radius, width) in enumerate(zip(axes, radii, widths)):
        box_cols.append(f"box_{i}")
        bounds = (floor((axis + sign * 1.001 * radius) / width) for sign in (-1, 1))
        probe_rides = probe_rides.withColumn(box_cols[-1], explode(sequence(*bounds)))
    probes = probe_rides.select(xxhash64(*box_cols).alias("box"), "hour", *_RIDE_KEYS)
    box_key = xxhash64(*(floor(axis / width) for axis, width in zip(axes, widths)))
    candidates = rides.select(
        box_key.alias("other_box"), struct(*_RIDE_KEYS).alias("other")
    )

    candidate_coords = [col("other")[name] for name in _COORDINATE_COLUMNS]
    is_partner = (
        (F.abs(col("at") - col("other.at")) <= radii[0])
        & (pickup_point().metres_to(Point(*candidate_coords[:2])) <= radii[1])
        & (dropoff_point().metres_to(Point(*candidate_coords[2:])) <= radii[1])
        & (struct(*_RIDE_KEYS) != col("other"))
    )
    return (
        probes.join(
            candidates, (col("box") == col("other_box")) & is_partner, "left_semi"
        )
        .drop("box")
        .distinct()
    )


def _to_cartesian(point: Point) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres."""
    lon = radians(point.longitude)
    lat = radians(point.latitude)
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [EARTH_RADIUS_METRES * component for component in unit_vector]
