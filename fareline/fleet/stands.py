"""Place cab stands near demand using k-means over the distinct pickup points, weighted by pickup count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    expr,
    get,
    hypot,
    lit,
    struct,
)

from fareline.functions.geo import pickup_point
from fareline.functions.literals import array_literal
from fareline.operators.quantiles import exact_quantiles
from fareline.session import checkpoint

STANDS_SCHEMA = "stand_no bigint, longitude double, latitude double, pickups bigint, squared_distance double"

# K-means has converged once no centroid moves further than this (about twenty metres).
_CONVERGENCE_TOLERANCE_DEGREES = 2e-4

Position = tuple[float, float]


def place_stands(
    trips: DataFrame, stands: int = 20, max_offset_degrees: float = 0.25, seed: int = 0
) -> DataFrame:
    """Return one row per stand with its position, its ``pickups`` and their summed ``squared_distance`` in degrees.

    The service area extends ``max_offset_degrees`` from the median pickup on both axes. Every stand is snapped to an
    actual pickup point, so it is on a street and has at least one pickup.
    """
    point = pickup_point()
    points = trips.filter(point.is_valid()).select(
        point.longitude.alias("x"), point.latitude.alias("y")
    )
    median = exact_quantiles(points, [], {"x": ("x", 0.5), "y": ("y", 0.5)}).first()
    dx = col("x") - lit(median.x)
    dy = col("y") - lit(median.y)
    in_service_area = points.filter(
        (F.abs(dx) <= max_offset_degrees) & (F.abs(dy) <= max_offset_degrees)
    )
    # Sort so that the seeded fit is deterministic.
    weighted_points = checkpoint(
        in_service_area.groupBy("x", "y")
        .agg(F.count("*").alias("pickups"))
        .sortWithinPartitions("x", "y")
    )
    if weighted_points.isEmpty():
        return trips.sparkSession.createDataFrame([], STANDS_SCHEMA)

    positions = _find_cluster_representatives(
        weighted_points.withColumn("offset", array(dx, dy)), stands, seed
    )
    if len(positions) < stands:
        positions += _find_worst_served_points(
            weighted_points, positions, stands - len(positions)
        )
    return assign_to_stands(weighted_points, sorted(positions))


def assign_to_stands(points: DataFrame, positions: list[Position]) -> DataFrame:
    """Assign each point (``x``, ``y``) to its nearest stand and sum ``pickups``. Ties go to the first stand."""
    min_distance = array_min("distances")
    totals = (
        points.select("pickups", _squared_distances(positions).alias("distances"))
        .select(
            "pickups",
            array_position("distances", min_distance).alias("stand_no"),
            min_distance.alias("nearest"),
        )
        .groupBy("stand_no")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(col("pickups") * col("nearest")).alias("squared_distance"),
        )
    )
    longitude, latitude = (
        element_at(lit(list(axis)), col("stand_no").cast("int"))
        for axis in zip(*positions)
    )
    return totals.select(
        "stand_no",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        "pickups",
        "squared_distance",
    )


def _find_cluster_representatives(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Position]:
    """Cluster the points by ``offset`` and return the point nearest to each weighted centroid."""
    if num_clusters > 1:
        # The block solver fails if initialization finds fewer than k centroids.
        kmeans = KMeans(
            k=num_clusters,
            weightCol="pickups",
            solver="row",
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE_DEGREES,
        )
        vectors = points.withColumn("features", array_to_vector("offset"))
        model = kmeans.fit(vectors)
        clustered = model.transform(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        means = (
            F.sum(col("pickups") * col("offset")[axis]) / F.sum("pickups")
            for axis in range(2)
        )
        clustered = points.withColumn("prediction", lit(0))
        centroids = [list(points.agg(*means).first())]
    offset = col("offset")
    centroid = get(array_literal(centroids, "array<double>"), "prediction")
    distance = hypot(offset[0] - centroid[0], offset[1] - centroid[1])
    nearest_points = clustered.groupBy("prediction").agg(
        F.min(struct(distance, "x", "y")).alias("point")
    )
    return [(point.x, point.y) for _, point in nearest_points.collect()]


def _find_worst_served_points(
    points: DataFrame, positions: list[Position], count: int
) -> list[Position]:
    """Return the points with the largest weighted squared distance to their nearest stand, to replace empty clusters."""
    gains = points.withColumn(
        "gain", col("pickups") * array_min(_squared_distances(positions))
    )
    return [
        (row.x, row.y)
        for row in gains.filter("gain > 0").orderBy(desc("gain"), "x", "y").take(count)
    ]


def _squared_distances(positions: list[Position]) -> Column:
    terms = (
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in positions
    )
    return expr(f"array({', '.join(terms)})")
