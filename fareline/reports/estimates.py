"""Cheap single-pass aggregates for metrics whose exact computation would sort or shuffle all trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from fareline.functions.geo import dropoff_point, has_valid_route, pickup_point
from fareline.functions.identity import record_hash
from fareline.functions.numbers import is_finite

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give a standard error below 1%.
HLL_PRECISION_BITS = 14


def fare_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("total_amount", "tip_amount", "trip_distance"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of each measure per payment type, ignoring non-finite values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = []
    for name in measures:
        value = when(is_finite(col(name)), col(name))
        estimates = percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        )
        summaries.append(
            struct(
                lit(name).alias("measure_name"),
                count(value).alias("n_values"),
                estimates,
            )
        )
    return (
        trips.groupBy("payment_type")
        .agg(array(*summaries).alias("measures"))
        .select("payment_type", inline("measures"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percent_point", get(lit(list(percentiles)), "index").cast("long"))
        .select("payment_type", "measure_name", "percent_point", "n_values", "estimate")
    )


def distinct_trips_by_load(history: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct trip counts, per load date and cumulatively.

    Builds one HyperLogLog sketch per load date. The cumulative estimate is the union of the sketches up to that date.
    """
    load_stats = history.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(record_hash(), HLL_PRECISION_BITS).alias("sketch"),
    )
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return load_stats.select(
        "load_date",
        "n_rows",
        F.sum("n_rows").over(cumulative_window).alias("rows_to_date"),
        hll_sketch_estimate("sketch").alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the routes between grid cells that account for at least ``1 / one_in`` of trips with a valid route.

    Counts are exact. The grid bounds route cardinality, so partial aggregation already reduces each task's output to
    a small table and is faster than a frequent-items sketch.
    """
    route_counts = (
        trips.filter(has_valid_route())
        .groupBy(*pickup_point().cell("from"), *dropoff_point().cell("to"))
        .agg(count("*").alias("trips"))
    )
    return route_counts.filter(
        col("trips") * one_in >= route_counts.agg(F.sum("trips")).scalar()
    )
