"""Rule-based validation that separates valid trips from malformed ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, isnull, size, when

from fareline.functions.geo import has_valid_route
from fareline.functions.numbers import is_finite
from fareline.functions.times import dropoff_time, pickup_time
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.trips import has_plausible_duration
from fareline.schema import DROPOFF_TEXT_COLUMN, PICKUP_TEXT_COLUMN
from fareline.sinks.datasets import replace_datasets


def validate_trip_rules(trips: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the rules each trip violates. The array is empty for valid trips."""
    return _with_rule_violations(trips).drop("pickup_ts", "dropoff_ts")


def publish_valid_trips(
    trips: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid trips, with parsed timestamps, to ``<output_dir>/trips`` and the rest to ``<output_dir>/quarantine``.

    Neither dataset is replaced until both are written, so a failed write cannot leave a trip in both or in neither.
    """
    checked_df = _with_rule_violations(trips)
    is_valid = size("faults") == 0
    valid_df = checked_df.filter(is_valid).withColumns(
        {PICKUP_TEXT_COLUMN: "pickup_ts", DROPOFF_TEXT_COLUMN: "dropoff_ts"}
    )
    datasets = {
        "trips": valid_df.select(*trips.columns),
        "quarantine": checked_df.filter(~is_valid).select(*trips.columns, "faults"),
    }
    return tuple(replace_datasets(trips.sparkSession, output_dir, datasets).values())


def _with_rule_violations(trips: DataFrame) -> DataFrame:
    violations = {
        "bad_time": isnull("pickup_ts") | isnull("dropoff_ts"),
        "bad_duration": ~has_plausible_duration(),
        "bad_point": _is_false_or_null(has_valid_route()),
        "bad_distance": _is_false_or_null(_is_finite_non_negative("trip_distance")),
        "bad_total": _is_false_or_null(_is_finite_non_negative("total_amount")),
    }
    faults = array_remove(
        array(
            *(when(failed, rule).otherwise("") for rule, failed in violations.items())
        ),
        "",
    )
    return with_pushdown_barrier(
        trips, pickup_ts=pickup_time(), dropoff_ts=dropoff_time()
    ).withColumn("faults", faults)


def _is_finite_non_negative(col_name: str) -> Column:
    return is_finite(col(col_name)) & (col(col_name) >= 0)


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
