"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in the memory of one task. This module range-partitions
the distinct values instead. Each partition reports only its bounds and total weight, which identifies the partitions
containing the requested ranks, and only those partitions are then ranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from fareline.session import broadcast_if_small, checkpoint


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    repeats: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each ``name: (measure column, fraction)`` entry in ``quantiles``.

    Quantile q is linearly interpolated at position q * (n - 1) of a measure's n sorted non-null values. ``n_values`` is
    the largest n in the group. Null keys form their own group. ``repeats`` optionally names a frequency weight column:
    the number of identical rows that each row represents.
    """
    measures = list(dict.fromkeys(measure for measure, _ in quantiles.values()))
    unpivoted = posexplode(
        array(*(col(name).cast("double") for name in measures))
    ).alias("measure", "value")
    weight = col(repeats) if repeats else lit(1)
    values = df.select(*group_cols, weight.alias("weight"), unpivoted).filter(
        col("value").isNotNull()
    )
    weights = values.groupBy(*group_cols, "measure", "value").agg(
        F.sum("weight").alias("weight")
    )
    value_counts = checkpoint(
        weights.select(
            struct(*group_cols, "measure").alias("series"), "value", "weight"
        )
    )

    quantile_specs = [
        (name, measures.index(measure), fraction)
        for name, (measure, fraction) in quantiles.items()
    ]
    ranges = broadcast_if_small(_find_quantile_ranges(value_counts, quantile_specs))
    in_range_df = value_counts.join(ranges, "series").filter(
        col("value").between(col("low"), col("high"))
    )
    range_window = Window.partitionBy("series", "quantile", "low").orderBy("value")
    ranked_df = in_range_df.withColumn(
        "through", col("before") + F.sum("weight").over(range_window)
    )

    def interpolate_quantile(name: str) -> Column:
        is_target = col("quantile") == name
        position = col("position")
        lower = F.min(
            when(is_target & (col("through") > floor(position)), col("value"))
        )
        upper = F.min(when(is_target & (col("through") > ceil(position)), col("value")))
        fractional_part = F.max(when(is_target, position - floor(position)))
        return (
            when(lower == upper, lower)
            .otherwise(lower + (upper - lower) * fractional_part)
            .alias(name)
        )

    groups = ranked_df.groupBy(
        *(col("series")[name].alias(name) for name in group_cols)
    )
    return groups.agg(
        F.max("total").alias("n_values"), *map(interpolate_quantile, quantiles)
    )


def _find_quantile_ranges(
    value_counts: DataFrame, quantile_specs: Sequence[tuple[str, int, float]]
) -> DataFrame:
    """Find the one or two value ranges around each quantile's ``position`` in each series.

    ``before`` is the cumulative weight of the preceding ranges.
    """
    ranges = (
        value_counts.repartitionByRange("series", "value")
        .withColumn("partition", spark_partition_id())
        .groupBy("series", "partition")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("within"),
        )
    )
    series_window = Window.partitionBy("series")
    cumulative_df = ranges.withColumns(
        {
            "before": F.sum("within").over(series_window.orderBy("low"))
            - col("within"),
            "total": F.sum("within").over(series_window),
        }
    )
    spec_structs = [
        struct(
            lit(name).alias("quantile"),
            lit(measure).alias("measure"),
            lit(float(fraction)).alias("fraction"),
        )
        for name, measure, fraction in quantile_specs
    ]
    position = col("position")
    return (
        cumulative_df.select("*", inline(array(*spec_structs)))
        .filter(col("series.measure") == col("measure"))
        .withColumn("position", col("fraction") * (col("total") - 1))
        .filter(
            (ceil(position) >= col("before"))
            & (floor(position) < col("before") + col("within"))
        )
        .select("series", "quantile", "position", "low", "high", "before", "total")
    )
