"""Busy places. Trips are first reduced to counts per place, so a crowded place costs no more than a quiet one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, desc, row_number, unix_date

from fareline.functions.geo import BLOCKS_PER_DEGREE, CELL_COLUMNS, pickup_point
from fareline.functions.times import MICROS_PER_HOUR, from_micros
from fareline.operators.grid_regions import label_regions
from fareline.operators.trips import filter_valid_pickup_locations
from fareline.session import checkpoint


def busiest_cells_by_hour(trips: DataFrame, top: int = 10) -> DataFrame:
    """The cells with the most pickups in each hour of the day, with their share of that hour."""
    counts = (
        filter_valid_pickup_locations(trips)
        .groupBy("pickup_hour", *CELL_COLUMNS)
        .agg(count("*").alias("trips"))
    )
    hours = counts.groupBy(col("pickup_hour").alias("hour")).agg(
        F.sum("trips").alias("hour_trips")
    )
    rank = row_number().over(
        Window.partitionBy("pickup_hour").orderBy(desc("trips"), *CELL_COLUMNS)
    )
    busiest = counts.withColumn("cell_rank", rank).filter(col("cell_rank") <= top)
    return busiest.join(hours, col("pickup_hour") == col("hour")).select(
        "pickup_hour",
        col("cell_rank").cast("long"),
        *CELL_COLUMNS,
        "trips",
        (col("trips") / col("hour_trips")).alias("hour_share"),
    )


def surge_periods(trips: DataFrame, factor: int = 3, min_pickups: int = 3) -> DataFrame:
    """Unbroken runs of clock hours in which a cell has ``factor`` times its usual pickups for that hour of the day."""
    hourly = (
        filter_valid_pickup_locations(trips)
        .groupBy(*CELL_COLUMNS, "pickup_date", "pickup_hour")
        .count()
    )
    pickups = col("count")
    # Mentioning the count keeps this branch of the plan identical to the other, so both share one scan and shuffle.
    days = (
        hourly.filter(pickups > 0)
        .agg(datediff(F.max("pickup_date"), F.min("pickup_date")) + 1)
        .scalar()
    )
    surging = (
        hourly.withColumn(
            "on_all_days",
            F.sum(pickups).over(Window.partitionBy(*CELL_COLUMNS, "pickup_hour")),
        )
        .filter(
            (pickups >= min_pickups) & (pickups * days >= factor * col("on_all_days"))
        )
        .withColumn("hour_no", unix_date("pickup_date") * 24 + col("pickup_hour"))
    )
    run = col("hour_no") - row_number().over(
        Window.partitionBy(*CELL_COLUMNS).orderBy("hour_no")
    )
    return (
        surging.withColumn("run", run)
        .groupBy(*CELL_COLUMNS, "run")
        .agg(
            from_micros(F.min("hour_no") * MICROS_PER_HOUR).alias("period_start"),
            count("*").alias("n_hours"),
            F.sum(pickups).alias("trips"),
            F.max(pickups).alias("peak_trips"),
        )
        .drop("run")
    )


def find_dense_regions(trips: DataFrame, factor: float = 2) -> DataFrame:
    """Every block with over ``factor`` times the mean pickups, and the region of touching dense blocks it lies in."""
    point = pickup_point()
    block = point.cell("block", BLOCKS_PER_DEGREE)
    blocks = (
        trips.filter(point.is_valid()).groupBy(*block).agg(count("*").alias("pickups"))
    )
    dense = checkpoint(
        blocks.filter(col("pickups") > factor * blocks.agg(avg("pickups")).scalar())
    )
    labelled = label_regions(dense, "block_x", "block_y")
    region = ["region_x", "region_y"]
    sizes = count("*").alias("region_blocks"), F.sum("pickups").alias("region_pickups")
    totals = labelled.groupBy(*region).agg(*sizes)
    return labelled.join(totals, region).select(
        *labelled.columns, "region_blocks", "region_pickups"
    )
