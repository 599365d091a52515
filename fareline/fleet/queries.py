"""Fleet planning queries over the trip history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.fleet import fleet_size, flows, hotspots, pooling, stands, supply, waits
from fareline.sources.tables import city_zones, trip_records


def pickup_hotspots_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup cells for each hour of the day."""
    return hotspots.busiest_cells_by_hour(trip_records(spark, data_dir))


def surge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a cell's pickups were far above its baseline."""
    return hotspots.surge_periods(trip_records(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-demand street blocks into connected regions."""
    return hotspots.find_dense_regions(trip_records(spark, data_dir))


def zone_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue between the city's planning zones."""
    return flows.aggregate_zone_flows(
        trip_records(spark, data_dir), city_zones(spark, data_dir)
    )


def cab_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickups minus dropoffs by cell and hour of the day."""
    return supply.compute_supply_gap(trip_records(spark, data_dir))


def idle_cab_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the shortest moves of idle cabs from cells with a surplus to cells with a shortage."""
    return supply.plan_rebalancing_moves(trip_records(spark, data_dir))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of cab shifts needed to serve each day's trips."""
    return fleet_size.compute_minimum_fleet(trip_records(spark, data_dir))


def pickup_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twenty cab stands to minimize the distance from pickups to their nearest stand."""
    return stands.place_stands(trip_records(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides in each hour that could have been pooled with another ride."""
    return pooling.count_shareable_rides(trip_records(spark, data_dir))


def wait_for_next_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the minimum wait from a dropoff to the next pickup in the same cell, by cell and hour."""
    return waits.waits_by_place_and_hour(trip_records(spark, data_dir))
