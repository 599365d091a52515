"""Report queries that run over the trip history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.reports import demand, estimates, events, payments, peaks, rides
from fareline.sources.tables import city_events, payment_labels, trip_records


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and trip count per payment type."""
    return payments.revenue_by_payment_type(
        trip_records(spark, data_dir), payment_labels(spark, data_dir)
    )


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rank and revenue share of each payment type."""
    return payments.revenue_shares(trip_records(spark, data_dir))


def payment_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type mix for each passenger count."""
    return payments.payment_mix(trip_records(spark, data_dir))


def payment_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and revenue share per payment type."""
    return payments.revenue_trend(trip_records(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue for every combination of day, hour, vendor and payment type."""
    return payments.build_filter_cube(trip_records(spark, data_dir))


def fare_component_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by fare component, vendor and payment type."""
    return payments.fare_components(trip_records(spark, data_dir))


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per day."""
    return demand.trips_per_day(trip_records(spark, data_dir))


def pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count per hour of day."""
    return demand.trips_per_hour(trip_records(spark, data_dir))


def peak_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the day."""
    return demand.peak_hours(trip_records(spark, data_dir))


def weekday_weekend_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily trip count for weekdays and for weekends."""
    return demand.compare_weekdays_to_weekends(trip_records(spark, data_dir))


def daily_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change in trips and the trailing seven-day average."""
    return demand.daily_change(trip_records(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and maximum pickups for each hour of the week."""
    return demand.trips_per_weekday_hour(trip_records(spark, data_dir))


def weekly_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trips, passengers and growth per vendor."""
    return demand.weekly_ridership(trip_records(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose demand deviates from the same-weekday baseline, and include each day's event count."""
    return events.detect_demand_anomalies(
        trip_records(spark, data_dir), city_events(spark, data_dir)
    )


def special_event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift in nearby pickups for each special event."""
    return events.event_uplift(
        trip_records(spark, data_dir), city_events(spark, data_dir)
    )


def busiest_sixty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-minute window with the most pickups for each day."""
    return peaks.busiest_sixty_minutes(trip_records(spark, data_dir))


def concurrent_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip concurrency for each clock hour."""
    return peaks.concurrent_trips(trip_records(spark, data_dir))


def ride_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment mix, median fare and tip rate by distance band."""
    return rides.profile_by_distance(trip_records(spark, data_dir))


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and p90 duration and median speed by hour, for weekdays and weekends."""
    return rides.speed_by_hour(trip_records(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 of total amount, tip and distance per payment type."""
    return estimates.fare_quantiles(trip_records(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct trip counts per load date, showing how many duplicates reruns add to the history."""
    return estimates.distinct_trips_by_load(trip_records(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes between grid cells."""
    return estimates.frequent_routes(trip_records(spark, data_dir))
