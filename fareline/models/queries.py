"""Run the models on the trip history in a data directory. Default dates hold out the last weeks for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.models import (
    anomalies,
    forecasts,
    pricing,
    segments,
    tariffs,
    trip_models,
)
from fareline.sources.tables import city_events, trip_records


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 4, 24)
) -> DataFrame:
    """Return one week of forecast and actual hourly pickups for each grid cell."""
    return forecasts.hourly_demand(trip_records(spark, data_dir), start)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 4, 17)
) -> DataFrame:
    """Return two weeks of forecast and actual daily revenue for each payment method."""
    return forecasts.daily_revenue(trip_records(spark, data_dir), start)


def payment_choice_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict the probability of card payment for each ride in the holdout period."""
    return trip_models.predict_card_probabilities(
        trip_records(spark, data_dir), learn_before
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the duration predicted at pickup and the actual duration for each trip in the holdout period."""
    return trip_models.predict_durations(trip_records(spark, data_dir), learn_before)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's base fare, price per mile and price per minute."""
    return tariffs.fit_tariffs(trip_records(spark, data_dir))


def ride_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into ride segments and report each segment's payment mix."""
    return segments.cluster_ride_segments(trip_records(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with an anomaly score based jointly on its fare, distance, duration and route."""
    return anomalies.score_trips(trip_records(spark, data_dir))


def surge_price_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend surge prices and promotions per grid cell and hour for the week after the history ends."""
    return pricing.plan_prices(
        trip_records(spark, data_dir), city_events(spark, data_dir)
    )
