"""Evaluate models on held-out trips and against simple baselines."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from fareline.models import (
    additive,
    anomalies,
    forecasts,
    pricing,
    queries,
    segments,
    tariffs,
    trip_models,
)
from fareline.schema import PICKUP_TEXT_COLUMN
from fareline.sources.tables import CITY_EVENTS_SCHEMA, trip_records
from fareline.sql_equivalents import load_sql
from tests.builders import make_cell_trip, rows, trip, make_trips_df, values
from tests.comparison import connect

MONDAY = datetime(2024, 1, 1)


def compute_metrics(data_dir: str, result_df, sql: str) -> tuple:
    """Return one row of metrics from ``sql``, which can query ``parsed_trips`` and the model output as ``result``."""
    connection = connect(data_dir)
    connection.sql(load_sql("parsed_trips")).create("parsed_trips")
    connection.from_arrow(result_df.toArrow()).create("result")
    return connection.sql(sql).fetchall()[0]


@pytest.mark.parametrize(
    ("folder", "against_mean"),
    [("tiny_dir", 1.05), ("small_dir", 1.0), ("large_dir", 0.95)],
)
def test_hourly_forecast_error_against_seasonal_naive_and_mean_baselines(
    spark, request, folder, against_mean
):
    data_dir = request.getfixturevalue(folder)
    is_complete, model_error, seasonal_naive_error, mean_baseline_error = (
        compute_metrics(
            data_dir,
            queries.hourly_demand_forecast(spark, data_dir),
            """
        WITH hours AS (
            SELECT cell_x, cell_y, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
            FROM parsed_trips WHERE cell_x IS NOT NULL GROUP BY ALL
        ), means AS (
            SELECT cell_x, cell_y, sum(n) / 24 / 114 AS mean FROM hours WHERE hour_start < '2024-04-24' GROUP BY ALL
        )
        SELECT bool_and(trips = coalesce(n, 0) AND forecast >= 0) AND count(*) = 168 * (SELECT count(*) FROM means),
            sum((trips - forecast) ** 2), sum((trips - coalesce(before, 0)) ** 2), sum((trips - mean) ** 2)
        FROM result JOIN means USING (cell_x, cell_y) LEFT JOIN hours USING (cell_x, cell_y, hour_start)
        LEFT JOIN (SELECT cell_x, cell_y, hour_start + INTERVAL 7 DAY AS hour_start, n AS before FROM hours)
            USING (cell_x, cell_y, hour_start)
        """,
        )
    )
    assert is_complete
    assert model_error < seasonal_naive_error
    assert model_error <= against_mean * mean_baseline_error


@pytest.mark.parametrize(
    ("folder", "against_mean"), [("small_dir", 1.5), ("large_dir", 0.7)]
)
def test_revenue_forecast_error_against_mean_baseline(
    spark, request, folder, against_mean
):
    data_dir = request.getfixturevalue(folder)
    is_complete, model_error, mean_baseline_error = compute_metrics(
        data_dir,
        queries.daily_revenue_forecast(spark, data_dir),
        """
        WITH days AS (
            SELECT [payment_type] AS code, pickup_date, sum(amount)::DOUBLE AS actual FROM parsed_trips GROUP BY ALL
        ), means AS (SELECT code, sum(actual) / 107 AS mean FROM days WHERE pickup_date < '2024-04-17' GROUP BY ALL)
        SELECT bool_and(revenue = coalesce(actual, 0)) AND count(forecast) = 14 * (SELECT count(*) FROM means),
            sum(abs(revenue - forecast)), sum(abs(revenue - mean))
        FROM (SELECT *, [payment_type] AS code FROM result)
        JOIN means USING (code) LEFT JOIN days USING (code, pickup_date)
        """,
    )
    assert is_complete
    assert model_error <= against_mean * mean_baseline_error


@pytest.mark.parametrize(
    ("forecast", "actual"),
    [(forecasts.hourly_demand, "trips"), (forecasts.daily_revenue, "revenue")],
)
def test_forecast_does_not_leak_future_data(spark, tiny_dir, forecast, actual):
    trips = trip_records(spark, tiny_dir)
    start = date(2024, 4, 1)
    history = trips.where(col(PICKUP_TEXT_COLUMN) < "2024-04")
    assert rows(forecast(trips, start, 2).drop(actual)) == rows(
        forecast(history.repartition(3), start, 2).drop(actual)
    )


def test_forecast_keeps_weekly_seasonality_and_ignores_outlier(spark):
    days = [
        (MONDAY.date() + timedelta(n), 9000 if n == 60 else 50 if n % 7 >= 5 else 100)
        for n in range(70)
    ]
    forecast = forecasts.forecast_days(
        spark.createDataFrame(days, "day date, value long"), [], date(2024, 3, 11), 7
    )
    assert [value for _, value in rows(forecast)] == [100] * 5 + [50] * 2


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_card_probabilities_beat_base_rate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    is_complete, model_error, base_rate_error = compute_metrics(
        data_dir,
        queries.payment_choice_model(spark, data_dir),
        """
        SELECT count(*) FILTER (card_probability BETWEEN 0 AND 1) = (
                SELECT count(*) FROM parsed_trips
                WHERE pickup_ts >= '2024-04-01' AND coalesce(payment_type, 1) IN (1, 2)
            ),
            avg((2 - payment_type - card_probability) ** 2),
            avg((payment_type - (
                SELECT avg(payment_type) FROM parsed_trips WHERE pickup_ts < '2024-04-01' AND payment_type IN (1, 2)
            )) ** 2)
        FROM result
        """,
    )
    assert is_complete
    assert model_error <= 0.95 * base_rate_error


def test_card_probabilities_have_no_target_leakage(spark, tiny_dir):
    trips = trip_records(spark, tiny_dir)
    is_holdout = col(PICKUP_TEXT_COLUMN) >= "2024-04"
    masked_trips = trips.withColumns(
        {
            "payment_type": when(
                ~is_holdout | ~col("payment_type").isin(1, 2), col("payment_type")
            ),
            **{
                name: when(~is_holdout, col(name))
                for name in ("tip_amount", "total_amount")
            },
        }
    )
    predictions, masked_predictions = (
        trip_models.predict_card_probabilities(df, date(2024, 4, 1))
        for df in (trips, masked_trips)
    )
    assert values(masked_predictions, "card_probability") == pytest.approx(
        values(predictions, "card_probability"), abs=1e-9
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_duration_model_halves_median_baseline_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    is_complete, model_error, median_baseline_error = compute_metrics(
        data_dir,
        queries.trip_duration_model(spark, data_dir),
        """
        WITH rides AS (SELECT * FROM parsed_trips WHERE completed AND cell_x IS NOT NULL AND to_x IS NOT NULL)
        SELECT count(*) FILTER (predicted_minutes > 0) = (SELECT count(*) FROM rides WHERE pickup_ts >= '2024-04-01'),
            avg(abs(trip_minutes - predicted_minutes)),
            avg(abs(trip_minutes - (SELECT median(minutes) FROM rides WHERE pickup_ts < '2024-04-01')))
        FROM result
        """,
    )
    assert is_complete
    assert model_error <= 0.5 * median_baseline_error


@pytest.mark.parametrize("earlier_trips", [0, 1])
def test_models_predict_with_little_or_no_training_data(spark, earlier_trips):
    trips = make_trips_df(
        spark,
        [trip()] * earlier_trips + [trip("2024-05-01 10:00:00", "2024-05-01 10:09:00")],
    )
    assert (
        0
        <= trip_models.predict_card_probabilities(trips, date(2024, 4, 1))
        .first()
        .card_probability
        <= 1
    )
    assert (
        0
        < trip_models.predict_durations(trips, date(2024, 4, 1))
        .first()
        .predicted_minutes
        <= 180
    )


def test_fitted_tariffs_match_numpy_least_squares(spark):
    rng = random.Random(6)
    samples = [(rng.randint(1, 80) / 4, rng.randint(2, 60)) for _ in range(40)]
    rides_by_rate_code = {
        None: [
            (miles, minutes, 3 + 2 * miles + 0.3 * minutes + rng.gauss())
            for miles, minutes in samples
        ],
        2: [(miles, minutes, 52.0) for miles, minutes in samples],
        3: [(miles, minutes, 9.0 + miles) for miles, minutes in samples[:29]],
        4: [(minutes * 0.3, minutes, 9.0 + miles) for miles, minutes in samples],
        5: [(0.1, minutes, 9.0 + miles) for miles, minutes in samples],
    }
    trips = [
        make_cell_trip(
            MONDAY,
            minutes,
            (1, 1),
            (2, 2),
            ratecodeid=code,
            trip_distance=miles,
            fare_amount=fare,
        )
        for code, rides in rides_by_rate_code.items()
        for miles, minutes, fare in rides
    ]
    trips += [
        trip(fare_amount=math.nan),
        trip(fare_amount=500.0),
        trip(trip_distance=0.0),
        trip("bad"),
    ]

    data = np.array(rides_by_rate_code[None])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(40), data[:, :2]]), data[:, 2]
    )
    assert rows(tariffs.fit_tariffs(make_trips_df(spark, trips).repartition(7))) == [
        (2, 40, 52.0, 0.0, 0.0, 0.0),
        *[
            (code, count, None, None, None, None)
            for code, count in ((3, 29), (4, 40), (5, 40))
        ],
        (None, 40, *np.round([*coefficients, math.sqrt(squared_error / 40)], 4)),
    ]


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = random.Random(8)

    def make_rides(count, hour_offset, origin, destination, miles, payment_type):
        return [
            make_cell_trip(
                MONDAY + timedelta(hours=hour_offset + rng.randrange(2)),
                15,
                origin,
                destination,
                trip_distance=miles * rng.uniform(0.8, 1.2),
                fare_amount=3 + 2.5 * miles,
                payment_type=payment_type,
            )
            for _ in range(count)
        ]

    trips = make_rides(500, 5 * 24 + 22, (1, 1), (2, 1), 1, 2) + make_rides(
        300, 7, (7, 1), (1, 1), 4, 1
    )
    trips += make_rides(100, 13, (1, 1), (25, 1), 17, None) + [
        trip("bad"),
        trip(fare_amount=math.inf),
    ]
    segments_df = segments.cluster_ride_segments(
        make_trips_df(spark, trips), segments=3
    )
    assert rows(
        segments_df,
        "segment_no",
        "description",
        "trips",
        "card_share",
        "cash_share",
        "other_payment_share",
    ) == [
        (1, "short weekend night rides outbound", 500, 0, 1, 0),
        (2, "medium morning rides inbound", 300, 1, 0, 0),
        (3, "long midday rides outbound", 100, 0, 0, 1),
    ]


@pytest.mark.parametrize("kinds", [1, 2, 9])
def test_segmentation_handles_very_few_trips(spark, kinds):
    trips = make_trips_df(
        spark,
        [
            make_cell_trip(MONDAY + timedelta(hours=hour), 9, (1, 1), (2, 2))
            for hour in range(kinds)
        ],
    )
    segment_sizes = values(segments.cluster_ride_segments(trips), "trips")
    assert sum(segment_sizes) == kinds and len(segment_sizes) <= 8


def test_anomaly_scores_flag_multivariate_outliers(spark, small_dir):
    trips = trip_records(spark, small_dir)
    short_trips = trips.where(
        "ratecodeid = 1 AND trip_distance BETWEEN 1 AND 2 AND fare_amount BETWEEN 5 AND 12"
    )
    anomalies_by_reason = {
        "odd_fare": short_trips.withColumn("fare_amount", lit(45.0)),
        "odd_distance": short_trips.withColumn("trip_distance", lit(15.0)),
        "unusable_duration": short_trips.withColumn(PICKUP_TEXT_COLUMN, lit("")),
    }
    labeled_trips = trips.withColumn("planted", lit("nothing"))
    for reason, anomalous_trips in anomalies_by_reason.items():
        labeled_trips = labeled_trips.union(
            anomalous_trips.where("day(load_date) = 9").withColumn(
                "planted", lit(reason)
            )
        )

    scores = anomalies.score_trips(labeled_trips).toPandas()
    assert len(scores) == labeled_trips.count()
    assert np.isfinite(scores["anomaly_score"]).all()
    for reason, group in scores.groupby("planted"):
        if reason == "nothing":
            assert group["is_suspect"].mean() < 0.1
        else:
            assert group["is_suspect"].all()
            assert group["main_reason"].mode()[0] == reason


def test_prices_surge_for_supply_shortages_and_events(spark):
    home, office, arena = (1, 1), (9, 9), (5, 5)
    trips = [
        make_cell_trip(MONDAY + timedelta(day, hours=8), 20, home, office)
        for day in range(42)
        for _ in range(10)
    ]
    trips += [
        make_cell_trip(MONDAY + timedelta(day, hours=20), 20, arena, arena)
        for day in range(42)
        for _ in range(5)
    ]
    trips += [
        make_cell_trip(MONDAY + timedelta(16, hours=20), 20, arena, arena)
    ] * 30 + [trip("bad", "bad")]
    trips.append(make_cell_trip(datetime(2026, 6, 3), 20, home, office))
    events = [
        (
            day,
            "Show",
            "concert",
            MONDAY + timedelta(day, hours=19),
            MONDAY + timedelta(day, hours=20),
            0.055,
            0.055,
        )
        for day in (16, 44)
    ]
    price_plan = pricing.plan_prices(
        make_trips_df(spark, trips), spark.createDataFrame(events, CITY_EVENTS_SCHEMA)
    ).collect()
    assert len(price_plan) == 3 * 168
    assert all(0.8 <= row.price_multiplier <= 2.5 for row in price_plan)

    price_changes = {
        ((row.cell_x, row.cell_y), row.hour_start): row.action
        for row in price_plan
        if row.action != "standard"
    }
    mornings = [MONDAY + timedelta(day, hours=8) for day in range(42, 49)]
    assert price_changes == {
        **{(home, morning): "surge" for morning in mornings},
        **{(office, morning): "promotion" for morning in mornings},
        (arena, MONDAY + timedelta(44, hours=20)): "surge",
    }


def test_rarest_level_of_high_cardinality_feature_gets_own_coefficient(spark):
    level = when(col("id") < 90, 200).otherwise(col("id") % 200)
    train_df = spark.range(30_090).select(
        level.alias("area"), when(level == 200, 5.0).otherwise(1.0).alias("target")
    )
    model = additive.fit_linear_model(
        train_df, [col("area")], col("target"), default=0.0
    )
    test_df = spark.createDataFrame([(3,), (200,), (999,), (None,)], "area long")
    assert [
        prediction for _, prediction in rows(model.predict(test_df, "guess"))
    ] == pytest.approx([1, 5, 1, 1], abs=0.4)


def test_forecast_gives_old_observations_lower_but_nonzero_weight(spark):
    def forecast_with_spike(spike_age_days: int | None) -> DataFrame:
        days = [
            (
                MONDAY.date() - timedelta(n),
                900 if n == spike_age_days else 100 + n % 5 * 9,
            )
            for n in range(1, 260)
        ]
        return forecasts.forecast_days(
            spark.createDataFrame(days, "day date, value long"), [], MONDAY.date(), 7
        )

    baseline, *spiked_forecasts = (
        np.array(rows(forecast_with_spike(age)))[:, 1] for age in (None, 200, 25)
    )
    old_effect, recent_effect = (
        abs(forecast - baseline).sum() for forecast in spiked_forecasts
    )
    assert 0 < old_effect < recent_effect


def test_isolated_old_date_does_not_pad_history_with_zeros(spark):
    days = [(MONDAY.date() - timedelta(age), 100) for age in range(1, 60)] + [
        (date(2001, 1, 1), 1)
    ]
    forecast = forecasts.forecast_days(
        spark.createDataFrame(days, "day date, value long"), [], MONDAY.date(), 7
    )
    assert values(forecast, "forecast") == [100] * 7


def test_frequent_rate_codes_are_scored_against_their_own_tariff(spark):
    rng = random.Random(5)

    def make_rides(
        count: int, rate_code: int | None, fare_per_cell: float
    ) -> list[dict]:
        cell_distances = [rng.randint(2, 12) for _ in range(count)]
        fares = [
            {
                "ratecodeid": rate_code,
                "trip_distance": 0.8 * n,
                "fare_amount": fare_per_cell * n,
            }
            for n in cell_distances
        ]
        return [
            make_cell_trip(MONDAY, 3 * n, (1, 1), (1 + n, 1), **fare)
            for n, fare in zip(cell_distances, fares)
        ]

    trips = (
        make_rides(6000, 1, 2.0)
        + make_rides(150, 99, 9.0)
        + make_rides(150, None, 0.3)
        + make_rides(1, 1, 9.0)
    )
    flagged_trips = anomalies.score_trips(make_trips_df(spark, trips)).where(
        "is_suspect"
    )
    assert values(flagged_trips, "ratecodeid") == [1]
