"""Check reports against hand-computed results and brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from fareline.fleet import hotspots, pooling, supply, waits
from fareline.reports import demand, estimates, events, payments, peaks, rides
from fareline.sources.tables import CITY_EVENTS_SCHEMA
from tests.builders import make_cell_trip, rows, trip, make_trips_df
from tests.comparison import assert_same_rows

MONDAY = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)
HERE, THERE = (1, 1), (5, 5)


def make_ride_at(
    day: int,
    hour: float = 0,
    origin=HERE,
    destination=THERE,
    minutes: float = 10,
    **overrides,
) -> dict:
    return make_cell_trip(
        MONDAY + timedelta(day, hours=hour), minutes, origin, destination, **overrides
    )


def generate_times_around_midnight(seed: int, count: int) -> list[datetime]:
    """Return random timestamps around midnight, many of them equal, a microsecond apart or whole hours apart."""
    rng = random.Random(seed)
    offsets = ((5 * rng.randrange(-40, 40), rng.randrange(2)) for _ in range(count))
    return [
        MONDAY + timedelta(minutes=minutes, microseconds=micros)
        for minutes, micros in offsets
    ]


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def test_peak_sixty_minute_window_matches_brute_force(spark):
    pickup_times = generate_times_around_midnight(1, 300)
    peak_by_day = {}
    for start in sorted(pickup_times):
        count = sum(start <= time < start + HOUR for time in pickup_times)
        if count > peak_by_day.get(start.date(), (None, 0))[1]:
            peak_by_day[start.date()] = start, count
    result_df = peaks.busiest_sixty_minutes(
        make_trips_df(spark, [*map(trip, pickup_times), trip("bad")])
    )
    assert rows(result_df) == [(day, *window) for day, window in peak_by_day.items()]


def test_concurrent_trips_match_brute_force(spark):
    rng = random.Random(2)
    intervals = [
        (start, start + timedelta(minutes=rng.choice([5, 60, 180])))
        for start in generate_times_around_midnight(2, 120)
    ]
    expected = []
    for hour in (MONDAY + n * HOUR for n in range(-5, 8)):
        if overlaps := [
            (max(start, hour), min(end, hour + HOUR))
            for start, end in intervals
            if start < hour + HOUR and end > hour
        ]:
            peak = max(
                sum(start <= instant < end for start, end in overlaps)
                for instant, _ in overlaps
            )
            expected.append(
                (
                    hour,
                    len(overlaps),
                    peak,
                    sum((end - start).total_seconds() for start, end in overlaps),
                )
            )
    invalid_trips = [trip(MONDAY, MONDAY), trip(MONDAY, MONDAY + 4 * HOUR), trip("bad")]
    result_df = peaks.concurrent_trips(
        make_trips_df(
            spark, [trip(*interval) for interval in intervals] + invalid_trips
        )
    )
    assert_same_rows(result_df.collect(), expected)


def test_event_uplift_counts_nearby_pickups_and_avoids_trip_shuffle_for_open_ended_event(
    spark, capsys
):
    start = MONDAY + timedelta(7, hours=18)
    end = MONDAY + timedelta(7, hours=20)
    event_rows = [
        (1, "Show", "concert", start, end, 0.015, 0.015),
        (2, "Works", "closure", start, datetime(9999, 12, 31), None, None),
        (3, "Backwards", "concert", end, start, 0.015, 0.015),
        (
            4,
            "Long ago",
            "holiday",
            datetime(1990, 1, 1),
            datetime(1990, 1, 2),
            None,
            None,
        ),
    ]
    trips = [
        make_ride_at(7, 18),
        make_ride_at(7, 20.9),
        make_ride_at(7, 20.9),
        make_ride_at(7, 21),
        make_ride_at(7, 17.9),
        make_ride_at(7, 19, THERE),
        make_ride_at(0, 19),
        make_ride_at(14, 18),
    ]
    uplift_df = events.event_uplift(
        make_trips_df(spark, trips),
        spark.createDataFrame(event_rows, CITY_EVENTS_SCHEMA),
    )
    assert rows(uplift_df) == [
        (1, 3, 1.0, 3.0),
        (2, 6, 4.5, 6 / 4.5),
        (4, 0, 0.0, None),
    ]
    uplift_df.explain()
    assert "hashpartitioning(pickup_date" not in capsys.readouterr().out


def test_detects_demand_anomalies_against_weekday_baseline(spark):
    trips = [
        make_ride_at(day)
        for day in range(29)
        for _ in range({7: 6, 14: 5, 9: 0}.get(day, 4))
    ]
    events_df = spark.createDataFrame(
        [(1, "Fair", "fair", MONDAY + timedelta(7), None, None, None)],
        CITY_EVENTS_SCHEMA,
    )
    daily_rows = rows(
        events.detect_demand_anomalies(make_trips_df(spark, trips), events_df)
    )
    assert len(daily_rows) == 29
    assert [row for row in daily_rows if row[3] != "normal"] == [
        (date(2024, 1, 8), 6, 4.0, "high", 1),
        (date(2024, 1, 10), 0, 4.0, "low", 0),
    ]


def test_payment_reports(spark):
    trips_df = make_trips_df(
        spark,
        [
            make_ride_at(0, total_amount=10.0),
            make_ride_at(0, total_amount=30.0, payment_type=2, tip_amount=None),
            make_ride_at(1, total_amount=-2.5, tip_amount=0.125),
            trip("bad", total_amount=math.nan, passenger_count=None),
        ],
    )
    assert rows(payments.payment_mix(trips_df)) == [
        (1, 1, 2, 7.5, 2 / 3),
        (1, 2, 1, 30.0, 1 / 3),
        (None, 1, 1, None, 1.0),
    ]
    assert rows(payments.revenue_trend(trips_df)) == [
        (date(2024, 1, 1), 1, 1, 10.0, 0.25, 10.0),
        (date(2024, 1, 1), 2, 1, 30.0, 0.75, 30.0),
        (date(2024, 1, 2), 1, 1, -2.5, 1.0, 7.5),
    ]
    assert rows(
        payments.build_filter_cube(trips_df)
        .filter("rolled_up IN (7, 15)")
        .drop("pickup_hour", "vendorid")
    ) == [
        (7, date(2024, 1, 1), None, 2, 40.0),
        (7, date(2024, 1, 2), None, 1, -2.5),
        (7, None, None, 1, None),
        (15, None, None, 4, 37.5),
    ]
    tips_df = payments.fare_components(trips_df).filter("component = 'tip_amount'")
    assert rows(tips_df, "payment_type", "n_values", "amount") == [
        (1, 2, 3.13),
        (2, 0, None),
    ]


def test_hours_and_weeks_without_trips_are_zero_filled(spark):
    trips_df = make_trips_df(
        spark,
        [
            make_ride_at(0, 8),
            make_ride_at(0, 8.5, passenger_count=99),
            make_ride_at(7, 8),
            make_ride_at(21, 9, vendorid=None),
        ],
    )
    hourly_rows = rows(demand.trips_per_weekday_hour(trips_df))
    assert len(hourly_rows) == 168 and [row for row in hourly_rows if row[2]] == [
        (1, 8, 3, 0.75, 2),
        (1, 9, 1, 0.25, 1),
    ]
    assert [
        (vendor, week.day, *metrics)
        for vendor, week, *metrics in rows(demand.weekly_ridership(trips_df))
    ] == [
        *[
            (2, 1, 2, 1, None),
            (2, 8, 1, 1, -0.5),
            (2, 15, 0, 0, -1.0),
            (2, 22, 0, 0, None),
        ],
        *[
            (None, 1, 0, 0, None),
            (None, 8, 0, 0, None),
            (None, 15, 0, 0, None),
            (None, 22, 1, 1, None),
        ],
    ]


def test_ride_profiles_and_speeds(spark):
    trip_specs = [
        (1.0, 6, 4.0, 1),
        (1.5, 10, 8.0, 1),
        (1.9, 19, 9.0, 2),
        (2.0, 60, 12.0, 1),
    ]
    trips = [
        make_ride_at(
            0,
            8,
            minutes=minutes,
            trip_distance=distance,
            fare_amount=fare,
            payment_type=payment_type,
        )
        for distance, minutes, fare, payment_type in trip_specs
    ]
    trips = make_trips_df(
        spark,
        [
            *trips,
            make_ride_at(5, trip_distance=math.nan, fare_amount=6.0),
            trip("bad", fare_amount=0.0),
        ],
    )
    assert rows(rides.profile_by_distance(trips)) == [
        ("medium", 1, 1, 1.0, 12.0, 0.25),
        ("short", 1, 2, 2 / 3, 6.0, 0.5),
        ("short", 2, 1, 1 / 3, 9.0, 1 / 3),
        ("unknown", 1, 1, 1.0, 6.0, 0.5),
    ]
    assert_same_rows(
        rides.speed_by_hour(trips).collect(),
        [("weekday", 8, 4, 14.5, 19 + 0.7 * 41, 7.5)],
    )


def test_hotspots_routes_surges_and_supply_gaps(spark):
    trips = (
        [make_ride_at(0, 23)] * 3
        + [make_ride_at(1, 0)] * 4
        + [make_ride_at(day, 23, THERE, HERE) for day in range(3) for _ in range(3)]
    )
    trips = make_trips_df(
        spark, [*trips, trip(pickup_longitude=None, dropoff_latitude=91.0)]
    )
    assert rows(hotspots.busiest_cells_by_hour(trips, top=1)) == [
        (0, 1, *HERE, 4, 1.0),
        (23, 1, *THERE, 9, 0.75),
    ]
    assert rows(estimates.frequent_routes(trips, one_in=2)) == [(*THERE, *HERE, 9)]
    assert rows(hotspots.surge_periods(trips)) == [(*HERE, MONDAY + 23 * HOUR, 2, 7, 4)]
    assert rows(supply.compute_supply_gap(trips)) == [
        (*HERE, 0, 4, 0, 4, 4),
        (*HERE, 23, 3, 9, -6, -2),
        (*THERE, 0, 0, 4, -4, -4),
        (*THERE, 23, 9, 3, 6, 2),
    ]


def test_wait_times_match_brute_force(spark):
    rng = random.Random(3)
    cells = [HERE] * 12 + [THERE] * 2 + [(9, 9)]
    trip_specs = [
        (start, rng.choice([5, 10]), *rng.choices(cells, k=2))
        for start in generate_times_around_midnight(3, 90)
    ] * 2
    trip_specs += [(MONDAY + timedelta(9), 5, THERE, (7, 7)), *trip_specs[:30]]
    waits_by_cell_hour = defaultdict(list)
    for start, minutes, _, destination in trip_specs:
        dropoff_time = start + timedelta(minutes=minutes)
        later_pickups = [
            time
            for time, _, origin, _ in trip_specs
            if origin == destination and time >= dropoff_time
        ]
        waits_by_cell_hour[*destination, dropoff_time.hour].append(
            (min(later_pickups) - dropoff_time).total_seconds() / 60
            if later_pickups
            else None
        )
    expected = []
    for key, all_waits in waits_by_cell_hour.items():
        completed_waits = [wait for wait in all_waits if wait is not None]
        expected.append(
            (
                *key,
                len(all_waits),
                all_waits.count(None),
                statistics.median(completed_waits) if completed_waits else None,
            )
        )
    result_df = waits.waits_by_place_and_hour(
        make_trips_df(
            spark, [make_cell_trip(*spec) for spec in trip_specs] + [trip("bad")]
        )
    )
    assert_same_rows(result_df.collect(), expected)


def test_shareable_rides_match_brute_force_including_across_antimeridian(spark):
    rng = random.Random(4)

    def sample_nearby_point(
        longitude: float, latitude: float, stddev: float
    ) -> tuple[float, float]:
        return (
            longitude + rng.gauss(0, stddev) + 180
        ) % 360 - 180, latitude + rng.gauss(0, stddev)

    def great_circle_metres(point_a: tuple, point_b: tuple) -> float:
        (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, point_a), map(
            math.radians, point_b
        )
        return 6_371_000 * math.acos(
            min(
                1,
                math.sin(lat_a) * math.sin(lat_b)
                + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b),
            )
        )

    clusters = [(10, 50, 0.004), (180, -17, 0.003), (-70, 80, 0.0002)]
    trip_specs = [
        (time, sample_nearby_point(*cluster), sample_nearby_point(*cluster))
        for cluster in clusters
        for time in generate_times_around_midnight(4, 150)
    ]
    shareable_counts = Counter(
        truncate_to_hour(a[0])
        for a in trip_specs
        if any(
            a != b
            and abs(a[0] - b[0]) <= HOUR / 12
            and max(map(great_circle_metres, a[1:], b[1:])) <= 500
            for b in trip_specs
        )
    )
    coordinate_columns = (
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )
    trips = [
        trip(time, **dict(zip(coordinate_columns, (*origin, *destination))))
        for time, origin, destination in trip_specs
    ]
    trip_counts = Counter(truncate_to_hour(spec[0]) for spec in trip_specs)
    assert 150 < shareable_counts.total() < 400
    result_df = pooling.count_shareable_rides(
        make_trips_df(spark, [*trips, *trips, trip("bad")])
    )
    assert rows(result_df) == sorted(
        (hour, count, shareable_counts[hour]) for hour, count in trip_counts.items()
    )
