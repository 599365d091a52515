"""Test reports against hand-computed values, and approximations against exact results."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from fareline.operators.labels import build_default_labels
from fareline.operators.quantiles import exact_quantiles
from fareline.quality.sampling import stratified_sample
from fareline.reports import demand, payments, queries
from tests.builders import rows, trip, make_trips_df
from tests.comparison import assert_same_rows, connect


@pytest.fixture(scope="module")
def long_weekend(spark):
    """Return trips from Friday to Monday, with none on Sunday, one refund, and null payment types and amounts."""
    cases = [
        ("2024-01-05 18:05:00", 1, 20.0),
        ("2024-01-05 18:59:59", 1, 30.0),
        ("2024-01-05 19:00:00", 2, 10.0),
        ("2024-01-06 00:00:00", 2, 25.0),
        ("2024-01-08 08:00:00", None, 10.0),
        ("2024-01-08 18:30:00", 3, -5.0),
        ("2024-01-08 19:15:00", 4, None),
        ("not-a-date", 1, 10.0),
    ]
    return make_trips_df(
        spark,
        [
            trip(pickup, payment_type=code, total_amount=total)
            for pickup, code, total in cases
        ],
    )


def test_revenue_reports(spark, long_weekend):
    assert rows(
        payments.revenue_by_payment_type(long_weekend, build_default_labels(spark))
    ) == [
        (1, "Credit Card", 60.0, 3),
        (2, "Cash", 35.0, 2),
        (3, "No Charge", -5.0, 1),
        (4, "Other", None, 1),
        (None, "Unknown", 10.0, 1),
    ]
    shares = rows(
        payments.revenue_shares(long_weekend), "revenue_rank", "payment_type", "share"
    )
    assert shares == [
        (1, 1, 0.6),
        (2, 2, 0.35),
        (3, None, 0.1),
        (4, 3, -0.05),
        (5, 4, None),
    ]


def test_demand_reports(long_weekend):
    assert rows(demand.trips_per_hour(long_weekend)) == [
        (0, 1),
        (8, 1),
        (18, 3),
        (19, 2),
    ]
    assert demand.peak_hours(long_weekend).collect() == [(18, 3), (19, 2), (0, 1)]
    assert rows(demand.compare_weekdays_to_weekends(long_weekend)) == [
        ("weekday", 2, 6, 3.0),
        ("weekend", 2, 1, 0.5),
    ]
    assert rows(demand.daily_change(long_weekend)) == [
        (date(2024, 1, 5), 3, None, 3.0),
        (date(2024, 1, 6), 1, -2, 2.0),
        (date(2024, 1, 7), 0, -1, 4 / 3),
        (date(2024, 1, 8), 3, 3, 1.75),
    ]


@pytest.mark.parametrize("coalesce", [True, False])
def test_exact_quantiles_match_numpy_regardless_of_partitioning(
    spark, set_conf, coalesce
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    set_conf("spark.sql.shuffle.partitions", 40)
    rng = random.Random(1)
    groups = {None: [5.0] * 100 + [1.0, 9.0], 0: [-2.5]}
    groups |= {size: [rng.gauss() for _ in range(size)] for size in range(2, 12)}
    df = spark.createDataFrame(
        [(g, x) for g, xs in groups.items() for x in [*xs, None]], "g int, x double"
    )
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    result = exact_quantiles(
        df,
        ["g"],
        {f"q{n}": ("x", probability) for n, probability in enumerate(probabilities)},
    )
    assert_same_rows(
        result.collect(),
        [
            (g, len(xs), *np.quantile(xs, probabilities).tolist())
            for g, xs in groups.items()
        ],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = connect(data_dir).sql(
        "SELECT payment_type, measure, list(x ORDER BY x) FROM trip_records "
        "UNPIVOT (x FOR measure IN (total_amount, tip_amount, trip_distance)) WHERE isfinite(x) GROUP BY ALL"
    )
    values_by_group = {
        (code, measure): sorted_values
        for code, measure, sorted_values in exact.fetchall()
    }
    estimates = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(values_by_group)
    for code, measure, percentile, count, estimate in estimates:
        sorted_values = values_by_group[code, measure]
        min_rank = math.floor(count * (percentile - 0.2) / 100)
        max_rank = math.ceil(count * (percentile + 0.2) / 100)
        assert count == len(sorted_values)
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, count) - 1]
        )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_distinct_trips_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = connect(data_dir).sql("""
        SELECT load_date, sum(n), sum(sum(n)) OVER so_far, count(*), sum(coalesce(any_value(new), 0)) OVER so_far
        FROM (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL)
        LEFT JOIN (
            SELECT load_date, count(*) AS new
            FROM (SELECT * EXCLUDE (load_date), min(load_date) AS load_date FROM trip_records GROUP BY ALL) GROUP BY ALL
        ) USING (load_date)
        GROUP BY load_date WINDOW so_far AS (ORDER BY load_date) ORDER BY load_date
        """)
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in exact.fetchall()
    ]
    assert rows(queries.approx_distinct_trips(spark, data_dir)) == expected


def test_stratified_sample_is_deterministic_and_unbiased_with_duplicates(spark):
    population = [
        (group, value)
        for group in range(200)
        for value in [-1] * 30 + [-2] * 10 + list(range(20))
    ]
    df = spark.createDataFrame(
        [*population, (None, 1), (None, 1), (None, None)], "g int, value int"
    )
    sample = rows(stratified_sample(df, ["g"], size=10))
    assert sample == rows(stratified_sample(df.repartition(3), ["g"], size=10))
    assert sample[2000:] == [(None, 1, 3), (None, 1, 3), (None, None, 3)]
    assert Counter((group, size) for group, _, size in sample[:2000]) == {
        (group, 60): 10 for group in range(200)
    }
    assert Counter(row[:2] for row in sample[:2000]) <= Counter(population)

    sample_counts = Counter(min(value, 0) for _, value, _ in sample[:2000])
    assert [sample_counts[value] / 2000 for value in (-1, -2, 0)] == pytest.approx(
        [1 / 2, 1 / 6, 1 / 3], abs=0.04
    )
