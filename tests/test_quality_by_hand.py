"""Test data quality checks against hand-computed results. The malformed lines are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper, when

from fareline.operators import headers
from fareline.quality import audits, completeness, deliveries
from fareline.quality.profile import profile_columns
from fareline.sources.landing import Landing
from tests.builders import (
    HEADER,
    make_landing,
    make_csv_line,
    rows,
    trip,
    make_trips_df,
)


def make_month_of_trips(spark, get_trip_count) -> DataFrame:
    counts = [
        (vendor, day, get_trip_count(vendor, day))
        for vendor in (1, 2, 3)
        for day in range(1, 31)
    ]
    return make_trips_df(
        spark,
        [
            trip(datetime(2024, 1, day), vendorid=v)
            for v, day, n in counts
            for _ in range(n)
        ],
    )


def test_low_volume_check_flags_exactly_the_days_of_a_long_outage(spark):
    trips = make_month_of_trips(
        spark,
        lambda vendor, day: (
            0 if vendor == 3 or (vendor == 2 and 11 <= day <= 25) else 100
        ),
    )
    assert rows(completeness.find_low_volume_vendor_days(trips)) == [
        (2, date(2024, 1, day), 0, 100.0) for day in range(11, 26)
    ]


def test_low_volume_check_flags_boundary_and_partial_outages_but_not_all_vendor_drops(
    spark,
):
    def get_trip_count(vendor: int, day: int) -> int:
        baseline = {1: 200, 2: 40, 3: 40}[vendor] // (10 if day == 5 else 1)
        return (
            0
            if vendor == 1 and day > 10
            else {(2, 1): 0, (3, 7): 4}.get((vendor, day), baseline)
        )

    assert rows(
        completeness.find_low_volume_vendor_days(
            make_month_of_trips(spark, get_trip_count)
        )
    ) == [
        *[(1, date(2024, 1, day), 0, 200.0) for day in range(11, 31)],
        (2, date(2024, 1, 1), 0, 40.0),
        (3, date(2024, 1, 7), 4, 40.0),
    ]


def test_each_revision_is_diffed_against_previous_delivery(spark):
    low_fare_line = make_csv_line(total_amount=5.0)
    high_fare_line = make_csv_line(total_amount=30.0)
    files = {
        3: ("a", 1, [HEADER, low_fare_line, low_fare_line, high_fare_line]),
        1: ("a", 2, [HEADER, high_fare_line, low_fare_line, high_fare_line, "torn"]),
        2: ("a", 2, [HEADER]),
        4: ("b", 1, [HEADER, low_fare_line]),
        5: ("b", 3, ["another header", low_fare_line]),
        6: (None, 1, [HEADER, high_fare_line, low_fare_line, low_fare_line]),
        7: (None, 2, [HEADER, high_fare_line]),
    }
    landing = make_landing(spark, files)
    assert rows(completeness.diff_batch_revisions(landing)) == [
        ("a", "1.csv", "3.csv", 1, 1, 25.0),
        ("a", "2.csv", "1.csv", 0, 3, -65.0),
        ("b", "5.csv", "4.csv", 0, 0, 0.0),
    ]
    duplicate_files = deliveries.find_duplicate_files(landing).filter("is_copy")
    assert rows(duplicate_files, "file_name", "original_name") == [
        ("5.csv", "4.csv"),
        ("6.csv", "3.csv"),
    ]

    file_name_col = when(col("file_id").isin(1, 7), upper("file_name")).otherwise(
        col("file_name")
    )
    skipped_files = completeness.find_skipped_files(
        Landing(landing.files.withColumn("file_name", file_name_col), landing.lines)
    )
    assert rows(skipped_files) == [
        ("1.CSV", "a", 3, 1, True),
        ("7.CSV", None, 1, 0, False),
    ]


def test_coercion_losses_drift_and_reconciliation_for_single_file(spark):
    lines = [
        make_csv_line(),
        make_csv_line(),
        make_csv_line(extra=None),
        make_csv_line(extra="$1", payment_type=2),
        make_csv_line(extra="-inf", payment_type=2),
    ]
    landing = make_landing(spark, {1: (None, 1, [HEADER, *lines, "torn"])})
    history = make_trips_df(spark, [trip(), trip("bad", payment_type=3)])
    assert rows(
        deliveries.count_coercion_losses(landing).filter("column_name = 'extra'")
    ) == [("1.csv", "extra", 5, 1, 1, 1)]
    drift = {
        row.column_name: round(row.drift, 9)
        for row in deliveries.measure_code_drift(landing, history).collect()
    }
    assert drift == {
        "passenger_count": 0,
        "payment_type": 0.5,
        "ratecodeid": 0,
        "store_and_fwd_flag": 0,
    }
    reconciled = deliveries.reconcile(landing.records(), history)
    assert rows(reconciled) == [
        (date(2024, 1, 5), 5, 1, 1, 4, 0),
        (None, 0, 1, 0, 0, 1),
    ]


def test_audits_on_history_with_rerun_and_refunds(spark):
    late_load_date = date(2024, 1, 9)
    refunds = [
        trip(total_amount=-20.0, load_date=late_load_date),
        trip(total_amount=-7.0, load_date=late_load_date, extra=None),
    ]
    history = make_trips_df(
        spark,
        [
            trip(),
            trip(load_date=late_load_date),
            trip("bad", total_amount=20.01),
            *refunds,
        ],
    )
    assert rows(
        audits.find_mismatched_totals(history), "total_amount", "gap_cents"
    ) == [(-20.0, -4000), (20.01, 1)]
    assert rows(audits.compute_arrival_lags(history)) == [
        (2, 1, 1, 1 / 3),
        (2, 4, 2, 1.0),
    ]
    assert rows(audits.measure_rerun_inflation(history)) == [
        (date(2024, 1, 5), 4, 3, 13.0, -7.0),
        (None, 1, 1, 20.01, 20.01),
    ]
    assert rows(audits.count_trips_net_of_refunds(history)) == [(2, 1, 5, 2, 1, 2)]


def test_column_profile(spark):
    data = [(1.5, "é😀"), (math.nan, ""), (None, ""), (-math.inf, None)]
    assert rows(
        profile_columns(spark.createDataFrame(data, "number double, text string"))
    ) == [
        ("number", 4, 1, 0, 2, 3, 1.5, 1.5, None),
        ("text", 4, 1, 2, 0, 2, None, None, 2),
    ]


def test_header_layouts(spark):
    mismatched_header = HEADER.replace("extra,mta_tax", "mta_tax,extra").replace(
        "total_amount", "sum"
    )
    landing = make_landing(
        spark,
        {1: (None, 1, ["\ufeff" + HEADER.upper()]), 2: (None, 1, [mismatched_header])},
    )
    assert rows(
        headers.compare_with_expected_columns(
            headers.parse_header_layouts(landing.first_lines())
        )
    ) == [
        ("1.csv", 19, [], [], 0, True),
        ("2.csv", 19, ["total_amount"], ["extra", "mta_tax"], 1, False),
    ]
