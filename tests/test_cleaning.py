"""Tests for parsing CSV lines into trip records. The malformed lines are synthetic."""

from datetime import datetime

import pytest

from fareline.operators import cleaning, column_types
from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    PICKUP_TEXT_COLUMN,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from tests.builders import (
    HEADER,
    make_csv_line,
    rows,
    make_text_df,
    trip,
    make_trips_df,
)


def make_record(**overrides) -> tuple:
    return tuple(trip(**overrides)[name] for name in TRIP_COLUMNS)


def make_text_only_record(pickup: str, dropoff: str, flag: str) -> tuple:
    return (None, pickup, dropoff, None, None, None, flag, *[None] * 12)


ACCEPTED_LINES = {
    make_csv_line(): make_record(),
    make_csv_line(total_amount=""): make_record(total_amount=None),
    make_csv_line() + ",surplus": make_record(),
    "," * 18: make_text_only_record("", "", ""),
    HEADER: make_text_only_record(
        PICKUP_TEXT_COLUMN, DROPOFF_TEXT_COLUMN, "store_and_fwd_flag"
    ),
    make_csv_line(passenger_count="1.0"): make_record(passenger_count=None),
    make_csv_line(pickup="not-a-date"): make_record(pickup="not-a-date"),
    make_csv_line(fare_amount=-5, pickup_latitude=0): make_record(
        fare_amount=-5.0, pickup_latitude=0.0
    ),
    make_csv_line(store_and_fwd_flag='"Y,N"'): make_record(store_and_fwd_flag="Y,N"),
    make_csv_line(store_and_fwd_flag=" N "): make_record(store_and_fwd_flag=" N "),
}
REJECTED_LINES = {
    "": 0,
    "  ": 1,
    make_csv_line().rsplit(",", 1)[0]: 18,
    make_csv_line(store_and_fwd_flag='"Y,N"').rsplit(",", 1)[0]: 18,
    make_csv_line(store_and_fwd_flag='"N'): 7,
}


def test_splits_lines_into_valid_and_rejected(spark):
    lines_df = make_text_df(spark, [*ACCEPTED_LINES, *REJECTED_LINES], "line")
    valid_df = cleaning.clean_trips(lines_df)
    assert valid_df.schema.simpleString() == TRIP_SCHEMA.simpleString()
    assert valid_df.collect() == list(ACCEPTED_LINES.values())
    assert cleaning.get_rejected_lines(lines_df).collect() == [
        (*rejected, "too_few_fields") for rejected in REJECTED_LINES.items()
    ]
    assert cleaning.count_valid_and_rejected(lines_df).first() == (
        len(ACCEPTED_LINES),
        len(REJECTED_LINES),
    )


def test_supports_custom_column_order(spark):
    lines_df = make_text_df(
        spark, [",".join(reversed(make_csv_line().split(",")))], "line"
    )
    assert cleaning.clean_trips(lines_df, layout=TRIP_COLUMNS[::-1]).collect() == [
        make_record()
    ]


def test_schema_is_inferred_from_all_values_and_enforced(spark):
    initial_df = make_trips_df(
        spark,
        [
            trip(dropoff="", store_and_fwd_flag=""),
            trip(pickup=" ", store_and_fwd_flag=""),
        ],
    )
    schema = column_types.detect_schema(initial_df)
    assert column_types.timestamp_columns(schema) == [DROPOFF_TEXT_COLUMN]
    assert rows(
        column_types.conform_to_schema(initial_df, schema), DROPOFF_TEXT_COLUMN
    ) == [(datetime(2024, 1, 5, 18, 17),), (None,)]

    column_types.validate_records(
        make_trips_df(spark, [trip(pickup="later", dropoff="")]), schema
    )
    with pytest.raises(column_types.MisfitError):
        column_types.validate_records(
            make_trips_df(spark, [trip(), trip(dropoff="later")]), schema
        )
