"""Test column functions against Python's built-in parsers and arithmetic. The malformed inputs are synthetic."""

import csv
import itertools
import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_join, col, lit

from fareline.functions.csv_fields import count_fields, split_fields
from fareline.functions.geo import Point
from fareline.functions.identity import record_hash
from fareline.functions.money import revenue, to_cents
from fareline.functions.numbers import (
    exact_sum,
    sanitize_float_fields,
    to_float,
    to_integer,
)
from fareline.functions.times import from_micros, to_micros, wall_clock
from tests.builders import make_text_df, trip, make_trips_df


def generate_all_strings(alphabet, max_length: int) -> list[str]:
    return [
        "".join(parts)
        for size in range(max_length + 1)
        for parts in itertools.product(alphabet, repeat=size)
    ]


def apply(spark, function, texts: list[str]) -> list:
    return (
        make_text_df(spark, texts)
        .select(function(col("text")))
        .toArrow()[0]
        .to_pylist()
    )


def float_between_others(text):
    """Parse ``text`` as a float in the middle field of a CSV line."""
    fields = array(lit("N"), text, lit("1"))
    return to_float(sanitize_float_fields(array_join(fields, ","), fields)[1])


def parse_python_number(number_type, text: str):
    try:
        return number_type(text)
    except ValueError:
        return None


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = generate_all_strings('a," ', 7)
    expected = [next(csv.reader([line])) for line in lines]
    assert apply(spark, split_fields, lines) == expected
    assert apply(spark, count_fields, lines) == [len(fields) for fields in expected]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(st.characters(codec="utf-8", exclude_characters="\n")), min_size=1
        ),
        min_size=20,
    )
)
def test_quoted_fields_round_trip(spark, records):
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        for fields in records
    ]
    assert apply(spark, split_fields, lines) == records


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'x""' * 100_000 + '",b', '"a",' * 50_000, '"' + "," * 300_000]
    assert apply(spark, split_fields, lines) == [
        ['x"' * 100_000, "b"],
        ["a"] * 50_000 + [""],
        ["," * 300_000],
    ]
    assert apply(spark, count_fields, lines) == [2, 50_001, 1]


@pytest.mark.parametrize(
    ("kind", "function"), [(int, to_integer), (float, float_between_others)]
)
def test_number_parsing_matches_python(spark, kind, function):
    texts = generate_all_strings("10_.e-+ ", 5) + generate_all_strings(
        ["nan", "INF", "inity", "-", "+", "\t", "\x0b", "1", "d", "f"], 3
    )
    texts += ["0x10", "0x1p3", "1e999", "-1e-999", "$4.50", "12,50", "\r7\x0c", "7\x00"]
    texts += generate_all_strings('-1.,: "NTY', 4) + ["0" * 40 + "7", "0.1" + "3" * 400]
    assert list(map(repr, apply(spark, function, texts))) == [
        repr(parse_python_number(kind, text)) for text in texts
    ]


def test_non_ascii_numbers_and_int64_overflow_parse_to_null(spark):
    texts = [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "７",
        "\xa07",
    ]
    assert apply(spark, to_integer, texts) == [
        2**63 - 1,
        None,
        -(2**63),
        None,
        None,
        None,
    ]
    assert apply(spark, float_between_others, ["７", "\xa07", "ınf"]) == [None] * 3


def test_exact_sum_does_not_overflow(spark):
    numbers = [2**63 - 1] * 5 + [-(2**63), -1, 12345678901234567]
    df = spark.createDataFrame([(number,) for number in [*numbers, None]], "n bigint")
    assert df.agg(exact_sum(col("n"))).first()[0] == sum(numbers)


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [n / 1000 for n in range(-3000, 3000)] + [
        17.299999999999997,
        999999999.995,
        1e15 + 0.5,
        -9.5e15,
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))
        for amount in amounts
    ]
    texts = [*map(repr, amounts), "1e16", "-1e16", "nan", "inf", None]
    assert (
        apply(spark, lambda text: to_cents(text.cast("double")), texts)
        == expected + [None] * 5
    )


def test_revenue_does_not_depend_on_partitioning(spark):
    trips = make_trips_df(
        spark,
        [trip(total_amount=amount) for amount in [0.1] * 30 + [9e15, math.nan, -9e15]],
    )
    assert {
        trips.repartition(num_partitions).agg(revenue()).first()[0]
        for num_partitions in (1, 3, 7)
    } == {3.0}


def test_wall_clock_requires_strict_format_without_time_zone(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "0001-01-01 00:00:00": datetime.min,
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid = [
        "",
        "2024",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-13-01 00:00:00",
        "01/15/2024 19:05",
    ]
    invalid += [
        f"2024-01-01{suffix}"
        for suffix in ("", " 24:00:00", " 00:00:60", " 0:00:00", "t00:00:00", " 00:00")
    ]
    invalid += [
        f"2024-01-01 00:00:00{suffix}"
        for suffix in (" ", "\n", "Z", ".", ".1234567", "+01:00")
    ]
    assert apply(spark, wall_clock, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]

    micros = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in valid.values()
    ]
    assert apply(spark, lambda text: to_micros(wall_clock(text)), list(valid)) == micros
    assert apply(
        spark, lambda text: from_micros(to_micros(wall_clock(text))), list(valid)
    ) == list(valid.values())
    assert apply(spark, lambda text: wall_clock(wall_clock(text)), list(valid)) == list(
        valid.values()
    )


def test_point_validity_distance_and_grid_cell(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 1.0), (-180.0, 90.0), (0.0, 90.1), (math.nan, 1.0)],
        ["x", "y"],
    )
    point = Point(col("x"), col("y"))
    assert [row[0] for row in df.select(point.is_valid()).collect()] == [
        False,
        True,
        True,
        False,
        False,
    ]
    one_degree_metres = Point(lit(0.0), lit(0.0)).metres_to(Point(lit(0.0), lit(1.0)))
    assert df.select(one_degree_metres).first()[0] == pytest.approx(111194.9)
    assert df.select(*Point(lit(-0.001), lit(0.019)).cell()).first() == (-1, 1)


def test_record_hash_is_consistent_with_record_equality(spark):
    equal_pairs = [
        (trip(extra=0.0), trip(extra=-0.0)),
        (trip(extra=math.nan), trip(extra=-math.nan)),
    ]
    unequal_pairs = [
        (trip(extra=None, mta_tax=1.0), trip(extra=1.0, mta_tax=None)),
        (trip("a", "bc"), trip("ab", "c")),
        (trip(store_and_fwd_flag="N"), trip(store_and_fwd_flag="N ")),
    ]
    hashes = [
        row[0]
        for row in make_trips_df(spark, itertools.chain(*equal_pairs, *unequal_pairs))
        .select(record_hash())
        .collect()
    ]
    assert [left == right for left, right in zip(hashes[::2], hashes[1::2])] == [
        True,
        True,
        False,
        False,
        False,
    ]
