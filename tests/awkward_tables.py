"""Generate a data directory of edge cases. All of the data, including the corrupted text, is synthetic."""

import math
import random
from collections.abc import Collection
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fareline.schema import FLOAT_COLUMNS, HISTORY_SCHEMA, INTEGER_COLUMNS, TRIP_COLUMNS
from tests.builders import HEADER, make_csv_line, trip

EDGE_CASE_FLOATS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1e16,
    -1e18,
    1e300,
    0.125,
    -0.125,
    17.3 - 4e-15,
    2,
    5,
]
EDGE_CASE_INTEGERS = [None, 0, -1, 99, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMES = [
    "",
    " ",
    "2024",
    "2024-02-30 00:00:00",
    "0000-01-01 00:00:00",
    "2024-03-01 24:00:00",
]
EDGE_CASE_TIMES += ["2024-03-01 10:00:60", "2024-03-01 10:00:00Z"]
EDGE_CASE_FLAGS = ["", " N", "n", "Y,N", 'a"b', "null", "Ｎ", "😀", "\\", "\x00\t\r"]
EDGE_CASE_FIELDS = ["", " 7 ", "1.0", ".50", "1_000", "1__0", "1d", "-nan", "$4.50"]
EDGE_CASE_FIELDS += ['"1,5"', '"2"', '"a""b"', '"open', "x\ry"]

# Trips cluster around these timestamps to cover a DST gap, midnight and month boundaries.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 31, 23),
    datetime(2024, 4, 25, 8),
]


def write(data_dir: Path, emptied: Collection[str] = ()) -> str:
    """Write the tables to ``data_dir`` as Parquet. Tables listed in ``emptied`` are written with no rows."""
    rng = random.Random(7)
    history = _generate_history(rng)
    files, lines = _generate_landing(rng, history)
    tables = {
        "trip_records": pa.Table.from_pylist(history, to_arrow_schema(HISTORY_SCHEMA)),
        "landing_files": pa.Table.from_pylist(files),
        "landing_lines": pa.Table.from_pylist(lines),
        "payment_labels": pa.table(
            {"payment_type": [1, 2, -1], "payment_label": ["Card", " cash ", "Other"]}
        ),
        "city_events": pa.Table.from_pylist(_generate_events()),
        "city_zones": pa.Table.from_pylist(_generate_zones()),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if name in emptied else table,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _generate_history(rng: random.Random) -> list[dict]:
    trips = []
    for _ in range(1500):
        start = rng.choice(BASE_TIMESTAMPS) + timedelta(
            days=rng.choice([0, 0, 0, -7, 7]),
            minutes=5 * rng.randrange(30),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        duration = timedelta(
            minutes=rng.choice([0, -5, 5, 10, 30, 60, 180]),
            microseconds=rng.choice([0, 0, 1]),
        )
        row = trip(
            start.isoformat(rng.choice(" T")),
            start + duration,
            vendorid=rng.randint(1, 2),
            payment_type=rng.randint(1, 3),
            trip_distance=rng.randrange(80) / 8,
            fare_amount=rng.randrange(40) / 2,
            load_date=start.date() + timedelta(rng.choice([-1, 0, 1, 1, 9])),
            **{
                f"{prefix}_longitude": 10 + rng.randrange(-1, 6) / 256
                for prefix in ("pickup", "dropoff")
            },
            **{
                f"{prefix}_latitude": 50 + rng.randrange(-1, 6) / 256
                for prefix in ("pickup", "dropoff")
            },
        )
        for column in rng.sample(TRIP_COLUMNS, rng.choice([0, 0, 1, 3])):
            row[column] = rng.choice(_get_edge_case_values(column))
        trips.append(row)
    refunds = [{**row, "total_amount": -20.0} for row in trips[:40] + trips[:10]]
    reloaded_trips = [{**row, "load_date": date(2024, 5, 9)} for row in trips[30:130]]
    near_duplicates = [
        trip(extra=0.0),
        trip(extra=-0.0),
        trip(extra=None, mta_tax=1.0),
        trip(extra=1.0, mta_tax=None),
    ]
    large_amount_trips = [trip(payment_type=7, total_amount=9e15)] * 12
    return (
        trips
        + refunds
        + reloaded_trips
        + near_duplicates
        + large_amount_trips
        + [trip()] * 700
    )


def _get_edge_case_values(column: str) -> list:
    if column in FLOAT_COLUMNS:
        return EDGE_CASE_FLOATS
    if column in INTEGER_COLUMNS:
        return EDGE_CASE_INTEGERS
    return EDGE_CASE_FLAGS if column == "store_and_fwd_flag" else EDGE_CASE_TIMES


def _generate_landing(
    rng: random.Random, history: list[dict]
) -> tuple[list[dict], list[dict]]:
    dirty_lines = [
        make_csv_line(**{rng.choice(TRIP_COLUMNS): rng.choice(EDGE_CASE_FIELDS)})
        for _ in range(200)
    ]
    dirty_lines += [
        "",
        "   ",
        "," * 18,
        HEADER,
        make_csv_line() + ",more",
        make_csv_line().rsplit(",", 1)[0],
        "\ufeff" + make_csv_line(),
    ]
    dirty_lines.append(f'"{make_csv_line()}"')
    history_lines = [
        make_csv_line(**row)
        for row in history[:200] + history[-720:-690]
        if row["store_and_fwd_flag"] == "N"
    ]
    reversed_header = ",".join(f'" {name.upper()} "' for name in reversed(TRIP_COLUMNS))
    file_specs = [
        ("dirty.csv", "a", 2, [HEADER, *dirty_lines]),
        ("dirty (1) 100%+[x].csv", "a", 20, ["", *reversed(dirty_lines)]),
        ("known_10:30.csv", "A", 3, [HEADER, *history_lines]),
        ("known_again.csv", "A", 3, [HEADER, *history_lines, history_lines[0]]),
        ("_early.csv", "", 4, [make_csv_line(), make_csv_line(vendorid=1), "short"]),
        (".spät.csv", "", 21, [HEADER]),
        (
            "reversed.csv",
            None,
            5,
            [
                "\ufeff" + reversed_header,
                ",".join(reversed(make_csv_line().split(","))),
                "1,2",
            ],
        ),
        (
            "narrow.csv",
            None,
            22,
            [
                "total_amount,vendorid,VendorID,note",
                "9.5,1,2,x",
                "9.5,1,2",
                make_csv_line(),
            ],
        ),
        (
            "semicolons.csv",
            "x/y=z",
            6,
            [HEADER.replace(",", ";"), make_csv_line().replace(",", ";")],
        ),
        ("at_the_limit.csv", "b", 15, [HEADER, *[make_csv_line()] * 19, "torn"]),
        ("withdrawn.csv", "c", 7, [HEADER, make_csv_line(vendorid=3)]),
        ("empty.csv", "c", 23, []),
        ("packed.csv.gz", "b", 24, [HEADER, *dirty_lines]),
        ("upper.CSV", "b", 25, [HEADER, make_csv_line()]),
    ]
    files, lines = [], []
    for file_id, (name, batch_key, day, file_lines) in enumerate(file_specs):
        arrived_at = datetime(2024, 5, day)
        crlf = day % 2 == 0
        files.append(
            {
                "file_id": file_id,
                "file_name": name,
                "batch_key": batch_key,
                "arrived_at": arrived_at,
                "crlf": crlf,
            }
        )
        lines += [
            {"file_id": file_id, "line_no": 1 + 100 * n, "line": text}
            for n, text in enumerate(file_lines)
        ]
    rng.shuffle(lines)
    return files, lines


def _generate_events() -> list[dict]:
    venues = [
        (10.0, 50.0),
        (10.0, 50.0),
        (None, None),
        (0.0, 0.0),
        (math.nan, 50.0),
        (200.0, 50.0),
        (10.0, None),
    ]
    durations = [
        timedelta(hours=1),
        timedelta(days=20),
        timedelta(0),
        timedelta(hours=-1),
        None,
    ]
    cases = [
        (start, duration, venue)
        for start in BASE_TIMESTAMPS
        for duration in durations
        for venue in venues
    ]
    return [
        {
            "event_id": event_id,
            "event_name": "Show",
            "event_kind": "concert" if event_id % 2 else None,
            "starts_at": start,
            "ends_at": None if duration is None else start + duration,
            "longitude": longitude,
            "latitude": latitude,
        }
        for event_id, (start, duration, (longitude, latitude)) in enumerate(cases)
    ]


def _generate_zones() -> list[dict]:
    """Generate polygons with vertices on the trips' coordinate grid, so many points fall exactly on a boundary."""
    polygons = [
        [],
        [(0, 0), (5, 5)],
        [(0, 0), (5, 0), (math.nan, 5)],
        [(0, 0), (2, 2), (2, 0), (0, 2)],
        [(0, 0), (4, 0), (4, 4), (3, 4), (3, 1), (1, 1), (1, 4), (0, 4)],
        [(5, 0), (5, 1), (5, 2)],
        [(2, 3), (4, 5), (0, 5), (0, 5)],
    ]
    outlines = [
        [{"longitude": 10 + x / 256, "latitude": 50 + y / 256} for x, y in polygon]
        for polygon in polygons
    ]
    invalid_outlines = [
        [None, *outlines[4]],
        [{"longitude": None, "latitude": 50.0}, *outlines[4]],
    ]
    return [
        {"zone_id": n, "zone_name": "Zone", "outline": outline}
        for n, outline in enumerate(invalid_outlines + outlines, -2)
    ]
