"""Builders for small test inputs. All trips and CSV lines are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    HISTORY_SCHEMA,
    PICKUP_TEXT_COLUMN,
    TRIP_COLUMNS,
)
from fareline.sources import tables
from fareline.sources.landing import Landing

HEADER = ",".join(TRIP_COLUMNS)

DEFAULT_TRIP = {
    "vendorid": 2,
    PICKUP_TEXT_COLUMN: "2024-01-05 18:05:00",
    DROPOFF_TEXT_COLUMN: "2024-01-05 18:17:00",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pickup_longitude": 10.005,
    "pickup_latitude": 50.005,
    "dropoff_longitude": 10.025,
    "dropoff_latitude": 50.015,
    "payment_type": 1,
    "fare_amount": 15.2,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 20.0,
    "load_date": date(2024, 1, 6),
}


def trip(
    pickup: str | datetime | None = None,
    dropoff: str | datetime | None = None,
    **overrides,
) -> dict:
    """Return the default trip record with the given columns overridden."""
    timestamps = {
        name: str(ts)
        for name, ts in ((PICKUP_TEXT_COLUMN, pickup), (DROPOFF_TEXT_COLUMN, dropoff))
        if ts is not None
    }
    return {**DEFAULT_TRIP, **timestamps, **overrides}


def make_cell_trip(
    start: datetime,
    minutes: float,
    origin: tuple[int, int],
    target: tuple[int, int],
    **overrides,
) -> dict:
    """Build a trip between the centres of two grid cells."""
    columns = (
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )
    coordinates = {
        column: (cell + 0.5) / 100 for column, cell in zip(columns, (*origin, *target))
    }
    return trip(start, start + timedelta(minutes=minutes), **coordinates, **overrides)


def make_csv_line(**overrides) -> str:
    """Format a :func:`trip` record as a CSV line."""
    record = trip(**overrides)
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in TRIP_COLUMNS
    )


def make_trips_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(trips), to_arrow_schema(HISTORY_SCHEMA))
    )


def make_text_df(
    spark: SparkSession, texts: Sequence[str], column: str = "text"
) -> DataFrame:
    return spark.createDataFrame(pa.table({column: pa.array(texts, pa.string())}))


def make_landing(
    spark: SparkSession, files: Mapping[int, tuple[str | None, int, Sequence[str]]]
) -> Landing:
    """Build a ``Landing`` from a mapping of ``file ID: (batch key, arrival day in May 2024, all lines)``."""
    file_rows = [
        (id_, f"{id_}.csv", key, datetime(2024, 5, day), False)
        for id_, (key, day, _) in files.items()
    ]
    line_rows = [
        (id_, line_no, text)
        for id_, (*_, lines) in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return Landing(
        spark.createDataFrame(file_rows, tables.LANDING_FILES_SCHEMA).coalesce(1),
        spark.createDataFrame(line_rows, tables.LANDING_LINES_SCHEMA).coalesce(1),
    )


def write_csv(
    path: Path, lines: Iterable[str], header: str | None = HEADER, end: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            text + end for text in ([] if header is None else [header]) + list(lines)
        ).encode()
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def list_parquet_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
