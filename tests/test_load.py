import dataclasses
import gzip
import json
import os
import time
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from fareline.operators.column_types import MisfitError
from fareline.operators.labels import build_default_labels
from fareline.plans import daily, dashboard
from fareline.plans.load import TripLoad
from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    PICKUP_TEXT_COLUMN,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from fareline.session import make_unique_name
from fareline.sinks.catalog_table import CatalogTable
from fareline.sources.text_files import NoRawFilesError
from tests.builders import make_csv_line, rows, values, write_csv

RUN_DATE = date(2024, 5, 1)


@pytest.fixture
def load(spark, tmp_path) -> TripLoad:
    write_csv(tmp_path / "in/a.csv", [make_csv_line(), make_csv_line(), "torn"])
    write_csv(
        tmp_path / "in/b.csv",
        [make_csv_line(dropoff="unknown", payment_type=2), ""],
        end="\r\n",
    )
    return TripLoad(
        spark, f"{tmp_path}/in/*.csv", f"{tmp_path}/out", make_unique_name("trips")
    )


def counts(load: TripLoad) -> list[int]:
    return [
        output.count()
        for output in (load.dataset(), load.table.read(), load.dump(), load.rejects())
    ]


def test_run_writes_all_outputs(load, tmp_path):
    assert load.run("first") == ("first", 2, 3, 2)
    assert rows(load.dump()) == rows(load.dataset())
    other_columns = [name for name in TRIP_COLUMNS if name != PICKUP_TEXT_COLUMN]
    assert rows(load.table.read(), *other_columns) == rows(
        load.dataset(), *other_columns
    )
    dtypes = dict(load.table.read().dtypes)
    assert (dtypes[PICKUP_TEXT_COLUMN], dtypes[DROPOFF_TEXT_COLUMN]) == (
        "timestamp_ntz",
        "string",
    )
    assert rows(load.rejects()) == [
        ("a.csv", 4, "torn", 1, "too_few_fields"),
        ("b.csv", 3, "", 0, "too_few_fields"),
    ]

    footer = pq.read_metadata(next(tmp_path.glob("out/trips/*.parquet")))
    assert footer.schema.names == list(TRIP_COLUMNS)
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_dump_is_gzipped_json_smaller_than_raw_files(load, tmp_path):
    write_csv(
        tmp_path / "in/c.csv",
        [make_csv_line(trip_distance=n / 100) for n in range(2000)],
    )
    load.run()
    parts = [part.read_bytes() for part in tmp_path.glob("out/dump/part-*")]
    assert sum(map(len, parts)) < (tmp_path / "in/c.csv").stat().st_size
    records = [
        json.loads(line)
        for part in parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert [tuple(record) for record in records] == [TRIP_COLUMNS] * 2003


def test_rerun_appends_to_table_and_overwrites_other_outputs_after_restart(spark, load):
    load.run()
    spark.sql(f"DROP TABLE {load.table_name}")
    load.run()
    assert counts(load) == [3, 6, 3, 2]


def test_existing_table_keeps_its_schema(spark, load):
    CatalogTable(spark, load.table_name, load.table.location).create_if_missing(
        TRIP_SCHEMA
    )
    load.run()
    assert load.table.read().schema == TRIP_SCHEMA
    assert rows(load.table.read()) == rows(load.dataset())


def test_nothing_is_written_without_raw_files(spark, tmp_path):
    with pytest.raises(NoRawFilesError):
        TripLoad(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", "never_created").run()
    assert not list(tmp_path.iterdir())
    assert not spark.catalog.tableExists("never_created")


def test_schema_mismatch_leaves_outputs_unchanged(load, tmp_path):
    load.run()
    write_csv(tmp_path / "in/c.csv", [make_csv_line(pickup="soon"), "torn"])
    with pytest.raises(MisfitError):
        load.run()
    assert counts(load) == [3, 3, 3, 2]


def test_failure_during_write_leaves_outputs_unchanged(load, tmp_path):
    load.run()
    # The gzip file is deliberately truncated.
    (tmp_path / "in/c.csv.gz").write_bytes(
        gzip.compress(f"{make_csv_line()}\n".encode() * 9)[:-20]
    )
    with pytest.raises(Exception, match="c.csv.gz"):
        dataclasses.replace(load, pattern=f"{tmp_path}/in/*").run()
    assert counts(load) == [3, 3, 3, 2]


@pytest.mark.parametrize(
    "step", ["write_dataset_and_rejects", "append_to_table", "write_dump"]
)
@pytest.mark.parametrize("finishes_step", [False, True])
def test_retry_is_idempotent(load, monkeypatch, step, finishes_step):
    original_step = getattr(TripLoad, step)
    sleep_calls = []

    def fail_once(*args):
        monkeypatch.setattr(TripLoad, step, original_step)
        if finishes_step:
            original_step(*args)
        raise InterruptedError

    monkeypatch.setattr(TripLoad, step, fail_once)
    monkeypatch.setattr(daily, "sleep", sleep_calls.append)
    assert daily.run_daily_load(load, RUN_DATE)[1:] == (2, 3, 2)
    assert counts(load) == [3, 3, 3, 2]
    assert sleep_calls == [300]


def test_failed_run_is_retried_only_once(load, monkeypatch):
    attempts = []

    def always_fail(_, run_id):
        attempts.append(run_id)
        raise InterruptedError

    monkeypatch.setattr(TripLoad, "run", always_fail)
    with pytest.raises(InterruptedError):
        daily.run_daily_load(load, RUN_DATE, retry_delay=timedelta(0))
    assert attempts == ["daily_2024-05-01"] * 2


def test_daily_load_appends_once_per_run_date(load):
    for run_date in (RUN_DATE, RUN_DATE, RUN_DATE + timedelta(1)):
        daily.run_daily_load(load, run_date)
    assert (
        values(load.table.read(), "run_id")
        == ["daily_2024-05-01"] * 3 + ["daily_2024-05-02"] * 3
    )


def test_lock_blocks_concurrent_runs_and_ignores_stale_locks(spark, tmp_path):
    with daily.exclusive_run(spark, str(tmp_path)):
        with pytest.raises(daily.RunInProgressError), daily.exclusive_run(
            spark, str(tmp_path)
        ):
            pass
    assert not list(tmp_path.iterdir())

    stale_lock = tmp_path / "abandoned"
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with daily.exclusive_run(spark, str(tmp_path)):
        assert stale_lock.exists()


def test_active_run_holds_lock_beyond_lease_duration(spark, tmp_path):
    lease = timedelta(seconds=2)
    with daily.exclusive_run(spark, str(tmp_path), lease):
        time.sleep(1.5 * lease.total_seconds())
        with pytest.raises(daily.RunInProgressError), daily.exclusive_run(
            spark, str(tmp_path), lease
        ):
            pass


def test_charts_are_built_from_table_with_inferred_schema(spark, load, tmp_path):
    charts = dashboard.load_and_refresh(
        load, build_default_labels(spark), f"{tmp_path}/charts"
    )
    assert rows(dashboard.union_charts(charts)) == [
        ("day", "2024-01-05", None, 3, 60.0),
        ("hour", "18", None, 3, 60.0),
        ("payment", "1", "Credit Card", 2, 40.0),
        ("payment", "2", "Cash", 1, 20.0),
    ]
