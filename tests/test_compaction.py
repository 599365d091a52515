import json
from datetime import date, datetime

import pytest

from fareline.cli import main
from fareline.plans.compaction import compact_by_month, describe_layout
from fareline.sinks.datasets import append_parquet
from tests.builders import list_parquet_files, rows, trip, make_trips_df


def test_repeated_compaction_preserves_rows_and_bounds_file_count_and_size(
    spark, tmp_path, capsys
):
    january_trips = [
        trip(datetime(2024, 1, 1 + n % 28), load_date=date(2024, 2, 1 + n % 5))
        for n in range(60)
    ]
    history_df = make_trips_df(
        spark, [*january_trips, *[trip(datetime(2024, 2, 1))] * 45, trip("bad")]
    )
    append_parquet(history_df, f"{tmp_path}/trips", ["load_date"])

    compacted_df = compact_by_month(spark, str(tmp_path), "trips", rows_per_file=20)
    assert rows(compacted_df, *history_df.columns) == rows(history_df)
    layout = describe_layout(compacted_df).orderBy("month_start").collect()
    assert [month[1:4] for month in layout] == [
        (1, 1, 20.0),
        (60, 5, 1200.0),
        (45, 1, 900.0),
    ]
    assert all(
        month.files <= 1 + month.n_rows / 10 and month.largest_file_rows <= 40
        for month in layout
    )

    main(["compact", f"--trips={tmp_path}/trips"])
    assert [
        json.loads(line)["files"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 1, 1]
    assert rows(spark.read.parquet(f"{tmp_path}/trips"), *history_df.columns) == rows(
        history_df
    )


def test_each_file_is_written_by_a_separate_task(spark, tmp_path):
    trips = [
        trip(datetime(2024, month, 1 + n % 28, n // 28))
        for month in range(1, 5)
        for n in range(150)
    ]
    append_parquet(make_trips_df(spark, trips), f"{tmp_path}/trips", ["load_date"])

    compacted_df = compact_by_month(spark, str(tmp_path), "trips", rows_per_file=50)
    assert [month.files for month in describe_layout(compacted_df).collect()] == [3] * 4
    assert (
        len(
            {
                file.name.split("-")[1]
                for file in tmp_path.glob("trips/*/part-*.parquet")
            }
        )
        == 12
    )


def test_failed_compaction_leaves_files_unchanged(spark, tmp_path):
    append_parquet(make_trips_df(spark, [trip()]), f"{tmp_path}/trips")
    # Add a corrupt Parquet file to force a failure.
    (tmp_path / "trips/part-99999.parquet").write_bytes(b"not a table")
    files_before = list_parquet_files(tmp_path / "trips")
    with pytest.raises(Exception, match="part-99999"):
        compact_by_month(spark, str(tmp_path), "trips")
    assert list_parquet_files(tmp_path / "trips") == files_before
