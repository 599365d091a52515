import math
import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from time import monotonic, sleep

import pytest

from fareline.operators.labels import build_default_labels
from fareline.reports.payments import revenue_by_payment_type
from fareline.schema import TRIP_COLUMNS
from fareline.sources.landing import Landing
from fareline.streaming import charts, ingest, live_demand
from tests.builders import (
    HEADER,
    make_landing,
    make_csv_line,
    make_cell_trip,
    rows,
    trip,
    make_trips_df,
    values,
    write_csv,
)
from tests.comparison import assert_same_rows


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    last_commit = max(
        checkpoint_dir.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in checkpoint_dir.glob(f"commits/*{last_commit.name}*"):
        path.unlink()


def run_stream_with_restarts(spark, tmp_path: Path, input_dfs, start_query) -> str:
    """Restart the streaming query for each input DataFrame, replay the last micro-batch and return the output path."""

    def run_query() -> None:
        stream_df = spark.readStream.schema(input_dfs[0].schema).parquet(
            f"{tmp_path}/feed"
        )
        start_query(
            stream_df, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    for input_df in input_dfs:
        input_df.write.parquet(f"{tmp_path}/feed", mode="append")
        run_query()
    remove_last_commit(tmp_path / "checkpoint")
    run_query()
    return f"{tmp_path}/output"


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    def run_ingest() -> list[str]:
        ingest.ingest_new_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return values(output.trips(), "file_name")

    output = ingest.IngestOutput.of_files(spark, f"{tmp_path}/out")
    write_csv(tmp_path / "in/notes.txt", [make_csv_line()])
    write_csv(tmp_path / "in/year=2023/archived.csv", [make_csv_line()])
    assert run_ingest() == []
    write_csv(tmp_path / "in/a.csv", [make_csv_line(), make_csv_line(), "torn"])
    assert run_ingest() == run_ingest() == ["a.csv"] * 2

    write_csv(tmp_path / "in/_b.csv", [make_csv_line()])
    write_csv(tmp_path / "in/a (1).csv", [make_csv_line()])
    write_csv(tmp_path / "in/b[1]{x}*.csv", [make_csv_line()])
    os.utime(tmp_path / "in/a (1).csv", (1, 1))
    expected_file_names = ["_b.csv", "a (1).csv", "a.csv", "a.csv", "b[1]{x}*.csv"]
    assert run_ingest() == expected_file_names
    remove_last_commit(tmp_path / "checkpoint")
    assert run_ingest() == expected_file_names
    write_csv(tmp_path / "in/empty.csv", [], header=None)
    assert run_ingest() == expected_file_names
    assert rows(output.rejects()) == [("a.csv", "torn", 1, "too_few_fields")]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for i in range(5):
        write_csv(tmp_path / f"in/{i}.csv", [make_csv_line(vendorid=i)])
    paths = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    ingest.ingest_new_files(spark, *paths, max_files_per_batch=2).awaitTermination()
    assert len(list(tmp_path.glob("out/trips/batch_id=*"))) == 3
    assert values(
        ingest.IngestOutput.of_files(spark, f"{tmp_path}/out").trips(), "vendorid"
    ) == list(range(5))


def test_new_checkpoint_cannot_overwrite_existing_batches(spark, tmp_path):
    write_csv(tmp_path / "in/a.csv", [make_csv_line()])
    ingest.ingest_new_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/first"
    ).awaitTermination()
    with pytest.raises(FileExistsError):
        ingest.ingest_new_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/second"
        )


def test_running_ingest_picks_up_new_files(spark, tmp_path):
    write_csv(tmp_path / "in/a.csv", [make_csv_line()])
    write_csv(tmp_path / "upload.tmp", [make_csv_line()])
    paths = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    query = ingest.ingest_new_files(spark, *paths, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "upload.tmp").rename(tmp_path / "in/b.csv")
        # Wait twice: the first call may return after a file listing that started before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        ingest.IngestOutput.of_files(spark, f"{tmp_path}/out").trips(), "file_name"
    ) == ["a.csv", "b.csv"]


def test_running_ingest_picks_up_hidden_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_csv(tmp_path / "upload.tmp", [make_csv_line()])
    query = ingest.ingest_new_files(
        spark,
        *(f"{tmp_path}/{name}" for name in ("in", "out", "seen")),
        every="1 second",
    )
    try:
        (tmp_path / "upload.tmp").rename(tmp_path / "in/_x.csv")
        deadline = monotonic() + 60
        while (
            not list(tmp_path.glob("out/_ingested/hidden_*")) and monotonic() < deadline
        ):
            sleep(0.1)
    finally:
        query.stop()
    assert values(
        ingest.IngestOutput.of_files(spark, f"{tmp_path}/out").trips(), "file_name"
    ) == ["_x.csv"]


def test_late_trip_rewrites_only_its_date_partition(spark, tmp_path):
    on_time_trips = [trip(datetime(2024, 1, day, 12)) for day in (3, 4, 5)]
    late_trips = [trip(datetime(2024, 1, 4, 9))]
    run_stream_with_restarts(
        spark,
        tmp_path,
        [make_trips_df(spark, on_time_trips), make_trips_df(spark, late_trips)],
        live_demand.track_sliding_demand,
    )
    assert [path.parent.name for path in tmp_path.glob("output/*/slot=1")] == [
        "period=2024-01-04"
    ]


def test_line_counts_reconcile_with_outputs(spark, tmp_path):
    landing = make_landing(
        spark,
        {
            1: (None, 1, [HEADER, make_csv_line(), "", make_csv_line()]),
            2: (None, 1, [make_csv_line(), "torn"]),
        },
    )

    def start_query(lines_df, output_path, checkpoint_path):
        return ingest.clean_line_stream(
            Landing(landing.files, lines_df), output_path, checkpoint_path
        )

    path = run_stream_with_restarts(
        spark,
        tmp_path,
        [landing.lines.filter("line_no > 2"), landing.lines.filter("line_no <= 2")],
        start_query,
    )
    output = ingest.IngestOutput.of_lines(spark, path)
    assert rows(ingest.get_line_counts_table(spark, path).read()) == [
        (1, 2, 1),
        (2, 0, 1),
    ]
    assert rows(output.trips(), "file_id", "line_no") == [(1, 2), (1, 4)]
    assert rows(output.rejects(), "file_id", "line_no") == [(1, 3), (2, 2)]


def test_deduplicates_trips_across_restarts(spark, tmp_path):
    first_df = make_trips_df(
        spark, [trip(extra=0.0), trip("bad", extra=math.nan), trip(extra=None)] * 2
    )
    second_df = make_trips_df(
        spark,
        [
            trip(extra=-0.0, load_date=date(2030, 1, 1)),
            trip("bad", extra=-math.nan),
            trip(),
        ],
    )
    path = run_stream_with_restarts(
        spark, tmp_path, [first_df, second_df], ingest.drop_repeated_trips
    )
    assert_same_rows(
        spark.read.parquet(path).collect(),
        first_df.union(second_df).select(*TRIP_COLUMNS).distinct().collect(),
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_revenue_chart_matches_batch_report(spark, tmp_path):
    labels = build_default_labels(spark)
    first_df = make_trips_df(
        spark,
        [trip(), trip(payment_type=None), trip(payment_type=9, total_amount=None)],
    )
    second_df = make_trips_df(spark, [trip(total_amount=-0.125), trip(payment_type=2)])
    path = run_stream_with_restarts(
        spark,
        tmp_path,
        [first_df, second_df],
        lambda trips_df, *paths: charts.track_revenue(trips_df, labels, *paths),
    )
    assert rows(charts.get_revenue_chart_table(spark, path).read()) == rows(
        revenue_by_payment_type(first_df.union(second_df), labels)
    )


def test_late_trips_update_earlier_daily_counts(spark, tmp_path):
    first_df = make_trips_df(spark, [trip(), trip("2024-06-01 10:00:00")])
    second_df = make_trips_df(spark, [trip(load_date=date(2024, 6, 2)), trip("bad")])
    path = run_stream_with_restarts(
        spark, tmp_path, [first_df, second_df], charts.track_daily_trips
    )
    assert rows(charts.get_daily_chart_table(spark, path).read()) == [
        (date(2024, 1, 5), 2, 1),
        (date(2024, 6, 1), 1, 0),
    ]


def test_each_pickup_is_counted_in_four_sliding_windows(spark, tmp_path):
    input_dfs = [
        make_trips_df(spark, [trip(time)])
        for time in ("2024-02-01 00:15:00", "2024-01-31 23:59:59.999999")
    ]
    counts_table = live_demand.get_window_counts_table(
        spark,
        run_stream_with_restarts(
            spark, tmp_path, input_dfs, live_demand.track_sliding_demand
        ),
    )
    window_starts = [
        datetime(2024, 1, 31, 23) + timedelta(minutes=15 * step) for step in range(6)
    ]
    assert rows(counts_table.read(), "window_start", "trips") == list(
        zip(window_starts, [1, 1, 2, 2, 1, 1])
    )


def test_busy_sessions_match_reference_sessionization(spark, tmp_path):
    rng = random.Random(3)
    base_time = datetime(2024, 1, 31, 22)
    pickups = [
        (
            cell,
            base_time
            + timedelta(minutes=5 * rng.randrange(48), microseconds=rng.randrange(2)),
        )
        for cell in range(1, 9)
        for _ in range(10 * cell)
    ]
    sessions = []
    for cell, time in sorted(pickups):
        if (
            sessions
            and sessions[-1][0] == cell
            and time - sessions[-1][3] <= timedelta(minutes=10)
        ):
            sessions[-1][3:] = time, sessions[-1][4] + 1
        else:
            sessions.append([cell, 0, time, time, 1])

    trips = [make_cell_trip(time, 5, (cell, 0), (0, 0)) for cell, time in pickups]
    input_dfs = [make_trips_df(spark, trips[offset::3]) for offset in range(3)]
    path = run_stream_with_restarts(
        spark, tmp_path, input_dfs, live_demand.track_busy_spells
    )
    assert rows(live_demand.read_busy_sessions(spark, path)) == [
        tuple(session) for session in sessions if session[4] >= 2
    ]
