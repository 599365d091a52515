import json
from datetime import date
from types import SimpleNamespace

import pytest

from fareline import session
from fareline.cli import main
from fareline.streaming.charts import get_daily_chart_table, get_revenue_chart_table
from tests.builders import HEADER, make_csv_line, rows, trip, make_trips_df, write_csv


def test_end_to_end_from_raw_csv_to_charts(spark, tmp_path, capsys):
    write_csv(tmp_path / "in/a.csv", [make_csv_line(), "torn"])
    input_arg = f"--input={tmp_path}/in/*.csv"
    main(["check", input_arg])
    main(
        [
            "load",
            input_arg,
            f"--output={tmp_path}/out",
            "--table=cli_trips",
            "--run-id=first",
            "--no-dump",
        ]
    )
    main(
        [
            "daily",
            input_arg,
            f"--output={tmp_path}/out",
            "--table=cli_trips",
            "--day=2024-05-01",
        ]
    )
    check_result, load_result, daily_result = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert check_result["n_lines"] == 3
    assert load_result == {"run_id": "first", "files": 1, "good_rows": 1, "bad_rows": 1}
    assert daily_result == {**load_result, "run_id": "daily_2024-05-01"}

    main(
        [
            "dashboard",
            f"--trips={tmp_path}/out/tables/cli_trips",
            f"--output={tmp_path}/charts",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/charts/payment"), "payment_label", "revenue"
    ) == [("Credit Card", 40.0)]

    main(
        [
            "ingest",
            f"--folder={tmp_path}/in",
            f"--output={tmp_path}/new",
            f"--checkpoint={tmp_path}/seen",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/new/trips").count() == 1


def test_stream_and_repair_read_trip_history_by_path(spark, tmp_path):
    make_trips_df(spark, [trip(), trip()]).write.parquet(f"{tmp_path}/history")
    trips_arg = f"--trips={tmp_path}/history"
    main(
        [
            "stream",
            "revenue",
            trips_arg,
            f"--output={tmp_path}/chart",
            f"--checkpoint={tmp_path}/seen",
        ]
    )
    assert rows(get_revenue_chart_table(spark, f"{tmp_path}/chart").read()) == [
        (1, "Credit Card", 40.0, 2)
    ]
    main(["repair", trips_arg, f"--output={tmp_path}/repaired"])
    assert rows(spark.read.parquet(f"{tmp_path}/repaired"), "copies") == [(2,)]


def test_downstream_commands_read_loaded_table_by_name(spark, tmp_path):
    write_csv(
        tmp_path / "in/a.csv",
        [
            make_csv_line(),
            make_csv_line(pickup="2024-01-06 07:00:00.5", payment_type=2),
        ],
    )
    load_args = [
        f"--input={tmp_path}/in/*.csv",
        f"--output={tmp_path}/o ut",
        "--table=joined_up",
        "--no-dump",
    ]
    main(["load", *load_args, "--run-id=7"])
    main(["daily", *load_args, "--day=2024-01-06"])
    spark.sql("DROP TABLE joined_up")
    with pytest.raises(SystemExit, match="no table joined_up"):
        main(["dashboard", "--table=joined_up", f"--output={tmp_path}/charts"])

    main(
        [
            "dashboard",
            "--table=joined_up",
            f"--trips={tmp_path}/o ut/tables/joined_up",
            f"--output={tmp_path}/charts",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/charts/hour"), "pickup_hour", "trips"
    ) == [(7, 2), (18, 2)]
    main(["repair", "--table=joined_up", f"--output={tmp_path}/repaired"])
    assert (
        rows(spark.read.parquet(f"{tmp_path}/repaired"), "load_date", "copies")
        == [(date(2024, 1, 6), 2)] * 2
    )
    main(
        [
            "stream",
            "daily-trips",
            "--table=joined_up",
            f"--output={tmp_path}/live",
            f"--checkpoint={tmp_path}/seen",
        ]
    )
    assert rows(get_daily_chart_table(spark, f"{tmp_path}/live").read()) == [
        (date(2024, 1, 5), 2, 1),
        (date(2024, 1, 6), 2, 1),
    ]
    main(
        [
            "query",
            "rerun_inflation_by_day",
            "--table=joined_up",
            f"--output={tmp_path}/report",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/report"), "n_rows", "distinct_trips"
    ) == [(2, 1), (2, 1)]


def test_daily_load_accepts_dirty_batch_after_clean_batch(spark, tmp_path):
    daily_args = [
        "daily",
        f"--input={tmp_path}/in/*.csv",
        f"--output={tmp_path}/out",
        "--table=two_days",
        "--retry-delay=0",
    ]
    write_csv(tmp_path / "in/a.csv", [make_csv_line()])
    main([*daily_args, "--day=2024-05-01"])
    write_csv(tmp_path / "in/b.csv", [HEADER])
    main([*daily_args, "--day=2024-05-02"])
    assert spark.table("two_days").count() == 3


def test_archive_preserves_line_numbers_for_downstream_queries(spark, tmp_path):
    write_csv(tmp_path / "in/a.csv", [make_csv_line(), "torn"])
    main(["archive", f"--folder={tmp_path}/in", f"--output={tmp_path}/tables"])
    main(
        [
            "query",
            "reject_quarantine",
            f"--data={tmp_path}/tables",
            f"--output={tmp_path}/rejects",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/rejects"), "line_no", "line") == [
        (3, "torn")
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No file matches"):
        main(["check", f"--input={tmp_path}/*.csv"])


def test_lists_queries_and_prints_or_writes_results(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert "peak_pickup_hours" in capsys.readouterr().out
    main(["query", "revenue_by_payment_type", f"--data={tiny_dir}"])
    assert "Credit Card" in capsys.readouterr().out
    main(
        [
            "query",
            "peak_pickup_hours",
            f"--data={tiny_dir}",
            f"--output={tmp_path}/peaks",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/peaks").count() == 3


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
    assert session.make_work_path(configured_session, "job").startswith(
        "hdfs:///work/job_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_cluster_session({}))
