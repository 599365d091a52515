"""Tests for the jobs that load and maintain stored tables."""

import itertools
import math
from datetime import date, datetime

import pytest

from fareline.operators.labels import build_default_labels
from fareline.plans import batches, dashboard, history, intake
from fareline.quality.validation import publish_valid_trips
from fareline.schema import HISTORY_SCHEMA, PICKUP_TEXT_COLUMN, TRIP_COLUMNS
from fareline.session import make_unique_name
from fareline.sinks.catalog_table import CatalogTable
from tests.builders import (
    HEADER,
    make_landing,
    make_csv_line,
    list_parquet_files,
    rows,
    trip,
    make_trips_df,
    values,
)


def make_catalog_table(spark, tmp_path) -> CatalogTable:
    return CatalogTable(spark, make_unique_name("trips"), f"{tmp_path}/table")


def test_deduplication_scales_partition_count_with_table_size(
    spark, tmp_path, set_conf
):
    source_table = make_catalog_table(spark, tmp_path)
    deduplicated_table = make_catalog_table(spark, tmp_path / "repaired")
    source_table.create_if_missing(HISTORY_SCHEMA)
    source_table.append(
        make_trips_df(spark, [trip(vendorid=n) for n in range(1000)] * 2)
    )
    set_conf("spark.sql.shuffle.partitions", 1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)

    history.deduplicate_table(source_table.name, deduplicated_table, split_bytes=2048)
    assert rows(deduplicated_table.read(), "vendorid", "copies") == [
        (n, 2) for n in range(1000)
    ]
    assert len(list_parquet_files(tmp_path / "repaired")) >= 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_merge_inserts_each_new_trip_once_and_is_idempotent(spark, tmp_path):
    table = make_catalog_table(spark, tmp_path)
    table.create_if_missing(HISTORY_SCHEMA)
    table.append(
        make_trips_df(
            spark, [trip("bad", vendorid=None, extra=math.nan, mta_tax=0.0)] * 2
        )
    )
    existing_line = make_csv_line(pickup="bad", vendorid="", extra="-nan", mta_tax="-0")
    new_line = make_csv_line(vendorid=9)
    landing = make_landing(
        spark,
        {
            1: (None, 9, [HEADER, existing_line, new_line, new_line]),
            2: (None, 4, [HEADER, new_line, "torn"]),
        },
    )
    for _ in range(2):
        history.merge_load(table, landing, str(tmp_path))
        assert rows(table.read(), "vendorid", "load_date") == [
            (9, date(2024, 5, 4)),
            *[(None, date(2024, 1, 6))] * 2,
        ]
    assert values(spark.read.parquet(f"{tmp_path}/rejects"), "line") == ["torn"]


def test_late_trips_append_to_their_partition_without_rewriting_existing_files(
    spark, tmp_path
):
    history.append_by_day(
        make_trips_df(spark, [trip(), trip("2024-01-06 10:00:00")]), str(tmp_path)
    )
    files_before = list_parquet_files(tmp_path)
    stored_df = history.append_by_day(
        make_trips_df(spark, [trip(), trip("bad")]), str(tmp_path)
    )
    files_after = list_parquet_files(tmp_path)
    assert files_before.items() <= files_after.items()
    assert "pickup_date=2024-01-06" not in {
        path.parent.name for path in files_after.keys() - files_before.keys()
    }
    assert values(stored_df, "pickup_date") == [
        date(2024, 1, 5),
        date(2024, 1, 5),
        date(2024, 1, 6),
        None,
    ]


def test_date_filter_prunes_partitions(spark, tmp_path):
    history.append_by_day(
        make_trips_df(spark, [trip(), trip("2024-02-01 10:00:00")]), str(tmp_path)
    )
    # Corrupt the excluded partition's file so that the query fails if it is scanned.
    next(tmp_path.glob("pickup_date=2024-02-01/*.parquet")).write_bytes(b"not parquet")
    assert (
        len(
            history.read_by_day(spark, str(tmp_path))
            .filter("pickup_date < '2024-02-01'")
            .collect()
        )
        == 1
    )


def test_upsert_keeps_latest_file_per_batch_regardless_of_load_order(spark, tmp_path):
    single_trip_lines = [HEADER, make_csv_line()]
    loads = [
        {
            1: ("a", 1, single_trip_lines),
            2: ("b", 1, single_trip_lines),
            3: (None, 1, single_trip_lines),
            9: ("c", 5, single_trip_lines),
        },
        {
            4: ("a", 2, [HEADER, make_csv_line(), make_csv_line()]),
            5: ("b", 3, [HEADER]),
            6: (None, 2, single_trip_lines),
        },
        {7: ("b", 2, single_trip_lines), 8: ("c", 5, single_trip_lines)},
    ]
    for i, load_order in enumerate(
        itertools.islice(itertools.permutations(loads), 0, None, 2)
    ):
        for files in load_order:
            batches.upsert_batches(make_landing(spark, files), f"{tmp_path}/{i}")
        assert values(batches.read_batches(spark, f"{tmp_path}/{i}"), "file_id") == [
            3,
            4,
            4,
            6,
            9,
        ]

    files_before = list_parquet_files(tmp_path)
    batches.upsert_batches(make_landing(spark, loads[1]), f"{tmp_path}/0")
    assert list_parquet_files(tmp_path) == files_before


def test_one_schema_mismatch_rejects_entire_file(spark, tmp_path):
    table = make_catalog_table(spark, tmp_path)
    intake.create_typed_table(
        table, make_trips_df(spark, [trip(dropoff="text")]).select(*TRIP_COLUMNS)
    )
    files = {
        1: (
            None,
            1,
            [HEADER, make_csv_line(pickup=""), make_csv_line(dropoff="more text")],
        ),
        2: (
            None,
            1,
            [HEADER, make_csv_line(), make_csv_line(pickup="01/15/2024 19:05")],
        ),
        3: (None, 1, []),
    }
    file_results_df = intake.append_compatible_files(
        table, make_landing(spark, files), str(tmp_path)
    )
    assert rows(file_results_df) == [
        ("1.csv", 2, 0, True, 2),
        ("2.csv", 2, 1, False, 0),
        ("3.csv", 0, 0, True, 0),
    ]
    assert values(table.read(), PICKUP_TEXT_COLUMN) == [
        datetime(2024, 1, 5, 18, 5)
    ] * 2 + [None]


def test_load_by_headers_accounts_for_every_file_and_line(spark, tmp_path):
    files = {
        1: (None, 1, ["Total_Amount, vendorid,note", "9.5,1,x", "9.5,1"]),
        2: (None, 1, [make_csv_line(), make_csv_line()]),
    }
    result = intake.load_by_headers(make_landing(spark, files), str(tmp_path))
    assert rows(
        result.trips, "line_no", "vendorid", "total_amount", PICKUP_TEXT_COLUMN
    ) == [(2, 1, 9.5, None)]
    assert rows(result.rejects) == [(1, 3, "9.5,1", 2, "too_few_fields")]
    assert rows(result.unusable_files) == [(2, "2.csv")]


def test_quality_gate_records_rejected_files(spark, tmp_path):
    files = {
        1: (None, 1, [HEADER, *[make_csv_line()] * 19, ""]),
        2: (None, 1, [HEADER, *[make_csv_line()] * 18, ""]),
    }
    intake.load_with_quality_gate(make_landing(spark, files), str(tmp_path))
    assert values(spark.read.parquet(f"{tmp_path}/trips"), "file_id") == [1] * 19
    assert values(
        spark.read.parquet(f"{tmp_path}/verdicts").filter("NOT passed"), "file_name"
    ) == ["2.csv"]


def test_each_trip_is_published_or_quarantined(spark, tmp_path):
    trips = [
        trip(),
        trip(dropoff="2024-01-05 18:05:00", total_amount=-1.0),
        trip("", pickup_latitude=None),
    ]
    published_df, quarantined_df = publish_valid_trips(
        make_trips_df(spark, trips), str(tmp_path)
    )
    assert values(published_df, PICKUP_TEXT_COLUMN) == [datetime(2024, 1, 5, 18, 5)]
    assert values(quarantined_df, "faults") == [
        ["bad_duration", "bad_total"],
        ["bad_time", "bad_point"],
    ]


@pytest.mark.parametrize(
    "last_output", ["quarantine", "hour", "unusable_files", "trips"]
)
def test_job_publishes_nothing_if_last_output_fails(spark, tmp_path, last_output):
    trips_df = make_trips_df(spark, [trip()])
    landing = make_landing(spark, {1: (None, 1, [HEADER, make_csv_line()])})
    job = {
        "quarantine": lambda output_dir: publish_valid_trips(trips_df, output_dir),
        "hour": lambda output_dir: dashboard.refresh_dashboard(
            trips_df, build_default_labels(spark), output_dir
        ),
        "unusable_files": lambda output_dir: intake.load_by_headers(
            landing, output_dir
        ),
        "trips": lambda output_dir: intake.load_with_quality_gate(landing, output_dir),
    }[last_output]
    (tmp_path / last_output).write_text("in the way")
    with pytest.raises(FileExistsError):
        job(str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"_spare", last_output}


def test_summary_merge_is_idempotent_and_charts_are_overwritten(spark, tmp_path):
    summary_table = dashboard.get_summary_table(spark, f"{tmp_path}/summary")
    trips_df = make_trips_df(spark, [trip(), trip("bad")])
    for load_id, is_new, expected_trips in (
        ("monday", True, 2),
        ("tuesday", True, 4),
        ("monday", False, 4),
    ):
        assert (
            dashboard.merge_load_into_summary(summary_table, load_id, trips_df)
            == is_new
        )
        charts = dashboard.publish_charts(
            summary_table.read(), build_default_labels(spark), f"{tmp_path}/charts"
        )
        assert rows(charts["payment"], "trips", "revenue") == [
            (expected_trips, 20.0 * expected_trips)
        ]
        assert values(charts["day"], "trips") == [expected_trips // 2]
