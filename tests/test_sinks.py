import json
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from fareline.schema import HISTORY_SCHEMA
from fareline.sinks import datasets
from fareline.sinks.catalog_table import CatalogTable
from fareline.sinks.summary_table import SummaryTable
from tests.builders import (
    list_parquet_files,
    rows,
    trip,
    make_trips_df,
    values,
    write_csv,
)

COUNTS_SCHEMA = "day date, trips bigint"
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def with_runtime_error(df):
    return df.filter(
        raise_error(concat(lit("stop"), col(df.columns[0]).cast("string"))).isNull()
    )


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    amounts = [None, math.nan, math.inf, -math.inf, -0.0, 0.1 + 0.2, 5e-324]
    flags = [None, "", "null", 'a"\\', "\r\x00\t", "😀", "NaN"]
    trips_df = make_trips_df(
        spark,
        [
            trip(extra=amount, store_and_fwd_flag=flag)
            for amount, flag in zip(amounts, flags)
        ],
    )
    round_trip_df = datasets.replace_json_lines(trips_df, str(tmp_path), "dump")
    assert sorted(map(repr, round_trip_df.collect())) == sorted(
        map(repr, trips_df.collect())
    )
    records = [
        json.loads(line)
        for part_file in tmp_path.glob("dump/*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert [list(record) for record in records] == [HISTORY_SCHEMA.names] * len(amounts)


def test_replace_does_not_overwrite_non_dataset_files(spark, tmp_path):
    write_csv(tmp_path / "trips/raw.csv", [])
    for name in ("trips", "trips/raw.csv"):
        with pytest.raises(FileExistsError):
            datasets.replace_parquet(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "trips/raw.csv").is_file()


def test_publish_parquet_is_atomic(spark, tmp_path):
    path = tmp_path / "table"
    with pytest.raises(Exception, match="stop"):
        datasets.publish_parquet(with_runtime_error(spark.range(5)), str(path))
    assert not path.exists()
    assert datasets.publish_parquet(spark.range(5), str(path)).count() == 5
    with pytest.raises(FileExistsError):
        datasets.publish_parquet(spark.range(9), str(path))


def test_table_dropped_from_catalog_keeps_data_and_schema(spark, tmp_path):
    table = CatalogTable(spark, "forgotten", str(tmp_path / "it's a table"))
    initial_df = spark.createDataFrame([(1, "a")], "number bigint, text string")
    assert table.create_if_missing(initial_df.schema)
    table.append(initial_df)
    spark.sql("DROP TABLE forgotten")

    assert not table.create_if_missing(HISTORY_SCHEMA)
    table.append(spark.createDataFrame([("b", 2)], "text string, number bigint"))
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_rerunning_load_overwrites_only_its_partition(spark, tmp_path):
    table = CatalogTable(spark, "by_run", str(tmp_path), load_column="run")
    table.create_if_missing(spark.range(1).schema)
    table.append_load(spark.range(2), "007")
    table.append_load(spark.range(5), "008")
    spark.sql("DROP TABLE by_run")

    assert table.attach()
    table.append_load(spark.range(1), "008")
    assert rows(table.read()) == [(0, "007"), (0, "008"), (1, "007")]


@pytest.mark.parametrize("way", ["load", "table", "dataset"])
def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path, way):
    table = CatalogTable(
        spark, f"after_kill_{way}", str(tmp_path), "run" if way == "load" else None
    )
    orphaned_task_dir = (
        tmp_path
        / "_temporary/0/task_202401010000_0001_m_000000"
        / ("run=a" if way == "load" else "")
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [0, 1]}), orphaned_task_dir / "part-00000-killed.parquet"
    )

    table.create_if_missing(spark.range(1).schema)
    if way == "dataset":
        datasets.append_parquet(spark.range(3), str(tmp_path))
    else:
        table.append_load(spark.range(3), "a")
    assert values(table.read(), "id") == [0, 1, 2]


def test_attach_preserves_layout_of_external_partitioned_dataset(spark, tmp_path):
    external_df = spark.createDataFrame(
        [(9.5, JANUARY, 1)], "total double, day date, vendor int"
    )
    external_df.write.partitionBy("day", "vendor").parquet(f"{tmp_path}/table")
    table = CatalogTable(spark, "partitioned_by_others", f"{tmp_path}/table")
    assert table.attach()
    table.append(external_df)
    assert rows(table.read()) == [(9.5, JANUARY, 1)] * 2


@pytest.mark.parametrize("day_of", [None, "day"])
def test_summary_applies_each_change_exactly_once_even_after_crash(
    spark, tmp_path, day_of
):
    def open_table() -> SummaryTable:
        return SummaryTable(spark, str(tmp_path), COUNTS_SCHEMA, day_of)

    counts_df = spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2)], COUNTS_SCHEMA)
    assert open_table().read().isEmpty()
    assert open_table().add("load/1 *", counts_df, ["day"])
    assert not open_table().add("load/1 *", counts_df, ["day"])

    # Simulate a crash between writing a version and committing it, which leaves no commit marker.
    assert open_table().add("1", counts_df, ["day"])
    (tmp_path / "_committed/2").unlink()
    assert rows(open_table().read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert open_table().add("1", counts_df, ["day"])
    assert open_table().add("nothing", counts_df.limit(0), ["day"])
    assert not open_table().add("load/1 *", counts_df, ["day"])
    assert rows(open_table().read()) == [(JANUARY, 2), (FEBRUARY, 4)]


def test_summary_upsert_rewrites_only_affected_partitions_and_bounds_file_count_across_restarts(
    spark, tmp_path
):
    def open_table() -> SummaryTable:
        return SummaryTable(spark, str(tmp_path), COUNTS_SCHEMA, "day")

    next_day = date(2024, 1, 6)
    open_table().replace(
        spark.createDataFrame([(JANUARY, 1), (next_day, 1)], COUNTS_SCHEMA)
    )
    untouched_files = list_parquet_files(tmp_path / f"period={JANUARY}")
    for trip_count in range(2, 22):
        previous_df = open_table().read()
        open_table().upsert(
            spark.sql(f"SELECT DATE '{next_day}' AS day, {trip_count}L AS trips"),
            ["day"],
        )
    assert (values(previous_df, "trips"), values(open_table().read(), "trips")) == (
        [1, 20],
        [1, 21],
    )
    assert untouched_files == list_parquet_files(tmp_path / f"period={JANUARY}")
    assert len(list_parquet_files(tmp_path)) == 1 + SummaryTable.SLOTS


@pytest.mark.parametrize(
    "replace", [datasets.replace_parquet, datasets.replace_json_lines]
)
def test_failed_overwrite_preserves_previous_data(spark, tmp_path, replace):
    for count in (3, 4, 5):
        stored_df = replace(spark.range(count), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stop"):
        replace(with_runtime_error(spark.range(9)), str(tmp_path), "numbers")
    assert stored_df.count() == 5
    assert replace(spark.range(6), str(tmp_path), "numbers").count() == 6
    assert [path.name for path in (tmp_path / "_spare").iterdir()] == ["numbers"]
