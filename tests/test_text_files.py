import gzip
import re

import pytest

from fareline.plans.archive import archive_folder
from fareline.sources.text_files import (
    NoRawFilesError,
    measure_raw_files,
    read_data_lines,
    read_files_balanced,
)
from tests.builders import rows, values, write_csv


def test_only_first_physical_line_of_each_file_is_dropped(spark, tmp_path):
    write_csv(tmp_path / "plain.csv", ["a", "head", "", "a", "x\ry"], header="head")
    write_csv(tmp_path / "crlf (1) 5%+.csv", ["b", ""], header="head", end="\r\n")
    write_csv(tmp_path / "blank_first.csv", ["head"], header="")
    write_csv(tmp_path / "_hidden é.csv", ["c"], end="\r\n")
    write_csv(tmp_path / "z_10:30.csv", ["e"])
    write_csv(tmp_path / "header_only.csv", [])
    write_csv(tmp_path / "empty.csv", [], header=None)
    write_csv(tmp_path / "other.CSV", ["no"])
    (tmp_path / "unfinished.csv").write_bytes(b"head\nd")
    assert rows(read_data_lines(spark, f"{tmp_path}/*.csv")) == [
        ("_hidden é.csv", "c"),
        ("blank_first.csv", "head"),
        *[("crlf (1) 5%+.csv", line) for line in ("", "b")],
        *[("plain.csv", line) for line in ("", "a", "a", "head", "x\ry")],
        ("unfinished.csv", "d"),
        ("z_10:30.csv", "e"),
    ]


def test_result_is_independent_of_file_splits_arrow_batches_and_compression(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1500)
    set_conf("spark.sql.files.openCostInBytes", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lines = [f"line {i}" for i in range(700)]
    for subdir, line_ending in (("one", "\n"), ("two", "\r\n")):
        write_csv(tmp_path / subdir / "big.csv", lines, end=line_ending)
        write_csv(tmp_path / subdir / "small.csv", ["small"] * 6, end=line_ending)
    (tmp_path / "one/big.csv.gz").write_bytes(
        gzip.compress((tmp_path / "two/big.csv").read_bytes())
    )
    lines_df = read_data_lines(spark, f"{tmp_path}/*/*.{{csv,csv.gz}}")
    assert lines_df.rdd.getNumPartitions() > 5
    assert values(lines_df, "line") == sorted(lines * 3 + ["small"] * 12)


def test_large_gzip_file_is_repartitioned(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    lines = [f"line {i}" for i in range(2000)]
    (tmp_path / "big.csv.gz").write_bytes(
        gzip.compress("\n".join(["head", *lines]).encode())
    )
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 4000)
    lines_df = read_files_balanced(spark, [f"{tmp_path}/big.csv.gz"])
    assert lines_df.rdd.getNumPartitions() > 1
    assert values(lines_df, "line") == sorted(lines)


def test_read_tolerates_invalid_utf8(spark, tmp_path):
    # The invalid bytes are synthetic test data.
    (tmp_path / "broken.csv").write_bytes(b"head\n\xff\xfe,a\nb\n")
    assert read_data_lines(spark, f"{tmp_path}/*.csv").count() == 2


def test_measure_raw_files_returns_byte_and_line_counts(spark, tmp_path):
    write_csv(tmp_path / "a b+%.csv", ["é", ""], header="h", end="\r\n")
    write_csv(tmp_path / ".dot.csv", ["x"], header="h")
    write_csv(tmp_path / "empty.csv", [], header=None)
    assert rows(measure_raw_files(spark, f"{tmp_path}/*.csv")) == [
        (".dot.csv", 4, 2),
        ("a b+%.csv", 9, 3),
        ("empty.csv", 0, 0),
    ]


@pytest.mark.parametrize("read", [measure_raw_files, read_data_lines])
@pytest.mark.parametrize("pattern", ["*.csv", "missing/*.csv", "one.csv"])
def test_raises_when_no_files_match(spark, tmp_path, read, pattern):
    with pytest.raises(NoRawFilesError):
        read(spark, f"{tmp_path}/{pattern}")


def test_regular_files_are_read_in_jvm_regardless_of_later_config_changes(
    spark, tmp_path, set_conf, capsys
):
    for name in (
        "a.csv",
        "b.csv",
        "c.csv",
        "year=2023/archived.csv",
        "export.csv/part.csv",
    ):
        write_csv(tmp_path / name, [name])
    lines_df = read_data_lines(spark, f"{tmp_path}/*.csv")
    for conf_key, value in (
        ("openCostInBytes", 0),
        ("maxPartitionNum", 1),
        ("minPartitionNum", 1),
    ):
        set_conf(f"spark.sql.files.{conf_key}", value)
    assert values(lines_df, "line") == ["a.csv", "b.csv", "c.csv"]
    assert lines_df.sparkSession is spark
    lines_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_py4j_calls_during_planning_do_not_scale_with_file_count(
    spark, tmp_path, monkeypatch
):
    gateway_client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = gateway_client.send_command
    monkeypatch.setattr(
        gateway_client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )

    def count_planning_calls(n_files: int) -> int:
        for i in range(n_files):
            write_csv(tmp_path / f"{n_files}/{i}.csv", ["x"])
        commands.clear()
        read_data_lines(spark, f"{tmp_path}/{n_files}/*.csv")
        return sum(command.startswith("c\n") for command in commands)

    assert count_planning_calls(1) + 100 > count_planning_calls(3000) > 0


def test_archive_assigns_line_numbers_regardless_of_file_splits(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    lines = ["" if i % 7 == 3 else f"é\r{i}" for i in range(300)]
    line_endings = {
        "day1.csv": "\n",
        "day1 (1).csv": "\r\n",
        "_day2.txt": "\r\n",
        ".day:3": "\n",
    }
    for name, line_ending in line_endings.items():
        write_csv(
            tmp_path / "in" / name,
            lines[1:],
            header=f"\ufeff{lines[0]}",
            end=line_ending,
        )
    for name in ("day4.csv.gz", "_day5.gz"):
        (tmp_path / "in" / name).write_bytes(
            gzip.compress((tmp_path / "in/day1.csv").read_bytes())
        )
        line_endings[name] = "\n"
    (tmp_path / "in/_SUCCESS").touch()

    archive = archive_folder(spark, f"{tmp_path}/in", f"{tmp_path}/tables")
    expected = sorted(
        (name, line_no, line)
        for name in line_endings
        for line_no, line in enumerate(lines, start=1)
    )
    assert (
        rows(
            archive.lines.join(archive.files, "file_id"), "file_name", "line_no", "line"
        )
        == expected
    )
    assert dict(rows(archive.files, "file_name", "crlf")) == {"_SUCCESS": False} | {
        name: line_endings[name] != "\n" for name in line_endings
    }
    assert (
        archive.files.filter("batch_key = 'day1' AND arrived_at IS NOT NULL").count()
        == 2
    )
