"""The full load: raw CSV files to a Parquet dataset, a table, a debug dump and a quarantine."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareline.filesystem import FileSystem
from fareline.operators import cleaning, column_types
from fareline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareline.session import run_concurrently, make_unique_name
from fareline.sinks import datasets
from fareline.sinks.catalog_table import CatalogTable
from fareline.sources.stored_trips import RUN_ID
from fareline.sources.text_files import RawFiles

log = logging.getLogger(__name__)

REJECTS_SCHEMA = f"file_name string, line_no bigint, {cleaning.REJECT_COLUMNS}"


class LoadReport(NamedTuple):
    """File and row counts for one run."""

    run_id: str
    files: int
    good_rows: int
    bad_rows: int


@dataclass(frozen=True)
class TripLoad:
    """Loads every file that matches ``pattern``.

    Each run overwrites ``trips``, ``rejects`` and ``dump`` in the ``output`` directory and appends its records to the
    table, so a second run over the same files duplicates rows only in the table. The table is partitioned by run and
    stored in ``<output>/tables/<table_name>`` unless ``table_location`` is set.

    Lines are parsed once: the table and the dump are written from the Parquet dataset, which is far smaller than a
    cache of the raw text and survives executor loss. The dump repeats the column names in every record, so it is
    gzipped; read it with ``zcat`` or ``zgrep``.

    With ``detect_types``, a new table stores a datetime column as timestamps if all its values are valid. Later records
    that do not match the column's type fail validation before any output changes.
    """

    spark: SparkSession
    pattern: str
    output: str
    table_name: str
    table_location: str | None = None
    detect_types: bool = True
    debug_dump: bool = True

    @property
    def table(self) -> CatalogTable:
        location = self.table_location or f"{self.output}/tables/{self.table_name}"
        return CatalogTable(self.spark, self.table_name, location, RUN_ID)

    def run(self, run_id: str | None = None) -> LoadReport:
        """Load the files. Pass the ``run_id`` of an interrupted run to resume it without duplicate writes."""
        run_id = run_id or make_unique_name("run")
        if not re.fullmatch(r"[\w-]+", run_id, re.ASCII):
            raise ValueError(
                f"A run id consists of letters, digits, '_' and '-', unlike {run_id!r}"
            )
        raw_files = RawFiles.matching(self.spark, self.pattern)
        fs = FileSystem(self.spark)

        def run_once(step_name: str, step: Callable[..., None], *args: object) -> None:
            # Completion markers are stored in the dataset, so overwriting it also resets the progress of earlier runs.
            marker_path = f"{self.output}/trips/_DONE-{step_name}-{run_id}"
            if not fs.exists(marker_path):
                step(*args)
                fs.touch(marker_path)

        run_once("trips", self.write_dataset_and_rejects, raw_files)
        write_steps = [lambda: run_once("table", self.append_to_table, run_id)]
        if self.debug_dump:
            write_steps.append(lambda: run_once("dump", self.write_dump))
        good_rows, bad_rows, *_ = run_concurrently(
            self.spark, self.dataset().count, self.rejects().count, *write_steps
        )

        report = LoadReport(run_id, len(raw_files.paths), good_rows, bad_rows)
        log.log(
            logging.WARNING if report.bad_rows else logging.INFO,
            "%s; rejects are in %s",
            report,
            self.output,
        )
        return report

    def write_dataset_and_rejects(self, raw_files: RawFiles) -> None:
        """Write the dataset and the rejects, unless the records fail validation against the table schema.

        Both use the same file listing, so together they account for every line. The second scan only counts fields,
        which is cheaper than caching the raw text.
        """
        lines = raw_files.data_lines()
        with datasets.Replacement(self.spark, self.output) as outputs:
            records, _ = run_concurrently(
                self.spark,
                lambda: outputs.parquet(
                    cleaning.clean_trips(lines).select(*TRIP_COLUMNS), "trips"
                ),
                lambda: outputs.parquet(
                    raw_files.numbered(cleaning.get_rejected_lines(lines)), "rejects"
                ),
            )
            if self.table.attach():
                column_types.validate_records(records, self.table.read().schema)

    def append_to_table(self, run_id: str) -> None:
        """Append the dataset to the table, creating the table if it does not exist."""
        table, records = self.table, self.dataset()
        if not table.attach():
            table.create_if_missing(
                column_types.detect_schema(records)
                if self.detect_types
                else TRIP_SCHEMA
            )
        table.append_load(
            column_types.conform_to_schema(records, table.read().schema), run_id
        )

    def write_dump(self) -> None:
        datasets.replace_json_lines(
            self.dataset(), self.output, "dump", compression="gzip"
        )

    def dataset(self) -> DataFrame:
        """Read the records from the latest run."""
        return datasets.read_parquet(self.spark, f"{self.output}/trips", TRIP_SCHEMA)

    def rejects(self) -> DataFrame:
        """Read the rejected lines from the latest run."""
        return datasets.read_parquet(
            self.spark, f"{self.output}/rejects", REJECTS_SCHEMA
        )

    def dump(self) -> DataFrame:
        """Read the debug dump from the latest run."""
        return datasets.read_json_lines(self.spark, f"{self.output}/dump", TRIP_SCHEMA)
