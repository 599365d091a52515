"""A persisted aggregate table with exactly-once updates.

Parquet cannot be updated in place, and double counting cannot be undone. Each period therefore has a small ring buffer
of slots, and a change writes every affected period to its next slot. It then records the current slots and commits by
creating a marker with its version number in ``_committed``. Readers never see a partial change, and the number of
copies of a period stays bounded regardless of how many changes and restarts occur.
"""

import bisect
import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by
from pyspark.sql.types import StructType

from fareline.filesystem import FileSystem, escape_glob
from fareline.session import cached
from fareline.sinks.datasets import replace_partitions

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_ALL_TIME_PERIOD = "all"


class _State(NamedTuple):
    """The version ``number`` and change ID of the latest commit, and the current slot of each period."""

    number: int
    change_id: str | None
    slots: dict[str, int]


class SummaryTable:
    """An aggregate table stored at ``path``. Supports only one writer at a time.

    If ``day_of`` names a non-null date or timestamp column, the table is partitioned by day and a change reads and
    rewrites only the affected days. Otherwise the whole table is a single period, which suits small tables.

    A DataFrame returned by :meth:`read` remains valid for the next ``SLOTS - 1`` commits.
    """

    SLOTS = 4

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_of: str | None = None
    ):
        self._spark = spark
        self._files = FileSystem(spark)
        self._path = self._files.qualify(path)
        self._schema = StructType.fromDDL(schema)
        self._day_of = day_of

    def read(self) -> DataFrame:
        """Return the latest committed snapshot."""
        state = self._state()
        return self._read(state, state.slots)

    def apply(self, change_id: str, changes_df: DataFrame, combine: CombineFn) -> bool:
        """Commit ``combine(existing_df, changes_df)``. Do nothing and return False if ``change_id`` is already applied.

        ``combine`` must return at least one row for every period in its input.
        """
        state = self._state()
        if change_id == state.change_id or self._files.exists(
            self._applied_marker(change_id)
        ):
            return False
        self._commit(state, change_id, changes_df, combine)
        return True

    def add(self, change_id: str, counts_df: DataFrame, keys: Sequence[str]) -> bool:
        """Add ``counts_df`` to the existing rows with matching ``keys``, once per ``change_id``."""
        sums = [
            F.sum(name).alias(name) for name in self._schema.names if name not in keys
        ]
        return self.apply(
            change_id,
            counts_df,
            lambda old_df, new_df: old_df.unionByName(new_df).groupBy(*keys).agg(*sums),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with matching ``keys``. Idempotent."""
        latest_values = [
            max_by(name, "is_new").alias(name)
            for name in self._schema.names
            if name not in keys
        ]

        def combine(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
            union_df = old_df.withColumn("is_new", lit(False)).unionByName(
                new_df.withColumn("is_new", lit(True))
            )
            return union_df.groupBy(*keys).agg(*latest_values)

        self._commit(self._state(), None, df, combine)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the periods present in ``df`` with its rows."""
        self._commit(self._state(), None, df, lambda _, new_df: new_df)

    def _commit(
        self,
        state: _State,
        change_id: str | None,
        changes_df: DataFrame,
        combine: CombineFn,
    ) -> None:
        with cached(changes_df):
            changed_periods = [
                period
                for (period,) in changes_df.select(self._period()).distinct().collect()
            ]
            next_slots = {
                period: (state.slots.get(period, -1) + 1) % self.SLOTS
                for period in changed_periods
            }
            if changed_periods:
                merged_df = combine(
                    self._read(state, changed_periods), changes_df
                ).select(*self._schema.names, self._period())
                slot = from_json(lit(json.dumps(next_slots)), "map<string, int>")[
                    col("period")
                ]
                replace_partitions(
                    merged_df.withColumn("slot", slot), self._path, ["period", "slot"]
                )
        if state.change_id is not None:
            self._files.touch(self._applied_marker(state.change_id))
        new_state = _State(state.number + 1, change_id, state.slots | next_slots)
        self._files.write_text(
            self._state_file(new_state.number), json.dumps(new_state._asdict())
        )
        self._files.touch(f"{self._path}/_committed/{new_state.number}")

    def _state(self) -> _State:
        """Load the latest committed state. Versions are consecutive, so a binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(f"{self._path}/_committed/{version}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _State(**json.loads(self._files.read_text(self._state_file(latest))))
            if latest
            else _State(0, None, {})
        )

    def _state_file(self, version: int) -> str:
        return f"{self._path}/_state/{version % self.SLOTS}.json"

    def _applied_marker(self, change_id: str) -> str:
        return f"{self._path}/_applied/id-{quote(change_id, safe='')}"

    def _period(self) -> Column:
        return (
            col(self._day_of).cast("date").cast("string")
            if self._day_of
            else lit(_ALL_TIME_PERIOD)
        ).alias("period")

    def _read(self, state: _State, periods: Collection[str]) -> DataFrame:
        partition_dirs = [
            f"period={period}/slot={state.slots[period]}"
            for period in periods
            if period in state.slots
        ]
        if not partition_dirs:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{escape_glob(self._path)}/{name}" for name in partition_dirs)
        )
