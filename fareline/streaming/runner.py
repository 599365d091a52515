"""Helpers for configuring and starting streaming queries."""

import logging
import threading
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareline.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

# A streaming query captures the session config at startup. These two presets are tuned for small and large state.
# Each state store partition commits a file per micro-batch, no matter how few rows it holds.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

# RocksDB keeps state on disk rather than on the executors' heaps.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def claim_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Create the checkpoint directory, raising ``FileExistsError`` if it is new but the output already has data.

    Sinks detect replays by batch ID. A new checkpoint restarts the IDs at zero, so its batches would be skipped or
    would overwrite earlier ones.
    """
    fs = FileSystem(spark)
    if not fs.exists(checkpoint) and fs.glob(f"{escape_glob(output)}/[^._]*"):
        raise FileExistsError(
            f"{output} holds data that was not written with the checkpoint {checkpoint}"
        )
    fs.make_folder(checkpoint)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"1 minute"``), or uses ``availableNow`` if it is unset."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


def schedule_background_task(
    spark: SparkSession, query: StreamingQuery, interval: str, task: Callable[[], None]
) -> None:
    """Run ``task`` on a daemon thread every ``interval`` while the query is active, even when it is idle.

    Failures are logged and retried at the next interval, so the task must be idempotent.
    """
    interval_seconds = (
        spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        ).intervalMs()
        / 1000
    )

    def run_periodically() -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                task()
            except Exception:
                log.exception(
                    "A chore beside stream %s failed and is tried again in %s",
                    query.id,
                    interval,
                )
            time.sleep(interval_seconds)

    threading.Thread(target=run_periodically, daemon=True).start()
