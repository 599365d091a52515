"""Run scheduled loads safely, with a lock against concurrent runs and one retry by default."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from time import sleep

from pyspark.sql import SparkSession

from fareline.filesystem import FileSystem, escape_glob
from fareline.plans.load import LoadReport, TripLoad
from fareline.session import make_unique_name
from fareline.sources.stored_trips import DAILY_RUN_PREFIX

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)
LOCK_LEASE = timedelta(minutes=4)


class RunInProgressError(RuntimeError):
    """Another run is writing to the same output."""


def run_daily_load(
    load: TripLoad, day: date, retries: int = 1, retry_delay: timedelta = RETRY_DELAY
) -> LoadReport:
    """Run ``load`` with a run ID derived from ``day``.

    Each daily run rereads all files and appends them. A retry, or a second invocation for the same day, resumes that
    day's run instead.
    """
    run_id = f"{DAILY_RUN_PREFIX}{day.isoformat()}"
    with exclusive_run(load.spark, f"{load.output}/_running"):
        for _ in range(retries):
            try:
                return load.run(run_id)
            except Exception as error:
                log.warning(
                    "Run %s failed and is retried in %s: %r", run_id, retry_delay, error
                )
                sleep(retry_delay.total_seconds())
        return load.run(run_id)


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease: timedelta = LOCK_LEASE
) -> Iterator[None]:
    """Hold an exclusive lock on ``folder``, raising :class:`RunInProgressError` if another run holds it.

    A run writes its lock file before checking for others, so two runs can never both proceed, even on stores without
    an atomic create. A heartbeat thread renews the lock; the lock of a killed run expires after ``lease``.
    """
    fs = FileSystem(spark)
    lock_name = make_unique_name("run")
    stop_event = threading.Event()
    lock_path = f"{folder}/{lock_name}"

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / 8):
            fs.touch(lock_path)

    fs.touch(lock_path)
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        lock_files = {
            entry.name: entry for entry in fs.glob(f"{escape_glob(folder)}/*")
        }
        expiry_cutoff_ms = lock_files.pop(lock_name).modified_ms - lease / timedelta(
            milliseconds=1
        )
        conflicting_locks = [
            entry.path
            for entry in lock_files.values()
            if entry.modified_ms > expiry_cutoff_ms
        ]
        if conflicting_locks:
            raise RunInProgressError(f"Another run holds {conflicting_locks[0]}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs.remove(lock_path)
