"""SparkSession helpers and the shared directory for checkpoints and intermediate data."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("fareline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fareline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a table or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage without creating the directory."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` and discard the optimizer's size estimate, for use in iterative algorithms.

    Spark estimates a join's size as the product of its input sizes. If the estimate carries over between iterations,
    its digit count doubles each time, until the number alone exhausts driver memory.
    """
    spark, jdf = df.sparkSession, checkpoint(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow, derived lookup table and hint a broadcast or sort-merge join based on its row count.

    Spark cannot estimate the size of an aggregate, and would shuffle the other side of the join before it is known.
    """
    checkpointed_df = checkpoint(df)
    return checkpointed_df.hint(
        "broadcast" if checkpointed_df.count() <= max_rows else "merge"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent actions concurrently to use otherwise idle cores, and return their results in order.

    Actions inherit the caller's job group and tags, and are cancelled with it. Errors are raised only after all
    actions have finished, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
