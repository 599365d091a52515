import threading
import time

import pytest

from fareline.session import run_concurrently


def test_actions_run_concurrently_preserve_result_order_and_inherit_local_properties(
    spark,
):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(n_rows: int) -> tuple[int, str]:
        barrier.wait()
        return spark.range(n_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: count_rows(3), lambda: count_rows(5)
        ) == [(3, "nightly"), (5, "nightly")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert run_concurrently(spark) == []


def test_error_is_raised_after_other_actions_finish(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.3)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished == ["slow"]
