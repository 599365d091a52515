import os
from collections.abc import Iterator
from contextlib import ExitStack

import hypothesis
import pytest
from hypothesis import HealthCheck
from pyspark.sql import SparkSession

from fareline.session import build_session, changed_settings
from tests import awkward_tables

# Disable timing checks: load from the Spark JVM can stall any individual Hypothesis example.
hypothesis.settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), emptied=("trip_records", "landing_lines")
    )
