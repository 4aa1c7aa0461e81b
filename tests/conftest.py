"""Shared pytest fixtures for the Spark session and test archives."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from flagfall.session import build_session, setting

pytest.register_assert_rewrite("tests.compare", "tests.laws")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with a fractional-hour UTC offset, since no result may depend on the session time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = build_session("flagfall-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing, so that groups cross partition boundaries as they do on a cluster."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 7)


@pytest.fixture(scope="session")
def city_archive() -> str:
    """Return the path to a three-month trip archive, large enough to populate the gold tables and train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
