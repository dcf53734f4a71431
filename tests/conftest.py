"""Shared fixtures for the Spark session, input data directory and empty lakes."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siltbed import Lake
from siltbed.operators.skew import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from siltbed.runtime import create_local_session

pytest.register_assert_rewrite("tests.support", "tests.queries.columns")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that has a UTC offset and DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
    }
    return SparkSession.getActiveSession() or create_local_session(settings=settings)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def splitting(spark):
    """Lower the skew thresholds so that even tiny inputs trigger hot key detection and splitting."""
    settings = {HOT_KEY_ROWS: "20", SMALL_INPUT_BYTES: "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    """Run a test both with and without the `splitting` fixture."""
    if request.param == "split keys":
        request.getfixturevalue("splitting")
