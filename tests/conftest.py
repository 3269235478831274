"""Shared fixtures, including the Spark session and the sample log directory."""

import os

import pytest
from pyspark.sql import SparkSession

from tallyflow.session import HOT_KEY_SETTING
from tallyflow.sources.scratch import scratch_scope
from tests.support import with_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master(f"local[{os.environ.get('TEST_CORES', '*')}]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", os.environ.get("TEST_CORES", "8"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a half-hour offset with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def sliced_keys(spark):
    """Treat any key with more than five rows as a hot key."""
    with with_settings(spark, {HOT_KEY_SETTING: 5}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    """Run a test with and without hot key splitting."""
    if request.param == "sliced keys":
        request.getfixturevalue("sliced_keys")
