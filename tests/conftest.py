import os

import pytest
from pyspark.sql import SparkSession

from foldwise.operators.skew import BROADCAST_ROWS_CONF_KEY, GROUP_ROWS_CONF_KEY
from foldwise.workspace import settings
from tests.awkward_data import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session tuned for many small jobs. Its non-UTC time zone exposes time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("foldwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.broadcast.blockSize", "128k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory of small tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    thresholds = {
        GROUP_ROWS_CONF_KEY: 20,
        BROADCAST_ROWS_CONF_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, thresholds | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_route(request):
    """Run a test once with the default size thresholds and once with lowered ones."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
