import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up

QUICK_JIT = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST, far from the data's own, to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # The remaining settings only reduce the startup overhead of thousands of small jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", QUICK_JIT)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """Write a small synthetic fleet dataset with injected effects and edge-case rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("fleet"), made_up.tables())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
