import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a shared local session in a daylight saving time zone to expose UTC assumptions."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), like=small_data)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    return awkward_tables.write_empty_tables(
        tmp_path_factory.mktemp("empty"), like=small_data
    )
