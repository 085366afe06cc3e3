import os
import tempfile
from pathlib import Path

import pytest

from meterloom.session import build_session
from tests.awkward import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="meterloom-tests-"))


@pytest.fixture
def folder(scratch) -> Path:
    """Create an empty temporary directory for one test."""
    return Path(tempfile.mkdtemp(dir=scratch))


@pytest.fixture(scope="session")
def spark(scratch):
    settings = {
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    return build_session("tests", local_cores=4, settings=settings)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, scratch) -> str:
    return write_edge_case_tables(scratch / "awkward")


@pytest.fixture(scope="session")
def empty_dir(spark, scratch) -> str:
    return write_tables(scratch / "empty")
