"""Fixtures for the Spark session, test data directories, and config overrides that force large-data query plans."""

import os
from pathlib import Path

import pytest

from stratafill.session import PARTITION_BYTES, build_session, settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead on tables this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Set the hot-key threshold to 64 rows and treat every table as too large to broadcast or inline."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["plain", "split"])
def either_plan(request):
    """Run a test once with the default thresholds and once with the large-data config."""
    if request.param == "split":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["one folder", "partitions"])
def either_layout(spark, request):
    """Run a test once with the default storage layout and once with even small tables partitioned."""
    with settings(
        spark, {PARTITION_BYTES: 4000} if request.param == "partitions" else {}
    ):
        yield
