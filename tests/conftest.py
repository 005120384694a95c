import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from traitmill import settings
from traitmill.session import session_builder


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        # Retry a failed task once, to mimic task retries on a cluster.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to catch dates that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so that small tables use the query plans meant for large ones."""
    limits = {settings.BROADCAST_BYTES: "0", settings.ROWS_PER_TASK: "40"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
