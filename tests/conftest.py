import os
from pathlib import Path

import pytest

from sitemill.session import build_session
from sitemill.sources.tables import SCHEMAS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "sitemill tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap from 02:00 to 03:00 on 9 March 2025, coinciding with the handwritten test rows.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_data(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
