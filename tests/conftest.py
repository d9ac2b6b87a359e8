import os

import pytest

from fleetgauge.session import build_session
from tests.support.odd_fleet import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset of 10,000 traces over 60 days, with drift starting at the cutover."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Edge-case rows for a small fleet (nulls, duplicates and unusual names), keyed by table name."""
    return generate_edge_case_tables([day for day in range(46) if day not in (7, 8)])


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def brief():
    """Edge-case rows like ``odd``, limited to a few scattered days so that stores are fast to write."""
    return generate_edge_case_tables([0, 1, 2, 14, 39, 40, 45])


@pytest.fixture(scope="session")
def brief_dir(brief, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("brief"), **brief)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with the reference tables (price list, roster, etc.) but no traffic data."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Output directory for a job."""
    return str(tmp_path / "out")
