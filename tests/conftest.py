"""Shared fixtures, including the Spark session and the datasets used to test the queries."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from firstsight.session import build_session
from firstsight.sources.files import Location
from firstsight.sources.store import Store
from tests import odd_tables
from tests.plain_tables import PlainTables

HAND_MADE = "hand-made"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{HAND_MADE},sf0.01",
        help=f"comma-separated folders under TEST_DATA_DIR to check queries on, or {HAND_MADE}",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a DST transition within the test data to expose any use of local time.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hand_made(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write(data_dir)
    return PlainTables(data_dir)


@pytest.fixture(scope="session")
def tables(request, hand_made):
    if request.param == HAND_MADE:
        return hand_made
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return PlainTables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that crashes a job just before or after it publishes a version."""

    @contextmanager
    def simulate_crash(when):
        original_rename = Location.rename_if_free

        def failing_rename(source, target):
            if when == "after publishing":
                original_rename(source, target)
            raise RuntimeError("the job was stopped")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patch.setattr(Location, "rename_if_free", failing_rename)
            yield

    return simulate_crash
