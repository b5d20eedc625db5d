"""Shared fixtures for the Spark session and test data archives."""

import os
import uuid

import pytest

from gustline.session import build_session
from gustline.storage.lake import Lake
from tests.awkward import awkward_tables
from tests.support import Archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset to catch time-zone-dependent results."""
    session = build_session(
        "gustline-tests",
        {
            # Allow one retry per task, as would be needed after losing an executor.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Let the many short-lived streaming queries in the tests share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_archive_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the archive sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def fleet_dir():
    """Return the path to an archive of realistic fleet data."""
    return get_archive_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path to a fleet archive with more nulls and duplicates, or None if it is not available."""
    return get_archive_path("odd") if os.path.isdir(get_archive_path("odd")) else None


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create an archive of ties, boundary values and malformed data, with two files per table."""
    archive = Archive(spark, tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward_tables().items():
        archive.add(name, rows[::2])
        archive.add(name, rows[1::2])
    return archive.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create an archive of empty tables."""
    archive = Archive(spark, tmp_path_factory.mktemp("empty"))
    for name in awkward_tables():
        archive.add(name, [])
    return archive.path


@pytest.fixture(params=["fleet", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the fleet, edge-case and empty archives."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive for the test to populate."""
    return Archive(spark, tmp_path / "archive")


@pytest.fixture
def lake(spark, tmp_path):
    """Yield an empty lake with an isolated database. Stop any active streaming queries on teardown."""
    yield Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")
    for query in spark.streams.active:
        query.stop()
    spark.catalog.setCurrentDatabase("default")
