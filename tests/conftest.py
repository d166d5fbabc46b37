"""Shared fixtures: the Spark session and the datasets used to compare query results."""

import os
from pathlib import Path

import pytest

from starforge.session import build_session
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.jdbc import POSTGRES_VARIABLES
from tests.support import odd_tables

# `made-up`, `made-up-<seed>` and `empty` are generated; other datasets are read from TEST_DATA_DIR.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "made-up,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to verify that results don't depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("made-up"), odd_tables.build(seed=1)
    )


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, tmp_path_factory, made_up_dir):
    if request.param == "made-up":
        return made_up_dir
    if request.param.startswith("made-up-"):
        tables = odd_tables.build(seed=int(request.param.removeprefix("made-up-")))
        return odd_tables.write(tmp_path_factory.mktemp("made-up"), tables)
    if request.param == "empty":
        return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def realistic_dir():
    """Return the path of a dataset with enough games and clubs to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    """Unset the Postgres environment variables so tests never write to a developer's database."""
    for name in POSTGRES_VARIABLES:
        monkeypatch.delenv(name, raising=False)


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "ware house"))
