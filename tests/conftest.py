import os
from pathlib import Path

import pytest

from tallyhouse.runtime.session import create_local_session
from tallyhouse.streaming import Progress
from tallyhouse.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.building import Builder, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to catch any dependence on the session time zone.
    settings = {"spark.sql.session.timeZone": "America/New_York"}
    session = create_local_session(
        "tallyhouse tests", cores=4, memory="4g", settings=settings
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def build(spark, tmp_path) -> Builder:
    return Builder(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
