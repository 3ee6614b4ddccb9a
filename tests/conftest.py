import os
import tempfile

import pytest

from airshed.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airshed-tests-")
    session = build_session("local[4]", shuffle_partitions=8, conf={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
