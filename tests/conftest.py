import os
import tempfile

import pytest

from credence.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="credence-test-")
    session = build_session(
        master="local[8]", app_name="credence-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g",
                    "spark.sql.warehouse.dir": folder + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
