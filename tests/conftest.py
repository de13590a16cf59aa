import os

import pytest

from shelfmark.session import get_spark


@pytest.fixture(scope="session")
def spark():
    s = get_spark(
        "shelfmark-tests",
        master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
