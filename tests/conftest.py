import os
import tempfile
import time

import pytest

from shelfwise.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="shelfwise-test-ck-")
    session = build_session("local[4]", app_name="shelfwise-tests", shuffle_partitions=4,
                            checkpoint_dir=ck)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="shelfwise-test-")


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return data_dir("sf0.01")
