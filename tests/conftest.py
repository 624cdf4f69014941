import os
import tempfile
import time
from pathlib import Path

import pytest

from voxlake.session import build_session


# Python-side datetimes of collected rows are read in UTC, like the jobs.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="voxlake-test-")
    session = build_session("local[4]", app_name="voxlake-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{Path(data_root)}/odd"
