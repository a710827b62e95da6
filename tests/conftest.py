import os
import tempfile

import pytest

from tablescope.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tablescope-tests-")
    s = build_session(
        "local[8]",
        "tablescope-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": work,
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setCheckpointDir(work)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")
