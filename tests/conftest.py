import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from reelkit.session import build_session
    scratch = tempfile.mkdtemp(prefix="reelkit-test-")
    session = build_session("local[4]", "reelkit-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from helpers import data_dir
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path
