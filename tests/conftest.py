import os
import sys

import pytest

from newsgauge.session import build_session

sys.path.insert(0, os.path.dirname(__file__))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")
