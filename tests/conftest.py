import os
import tempfile

import pytest

from premia.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="premia-test-checkpoints-")
    session = local_session(
        "premia-tests",
        extra={"spark.checkpoint.dir": checkpoints,
               "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="premia-test-warehouse-")},
    )
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    """A fresh folder for tables written by one test."""
    return tempfile.mkdtemp(prefix="premia-test-run-")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
