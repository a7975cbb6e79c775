import os

import pytest

from fieldtrace.session import build_session
from fieldtrace.sources.store import Workspace

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a full sample dataset, large enough for target classes and training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Return a fresh directory path for the test's input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
