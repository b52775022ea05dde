import os
from contextlib import chdir
from pathlib import Path

import pytest

from tellerwatch.operators.skew import HOT_ROWS_SETTING
from tellerwatch.session import build_session
from tellerwatch.streaming.runner import Run
from tests import awkward
from tests.support import SMALL_COUNT, write_tables

_MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a fractional-hour UTC offset and switches to DST during the test week.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(f"local[*,{_MAX_TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), saved_models=awkward.MODELS)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def everything_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_ROWS_SETTING, SMALL_COUNT)
    yield
    spark.conf.unset(HOT_ROWS_SETTING)
