import os
from pathlib import Path

import pytest

from patronage import build_session
from tests.awkward import make_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession whose workers cannot import the package, as on a real cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=600m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    search_path = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    worker_paths = [
        folder for folder in search_path if not Path(folder, "patronage").exists()
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("PYTHONPATH", os.pathsep.join(worker_paths))
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case extracts with nulls, duplicates, skewed keys and malformed text."""
    return write_extracts(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
