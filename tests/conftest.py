import os
from pathlib import Path

import pytest

from cohortloom.runtime.session import LOCAL_JVM_OPTIONS, build_session
from tests.clinic import EDGE_CASE_TABLES, BASE_TABLES
from tests.support import spark_settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data in its three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that every input is treated as large, as on a production cluster."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def plain_clinic(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("plain"), **BASE_TABLES)


@pytest.fixture(scope="session")
def odd_clinic(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
