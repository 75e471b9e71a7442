import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession set to UTC+05:45 to expose any dependence on local time."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": (
            "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart,"
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
        ),
        "spark.eventLog.rolling.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the supplied test datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(tmp_path) -> str:
    """Return an unused temporary path for job output."""
    return str(tmp_path / "lake")
