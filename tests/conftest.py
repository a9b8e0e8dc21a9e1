import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests.samples import write_messy_extracts

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local SparkSession tuned for many small queries."""
    session_dir = tmp_path_factory.mktemp("session")
    java_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -Dderby.stream.error.file={session_dir}/derby.log"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(session_dir),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample extracts."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session", params=["sample", "messy"])
def extracts_folder(request, data_dir, tmp_path_factory) -> str:
    """Provide extracts large enough for estimation, and small ones with data quality issues."""
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    return write_messy_extracts(tmp_path_factory.mktemp("messy"), seed=4)


@pytest.fixture
def scattered(spark) -> SparkSession:
    """Return a session with different shuffle partitioning from the default test session."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
