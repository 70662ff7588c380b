import os
from pathlib import Path

import pytest
from strandloom.session import build_session
from tests.worlds import DatasetGenerator, make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "50",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so minimize compilation and memory allocation overhead.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn1g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"
        ),
    }
    # Allow two attempts per task, so that tasks can be retried as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(make_arrow_table(rows, schema))


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def world_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("world"), DatasetGenerator(seed=2).tables()
    )
