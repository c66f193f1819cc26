import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickhaven-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Only tests choose a folder themselves; jobs read it from the session.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickhaven-tests-"))
    yield session


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]
