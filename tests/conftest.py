import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("clickframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")
