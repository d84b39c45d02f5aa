import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# The folder holding sf0.001, sf0.01, sf0.1 and odd; there is no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tweetlake-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tweetlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
