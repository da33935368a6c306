import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from telerelay.settings import configure


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="telerelay-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("telerelay-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    configure(session)
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def tables(name: str) -> str:
    """Folder of captured tables: 'odd' or a scale such as 'sf0.01'."""
    return os.path.join(data_dir(), name)


def arrow_rows(folder: str, table: str):
    """All rows of a captured table as dicts (for plain-Python checks)."""
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
