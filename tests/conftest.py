import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom import runtime
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to catch jobs that rely on local dates."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def scratch_sizes(monkeypatch):
    """Record the row count of each scratch table written during a test."""
    row_counts = []
    original_write = runtime.ScratchTable.write

    def write_and_count(scratch_table, df):
        written_df = original_write(scratch_table, df)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(runtime.ScratchTable, "write", write_and_count)
    return row_counts
