import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, which finish before C2 JIT compilation pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def root(tmp_path) -> str:
    """Return a fresh directory path for a job's persisted tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def folder(tmp_path):
    def write_files(*contents):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.txt").write_bytes(content.encode())
        return str(tmp_path)

    return write_files


@pytest.fixture
def tiny_splits(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    return session


@pytest.fixture
def computed(spark, monkeypatch) -> list:
    """Record the DataFrames written to Parquet or collected during the test, in call order."""
    recorded_dfs, df_class = [], type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_collect = df_class.collect

    def spy_parquet(writer, *args, **kwargs):
        recorded_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    def spy_collect(df):
        recorded_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(df_class, "collect", spy_collect)
    return recorded_dfs
