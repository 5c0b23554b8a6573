import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firstbell.schemas import INPUT_SCHEMAS
from firstbell.session import build_session
from tests.rough_data import write_dirty_copy
from tests.support import load, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop forks a process per local file, so checksums and _SUCCESS markers are slow.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Thousands of tiny queries run faster without the JVM's C2 JIT compiler competing for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    return write_dirty_copy(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a data directory in which every table except ``model_files`` is empty."""
    rows_by_table = dict.fromkeys(INPUT_SCHEMAS, ()) | {
        "model_files": load(small_dir, "model_files")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **rows_by_table)


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given rows for each named table to a new data directory."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"data{next(counter)}", **rows_by_table
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins, so small data is shuffled like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
