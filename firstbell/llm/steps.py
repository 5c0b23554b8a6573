"""Shared helpers for multi-step operators: materializing intermediate tables and joining results back to the input."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from firstbell.files import HadoopPath
from firstbell.scratch import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection."""
    with _shuffle_cleanup_lock:
        overrides_conf = (
            spark in _active_writers or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if overrides_conf:
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if overrides_conf:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def write_and_read(rows: DataFrame, folder: HadoopPath) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back, truncating its lineage and shuffle dependencies."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared scratch storage.

    The tables survive executor loss and last until the context exits.
    """
    with scratch_folder(spark) as folder:
        yield lambda rows: write_and_read(rows, folder.unused_child("step"))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``ROW_KEY`` columns, which distinguish texts even when ids are null or duplicated."""
    return docs.select(col("doc_id").cast("long"), text_hash(), "text")


def join_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` onto ``docs`` by ``ROW_KEY``, which must be unique in ``results_df``."""
    key_aliases = {name: temp_column_name() for name in ROW_KEY}
    join_condition = col("doc_id").eqNullSafe(col(key_aliases["doc_id"])) & (
        text_hash() == col(key_aliases["text_hash"])
    )
    results_df = results_df.withColumnsRenamed(key_aliases)
    return (
        docs.drop(*results_df.columns)
        .join(results_df, join_condition, "left")
        .drop(*key_aliases.values())
    )
