"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firstbell.files import HadoopPath

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> HadoopPath:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="firstbell-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return HadoopPath(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[HadoopPath]:
    """Yield a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = get_checkpoint_dir(spark).unused_child("firstbell-scratch")
    try:
        yield temp_dir
    finally:
        temp_dir.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
