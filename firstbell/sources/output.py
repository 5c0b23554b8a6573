"""Output directory for a job's tables, quarantined rows and reports."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from firstbell.files import HadoopPath
from firstbell.scratch import get_checkpoint_dir
from firstbell.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class JobOutput:
    """Stores tables at the directory root, rejected rows under ``quarantine`` and reports under ``reports``.

    If ``path`` is omitted, a new subdirectory of the shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            HadoopPath(spark, path)
            if path
            else get_checkpoint_dir(spark).unused_child("firstbell")
        )
        log.info("output folder: %s", self.folder.path)

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.folder / name, key, partition_by)

    def quarantine(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.folder / "quarantine" / name, key)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows, read back from storage."""
        return self.table(name).replace(df)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`store`, but an empty ``df`` leaves no table, so the downstream job fails fast."""
        return self.table(name).replace(df, even_if_empty=False)

    def chart_folder(self, name: str) -> HadoopPath:
        return self.folder / "charts" / name

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report as JSON Lines, overwriting the previous run's report."""
        df.write.mode("overwrite").json(
            (self.folder / "reports" / name).path, ignoreNullFields=False
        )

    def report_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Write summary metrics as a single JSON object, overwriting the previous run's file."""
        log.info("%s: %s", name, metrics)
        (self.folder / "reports" / f"{name}.json").write_text(
            json.dumps(metrics, indent=2)
        )
