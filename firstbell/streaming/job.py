"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from firstbell.sources.stored_table import StoredTable


class StreamingJob(ABC):
    """A job that consumes a stream, from files or from any other source, and maintains a ``table``."""

    name: str
    table: StoredTable

    @abstractmethod
    def sink(self, stream: DataFrame, /) -> DataStreamWriter:
        """Return the job's stream writer, with no trigger or checkpoint location configured."""

    def prepare(self) -> None:
        """Sync with changes made outside the stream since the last run."""

    def settings(self) -> dict[str, int]:
        """Return the settings that the job's state depends on. Changing them invalidates the state."""
        return {}

    def state(self) -> list[StoredTable]:
        """Return the state tables, which must be reset together with the stream's checkpoint."""
        return [self.table]

    def result(self) -> DataFrame:
        """Read the current result from storage."""
        return self.table.read()
