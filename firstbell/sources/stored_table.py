"""A versioned Parquet table that supports overwrites and upserts with concurrent readers.

Each write goes to a new directory and is committed only when a small version file references it. A job that fails
mid-write therefore leaves the previous snapshot intact, and an upsert writes only the changed rows. Only one writer
per table is supported at a time. Old snapshots are retained until explicitly deleted, as they may still have readers.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import BooleanType, StructType

from firstbell.files import HadoopPath, OwnedPath
from firstbell.sources.bookmark import Bookmark

# Compaction runs when there are more than MAX_CHANGE_SETS change sets. They are merged into the base if they have
# reached MAX_CHANGED_FRACTION of its size, and into a single change set otherwise.
MAX_CHANGE_SETS = 16
MAX_CHANGED_FRACTION = 0.25

_TOMBSTONE_COLUMN = "row_removed"


@dataclass(frozen=True)
class _Snapshot:
    """Metadata for one table version: an optional base (full copy) and the change sets written after it."""

    schema: dict
    key: Sequence[str]
    partition_by: Sequence[str]
    base: str | None = None
    changes: Sequence[str] = ()


class StoredTable:
    """A table stored in one directory. Readers need only the directory; ``key`` is the primary key for upserts."""

    def __init__(
        self,
        folder: HadoopPath,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._versions = Bookmark(folder / "_versions")
        self._own_folders: list[OwnedPath] = []

    def is_written(self) -> bool:
        """Return True if a write has been committed, even an empty one, and the table has not been dropped since."""
        return bool(self._versions.read())

    def version(self) -> int:
        """Return the version number, which increases with every commit."""
        return self._versions.number()

    def data_folders(self) -> list[HadoopPath]:
        """Return the current snapshot's Parquet directories. An empty overwrite leaves none."""
        snapshot = self._latest()
        return [
            self.folder / name for name in (snapshot.base, *snapshot.changes) if name
        ]

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``predicate`` must depend only on the key, e.g. a filter on a partition column derived from it. It is pushed
        down before the change sets are merged, so the rest of the table is neither read nor shuffled.
        """
        return self._read(self._latest(), predicate)

    def read_in_place(
        self, reader: Callable[[HadoopPath, StructType], DataFrame]
    ) -> DataFrame:
        """Read the current snapshot, loading each data directory with ``reader``, which may return a stream."""
        snapshot = self._latest()
        schema = StructType.fromJson(snapshot.schema)
        dir_names = [snapshot.base, *snapshot.changes]

        def read_live_rows(index: int) -> DataFrame:
            df = reader(self.folder / dir_names[index], _add_tombstone_field(schema))
            df = df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True)).select(
                *schema.names
            )
            newer = replace(snapshot, changes=snapshot.changes[index:])
            return (
                _anti_join_on_key(df, self._changes(newer), snapshot.key)
                if newer.changes
                else df
            )

        return reduce(
            DataFrame.unionByName,
            (read_live_rows(index) for index, name in enumerate(dir_names) if name),
        )

    def replace(self, df: DataFrame, *, even_if_empty: bool = True) -> DataFrame:
        """Overwrite the table with ``df`` and return its rows, read back from storage.

        If ``df`` is empty, no data is stored, and the table exists afterwards only if ``even_if_empty`` is set.
        """
        dir_name = self._write(df, "full", self.partition_by)
        if dir_name or even_if_empty:
            self._publish(
                _Snapshot(df.schema.jsonValue(), self.key, self.partition_by, dir_name)
            )
        else:
            self.retire()
        return self._scan(dir_name, df.schema)

    def retire(self) -> None:
        """Logically drop the table, so that it behaves as if it had never been written."""
        if self.is_written():
            self._versions.write({})

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Atomically upsert ``df`` and delete the keys in ``removed``; return ``df`` read back from storage.

        Keys must be unique across both inputs. ``removed`` must also include the partition columns.
        """
        if not self.key:
            raise ValueError(
                f"the table at {self.folder.path} needs a key to be upserted"
            )
        if not self.is_written():
            return self.replace(df)
        snapshot = self._latest()
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones = removed.select(
                *{*self.key, *snapshot.partition_by}, lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        name = self._write(changes, "changes", snapshot.partition_by)
        if name:
            self._publish(
                self._with_few_change_sets(
                    replace(snapshot, key=self.key, changes=[*snapshot.changes, name])
                )
            )
        return (
            self._scan(name, changes.schema)
            .filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def add_columns(self, schema: StructType) -> None:
        """Add any columns of ``schema`` missing from the table. They read as null; no data is rewritten."""
        snapshot = self._latest()
        current_schema = StructType.fromJson(snapshot.schema)
        missing_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        if missing_fields:
            self._publish(
                replace(
                    snapshot,
                    schema=StructType(
                        current_schema.fields + missing_fields
                    ).jsonValue(),
                )
            )

    def compact(self) -> None:
        """Merge the change sets into a new base that any Parquet reader can use."""
        snapshot = self._latest()
        if snapshot.changes:
            self._publish(self._compacted(snapshot))

    def superseded_folders(self) -> list[HadoopPath]:
        """Return the data directories that the current snapshot does not reference, whichever run wrote them."""
        active_folders = self.data_folders() if self.is_written() else []
        return [
            folder
            for folder in self.folder.children("{full,changes}-*")
            if folder not in active_folders
        ]

    def discard_superseded(self) -> None:
        """Delete the superseded directories written by this instance. They must have no active readers."""
        superseded_paths = {folder.path for folder in self.superseded_folders()}
        for folder in self._own_folders:
            if folder.path in superseded_paths:
                folder.discard()
        self._own_folders = [
            folder
            for folder in self._own_folders
            if folder.path not in superseded_paths
        ]

    def _compacted(self, snapshot: _Snapshot) -> _Snapshot:
        return replace(
            snapshot,
            base=self._write(self._read(snapshot), "full", snapshot.partition_by),
            changes=(),
        )

    def _with_few_change_sets(self, snapshot: _Snapshot) -> _Snapshot:
        if len(snapshot.changes) <= MAX_CHANGE_SETS:
            return snapshot
        changed_bytes = sum((self.folder / name).size() for name in snapshot.changes)
        if (
            not snapshot.base
            or changed_bytes
            >= MAX_CHANGED_FRACTION * (self.folder / snapshot.base).size()
        ):
            return self._compacted(snapshot)
        merged_changes = self._newest(self._changes(snapshot), snapshot.key)
        return replace(
            snapshot,
            changes=[self._write(merged_changes, "changes", snapshot.partition_by)],
        )

    def _read(self, snapshot: _Snapshot, predicate: Column | None = None) -> DataFrame:
        predicate = lit(True) if predicate is None else predicate
        base = self._scan(snapshot.base, StructType.fromJson(snapshot.schema)).filter(
            predicate
        )
        if not snapshot.changes:
            return base
        changes = self._changes(snapshot).filter(predicate)
        upserts = (
            self._newest(changes, snapshot.key)
            .filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )
        return _anti_join_on_key(base, changes, snapshot.key).unionByName(upserts)

    def _changes(self, snapshot: _Snapshot) -> DataFrame:
        schema = _add_tombstone_field(StructType.fromJson(snapshot.schema))
        newest_first = enumerate(reversed(snapshot.changes))
        change_dfs = (
            self._scan(name, schema).withColumn("_age", lit(age))
            for age, name in newest_first
        )
        return reduce(DataFrame.unionByName, change_dfs)

    @staticmethod
    def _newest(changes: DataFrame, key: Sequence[str]) -> DataFrame:
        recency_rank = row_number().over(Window.partitionBy(*key).orderBy("_age"))
        return (
            changes.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _scan(self, name: str | None, schema: StructType) -> DataFrame:
        paths = [(self.folder / name).path] if name else []
        return (
            self.folder.spark.read.schema(schema).parquet(*paths).select(*schema.names)
        )

    def _write(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str]
    ) -> str | None:
        """Write ``df`` to a new directory and return its name. If it has no rows, delete it and return None."""
        target_dir = self.folder.unused_child(prefix)
        # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
            target_dir.path
        )
        has_rows = (
            target_dir.holds("*=*")
            if partition_by
            else not self._scan(target_dir.name, df.schema).isEmpty()
        )
        if not has_rows:
            target_dir.discard()
            return None
        self._own_folders.append(target_dir)
        return target_dir.name

    def _latest(self) -> _Snapshot:
        metadata = self._versions.read()
        if not metadata:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return _Snapshot(**metadata)

    def _publish(self, snapshot: _Snapshot) -> None:
        self._versions.write(asdict(snapshot))


def _add_tombstone_field(schema: StructType) -> StructType:
    return StructType([*schema]).add(_TOMBSTONE_COLUMN, BooleanType())


def _anti_join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    return left.join(
        right,
        reduce(operator.and_, (left[name].eqNullSafe(right[name]) for name in key)),
        "left_anti",
    )
