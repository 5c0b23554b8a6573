"""Tests for stored tables, input tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from firstbell.files import HadoopPath
from firstbell.schemas import OFFERINGS_SCHEMA
from firstbell.scratch import get_checkpoint_dir
from firstbell.sources import stored_table
from firstbell.sources.bookmark import Bookmark
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT int(id), string(text) FROM VALUES {values} AS (id, text)"
    )


@pytest.fixture
def table(spark, out, rows) -> StoredTable:
    table = StoredTable(HadoopPath(spark, out), key=["id"])
    table.replace(rows("(1, 'a'), (2, 'b'), (NULL, 'c')"))
    return table


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    snapshot_df = table.read()
    assert_same_rows(table.replace(rows("(9, 'z')")), [(9, "z")])
    assert_same_rows(table.read(), [(9, "z")])
    assert snapshot_df.count() == 3


def test_replace_with_empty_input_clears_data_and_keeps_schema(table):
    table.replace(table.read().filter("id < 0"))
    assert table.data_folders() == []
    assert table.read().columns == ["id", "text"]
    assert table.read().isEmpty()


def test_upsert_updates_inserts_and_deletes_by_key(spark, out, table, rows):
    table.upsert(rows("(2, 'B'), (NULL, 'C'), (4, 'd')"), removed=rows("(1, '')"))
    assert_same_rows(
        table.upsert(rows("(1, 'back'), (2, 'BB')"), removed=rows("(4, '')")),
        [(1, "back"), (2, "BB")],
    )
    assert_same_rows(
        StoredTable(HadoopPath(spark, out)).read(),
        [(1, "back"), (2, "BB"), (None, "C")],
    )


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_col = when(col("id") < 50, "new").otherwise(
        raise_error("stopped on purpose")
    )
    with pytest.raises(PySparkException, match="stopped on purpose"):
        write(
            table,
            spark.range(100).select(col("id").cast("int"), failing_col.alias("text")),
        )
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (None, "c")])


@pytest.mark.parametrize(("unchanged_rows", "folders_left"), [(0, 1), (50_000, 2)])
def test_change_set_compaction_preserves_deletes(
    spark, table, rows, monkeypatch, unchanged_rows, folders_left
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table.replace(
        table.read().union(
            spark.range(unchanged_rows).selectExpr("int(id + 100)", "'unchanged'")
        )
    )
    table.upsert(rows("(5, 'e')"), removed=rows("(1, '')"))
    table.upsert(rows("(5, 'E')"))
    table.upsert(rows("(6, 'f')"))
    assert len(table.data_folders()) == folders_left
    assert table.read().count() == unchanged_rows + 4
    assert_same_rows(
        table.read().filter("text != 'unchanged'"),
        [(2, "b"), (None, "c"), (5, "E"), (6, "f")],
    )


def test_compaction_produces_single_plain_parquet_directory(spark, table, rows):
    table.upsert(rows("(2, 'B')"))
    table.compact()
    (compacted_dir,) = table.data_folders()
    assert_same_rows(
        spark.read.parquet(compacted_dir.path), [(1, "a"), (2, "B"), (None, "c")]
    )


def test_writer_discards_only_its_own_superseded_directories(spark, out, table, rows):
    existing_dirs = table.data_folders()
    writer = StoredTable(HadoopPath(spark, out), key=["id"])
    writer.upsert(rows("(2, 'B')"))
    writer.compact()
    assert len(writer.superseded_folders()) == 2
    writer.discard_superseded()
    assert writer.superseded_folders() == existing_dirs
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (None, "c")])


def test_bookmark_returns_latest_version(spark, out):
    bookmark = Bookmark(HadoopPath(spark, out))
    assert (bookmark.number(), bookmark.read()) == (0, {})
    for version in range(1, 19):
        bookmark.write({"edition": version})
        assert (bookmark.number(), bookmark.read()) == (version, {"edition": version})


def test_added_columns_are_null_until_upserted(table, rows):
    table.add_columns(StructType.fromDDL("id int, extra double"))
    table.upsert(rows("(1, 'a')").withColumn("extra", lit(1.5)))
    assert_same_rows(table.read(), [(1, "a", 1.5), (2, "b", None), (None, "c", None)])


def test_output_directory_can_be_read_as_input(spark, out):
    JobOutput(spark, out).store(
        "offerings", spark.sql("SELECT 'ACME' AS symbol, 7L AS issue_seq")
    )
    offerings = read_table(spark, out, "offerings")
    assert offerings.schema == OFFERINGS_SCHEMA
    assert_same_rows(
        offerings.select("issue_seq", "symbol", "day_gain"), [(7, "ACME", None)]
    )
    with pytest.raises(FileNotFoundError, match="prices"):
        read_table(spark, out, "prices")


def make_fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_checkpoint_dir(make_fake_cluster_session("hdfs:///scratch")).path
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session(None))
