"""Readers for the input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from firstbell.files import HadoopPath
from firstbell.operators.rows import nans_to_nulls
from firstbell.schemas import INPUT_SCHEMAS, OFFERING_KEY, OFFERINGS_SCHEMA
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing columns with typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; missing columns are null.

    Reads ``NAME.parquet`` from the directory, falling back to the stored table ``NAME`` written there by an upstream
    job. One job's output directory can therefore be used as the next job's data directory.
    """
    folder = HadoopPath(spark, data_dir)
    schema = INPUT_SCHEMAS[name]
    parquet_path = folder / f"{name}.parquet"
    if parquet_path.exists():
        return spark.read.schema(schema).parquet(parquet_path.path)
    table = StoredTable(folder / name)
    if not table.is_written():
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a stored table {name}"
        )
    return conform_to_schema(table.read(), schema)


def get_file_signatures(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Hash each table file's path, size and modification time into a ``stamp`` column, without opening the files."""
    parquet_path = HadoopPath(spark, data_dir) / f"{name}.parquet"
    table = StoredTable(HadoopPath(spark, data_dir) / name)
    locations = [parquet_path] if parquet_path.exists() else table.data_folders()
    files = spark.read.load(
        [location.path for location in locations],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.select(xxhash64("path", "length", "modificationTime").alias("stamp"))


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a hash that changes whenever one of the table's files is added, removed or rewritten."""
    return (
        get_file_signatures(spark, data_dir, name).agg(bit_xor("stamp")).first()[0] or 0
    )


def get_or_create_offerings_table(
    output: JobOutput, data_dir: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Return the writable offerings table in the job's output directory, adding any missing schema columns.

    The first run copies it from the data directory, which is treated as read-only.
    """
    table = output.table("offerings", OFFERING_KEY, partition_by)
    if not table.is_written():
        table.replace(nans_to_nulls(read_table(output.spark, data_dir, "offerings")))
    table.add_columns(OFFERINGS_SCHEMA)
    return table
