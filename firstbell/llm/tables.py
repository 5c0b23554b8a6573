"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.files import HadoopPath

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` (a file or directory) with its declared schema. Missing columns are null."""
    table_path = HadoopPath(spark, data_dir) / f"{table_name}.parquet"
    if not table_path.exists():
        raise FileNotFoundError(f"{data_dir} holds no {table_name}.parquet")
    return spark.read.schema(SCHEMAS[table_name]).parquet(table_path.path)
