"""Helpers for building small test corpora."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import to_records

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = """row value count block position text_hash digest signature piece length rank draw salt group label
toxic context first_id blocks members a.b""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def add_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the sentinel value 'mine' for each given name and each internal column name."""
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in {*names, *INTERNAL_COLUMN_NAMES})
    )


def assert_columns_unchanged(rows: Iterable[dict]) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    assert len(set(df.columns)) == len(df.columns)
    return sorted(
        to_records(df), key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate seeded random words with no repeated long n-grams."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubdfgklmnprstéß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def join_words(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)
