"""Test helpers for building small tables and comparing results."""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from firstbell.files import HadoopPath
from firstbell.plans import sql
from firstbell.schemas import INPUT_SCHEMAS
from firstbell.sources.stored_table import StoredTable

NAN = float("nan")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. The first column, the ID, defaults to the 1-based row number."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ],
        schema,
    )


def write_tables(target_dir: Path, **tables: Iterable[Mapping]) -> str:
    target_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            build_arrow_table(table_name, rows), target_dir / f"{table_name}.parquet"
        )
    return str(target_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_named_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    return run_duckdb_query(data_dir, sql.load_query(query_name))


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, rounding floats in the sort key so small errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    if isinstance(rows, DataFrame | pa.Table):
        rows = (record.values() for record in to_records(rows))
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a 1e-9 float tolerance. Two tables must also match in column names and types."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:4]} and {expected[:4]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def capture_executed_plans(spark: SparkSession, job: Callable[[], DataFrame]) -> str:
    """Run and collect ``job``, then return the physical plan tree of each query it executed, including eager actions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        job().collect()
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    recent_executions = status_store.executionsList().takeRight(50)
    executions = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    plans = (
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    )
    return "\n".join(re.split("== Initial Plan ==|\n\n", plan)[0] for plan in plans)


def evaluate_expression(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column expression to each text."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(function(df["text"])).toArrow().column(0).to_pylist()


def get_stored_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> StoredTable:
    return StoredTable(HadoopPath(spark, output_dir) / table_name)


def report(output_dir: str, report_name: str) -> list[dict]:
    """Read the records of a JSON Lines report written by a job."""
    part_files = sorted(Path(output_dir, "reports", report_name).glob("part-*"))
    assert part_files, f"the report {report_name} was not written"
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")
        if line
    ]


def response(kind: str, body, request_id: int, **columns) -> dict:
    """Build a ``payloads`` row, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetch_metadata = {"attempt": 1, "fetched_at": datetime(2026, 7, 1, 23, 59)}
    return {
        "kind": kind,
        "body": body_text,
        "request_id": request_id,
        **fetch_metadata,
        **columns,
    }


def compute_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(
        np.subtract.outer(scores[labels == 1], scores[labels == 0])
    )
    return float(pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None
