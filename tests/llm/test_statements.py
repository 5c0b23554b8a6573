"""Tests that jobs match their reference SQL on sample data extended with null, empty and duplicate texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstbell.llm import jobs, statements
from tests.support import assert_same_rows, load, run_duckdb_query


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (jobs.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (jobs.jaccard_classes, statements.JACCARD_CLASSES_SQL),
    ],
    ids=["benchmark_contamination", "substring_dedup", "jaccard_classes"],
)
def test_job_matches_reference_sql(spark, small_dir, tmp_path, job, statement):
    docs, benchmark_items = load(small_dir, "documents"), load(small_dir, "benchmark")
    docs += [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([None, "", "\t", docs[0]["text"]], start=1)
    ]
    benchmark_items += [
        {"item_id": -1, "text": None},
        {"item_id": -2, "text": "Of THE"},
    ]
    for name, rows in {"documents": docs, "benchmark": benchmark_items}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)), run_duckdb_query(str(tmp_path), statement)
    )
