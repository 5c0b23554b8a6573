"""Test that each pipeline stage processes the output of the previous stage."""

import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from firstbell.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    generate_words,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import compute_expected_matches
from tests.llm.test_jaccard_join import joined
from tests.llm.test_packing import (
    load_tokenizer,
    compute_expected_chunks,
    validate_and_count_sequences,
)
from tests.llm.test_personal_data import find_valid_pii_spans
from tests.support import assert_same_rows, load, to_records


def get_id_text_pairs(docs_by_id: dict[int, dict]) -> list[tuple[int, str]]:
    return [(doc_id, row["text"]) for doc_id, row in docs_by_id.items()]


def test_every_stage_is_applied_to_sample(spark, data_dir, out):
    packed_rows = to_records(corpus_pipeline.run(spark, data_dir, out))
    stage_outputs = (
        pq.read_table(f"{out}/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row for row in rows}
        for rows in (load(data_dir, "documents"), *stage_outputs)
    )
    assert (
        len(raw)
        > len(non_toxic)
        > len(deduplicated)
        > len(decontaminated)
        == len(redacted)
    )
    assert all(row == raw[doc_id] for doc_id, row in decontaminated.items())

    labels = load(data_dir, "labels")
    assert sum(
        (row["doc_id"] in non_toxic) != row["toxic"] for row in labels
    ) > 0.98 * len(labels)
    assert set(deduplicated) == {
        class_id for _, class_id, _ in joined(get_id_text_pairs(non_toxic))
    }
    matches = compute_expected_matches(
        [text for _, text in get_id_text_pairs(deduplicated)],
        [tuple(row.values()) for row in load(data_dir, "benchmark")],
    )
    assert set(decontaminated) == {
        doc_id
        for doc_id, (_, positions, _) in zip(deduplicated, matches)
        if not positions
    }

    assert any(
        find_valid_pii_spans(text) for _, text in get_id_text_pairs(decontaminated)
    )
    for doc_id, row in redacted.items():
        assert not find_valid_pii_spans(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        assert row == decontaminated[doc_id] or re.search(
            "[0-9@]", decontaminated[doc_id]["text"]
        )

    chunks = [
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids"])
        for row in packed_rows
    ]
    assert_same_rows(
        chunks, compute_expected_chunks(get_id_text_pairs(redacted), load_tokenizer())
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        < 1.01 * sum(row["length"] for row in packed_rows) / 2048
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (None, "no id", 5),
        (1, None, None),
        (2, "", 0),
        (3, "twice", 5),
        (3, "twice", 5),
    ]
    rows.append((4, join_words(generate_words("long", 50_000)), None))
    docs_df = table(spark, "doc_id long, text string, n_chars long", rows)
    docs_df = add_conflicting_columns(
        docs_df, "score", "spans", "contaminated", "class_id", "n_words", "passages"
    )
    result = collect_sorted_by_id(stage(spark, docs_df, data_dir))
    if name == "packing":
        assert [row["doc_id"] for row in result if row["piece"] == 0] == [
            None,
            1,
            2,
            3,
            3,
            4,
        ]
    else:
        expected_indices = [0, 1, 3, 5] if name == "near_duplicates" else range(6)
        assert result == [
            row
            for i, row in enumerate(collect_sorted_by_id(docs_df))
            if i in expected_indices
        ]
        assert_columns_unchanged(result)
    assert (
        to_records(
            stage(
                spark,
                read_corpus_table(spark, data_dir, "documents").filter("doc_id < 0"),
                data_dir,
            )
        )
        == []
    )
