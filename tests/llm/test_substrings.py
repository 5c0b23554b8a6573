"""Tests for substring deduplication, checked against a brute-force reference implementation."""

import random

import pytest

from firstbell.llm import jobs
from firstbell.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    sha256,
    split_on_whitespace,
    join_words,
    add_conflicting_columns,
)
from tests.support import load


def compute_expected_deduplicated_words(
    rows: list[tuple], length: int = 50
) -> list[list[str]]:
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(
        (row for row in tokenized_docs if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(words) - length + 1):
            min_doc_id_by_ngram.setdefault(
                " ".join(words[start : start + length]), doc_id
            )
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - length + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if min_doc_id_by_ngram[" ".join(words[start : start + length])] < doc_id
        )
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + length)
        }
        results.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return results


def assert_duplicate_substrings_removed(
    result: list[dict], rows: list[tuple], length: int = 50
) -> None:
    word_counts = [len(split_on_whitespace(text)) for _, text in rows]
    expected = [
        (n_words, n_words - len(kept_words), kept_words)
        for n_words, kept_words in zip(
            word_counts, compute_expected_deduplicated_words(rows, length)
        )
    ]
    assert [
        (row["n_words"], row["n_removed"], split_on_whitespace(row["text"]))
        for row in result
    ] == expected


def test_sample_data_matches_brute_force(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in load(data_dir, "documents"))
    expected = [
        (
            doc_id,
            len(split_on_whitespace(text)),
            len(split_on_whitespace(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(
            rows, compute_expected_deduplicated_words(rows)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(jobs.substring_dedup(spark, data_dir))
    ] == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize("length", [1, 9, 12])
def test_random_texts_with_two_word_vocabulary_match_brute_force(
    spark, many_partitions, length
):
    rng = random.Random(length)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(-20, 60)
    ]
    assert_duplicate_substrings_removed(
        collect_sorted_by_id(
            remove_duplicate_substrings(create_documents_df(spark, rows), length)
        ),
        rows,
        length,
    )


def test_detects_duplicates_at_any_offset_with_fifty_word_minimum(spark):
    rows = []
    for offset in range(26):
        passage = generate_words(offset, 50)
        rows += [
            (
                10 * offset,
                join_words(generate_words((offset, "lead"), offset), passage, ["end"]),
            ),
            (10 * offset + 1, join_words(["other"], passage[1:], ["stop"])),
            (10 * offset + 2, join_words(generate_words((offset, "copy"), 7), passage)),
        ]
    assert [
        row["n_removed"]
        for row in collect_sorted_by_id(
            remove_duplicate_substrings(create_documents_df(spark, rows))
        )
    ] == [0, 0, 50] * 26


def test_finds_source_document_when_earlier_document_shares_a_block(spark):
    block = generate_words("block", 25)
    left = generate_words("left", 25)
    right = generate_words("right", 25)
    rows = [
        (1, join_words(block, generate_words("first", 25))),
        (2, join_words(left, block, right)),
    ]
    rows.append(
        (3, f"Before.\n\n{join_words(left[10:], block, right[:15])}  after\tall")
    )
    last_row = collect_sorted_by_id(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    )[-1]
    assert last_row["text"] == "Before.\n\nafter\tall"
    assert last_row["repeats"] == [{"start": 1, "end": 56, "source_id": 2}]


def test_handles_edge_case_rows(spark):
    passage, other_passage, long_passage = (
        join_words(generate_words(seed, count))
        for seed, count in ((1, 60), (2, 60), (3, 100_000))
    )
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (3, f"{passage} {passage}"),
    ]
    rows += [
        (4, passage),
        (4, other_passage),
        (5, long_passage),
        (6, f"new {long_passage}"),
    ]
    result = collect_sorted_by_id(
        remove_duplicate_substrings(
            add_conflicting_columns(
                create_documents_df(spark, rows), "n_removed", "matches"
            )
        )
    )
    result[5:7] = sorted(result[5:7], key=lambda row: row["text"])
    assert_duplicate_substrings_removed(result, rows)
    assert [row["n_removed"] for row in result] == [0, 0, 0, 0, 0, 60, 0, 0, 100_000]
    assert result[1]["text"] is None and result[1]["matches"] == "mine"
    assert_columns_unchanged(result)
    assert (
        collect_sorted_by_id(
            remove_duplicate_substrings(create_documents_df(spark, []))
        )
        == []
    )
