"""Tests for toxicity scoring: segment search against brute force, and model accuracy on held-out labels."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from firstbell.llm import jobs, recipes
from firstbell.llm.tables import read_corpus_table
from firstbell.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, load, compute_roc_auc

# Synthetic stand-ins for insults.
TOXIC_WORDS = ["zorgle", "quibnor", "wumpf"]
VOCABULARY = generate_words("vocabulary", 300)


def sample_neutral_words(seed: object, count: int) -> list[str]:
    return random.Random(str(seed)).choices(VOCABULARY, k=count)


def create_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on texts where every fifth is toxic, plus 40 copies of the only (toxic) text containing 'harmless'."""
    texts = [
        join_words(
            sample_neutral_words(n, 40),
            TOXIC_WORDS[n % 3 :] * (n % 5 == 0),
            sample_neutral_words(-n, 40),
        )
        for n in range(300)
    ]
    texts += [f"{texts[0]} harmless end"] * 40
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(len(texts))] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, [*enumerate(texts), (999, None)]),
        create_labels_df(spark, labels),
    )


def find_max_score_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment by brute force, preferring the shortest, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *find_max_score_segments(scores[:start], offset),
        best_segment,
        *find_max_score_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(scores):
    segments = maximal_segments(
        [(i, score) for i, score in enumerate(scores) if score > 0], -2
    )
    assert [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ] == find_max_score_segments(scores)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels_by_id = {row["doc_id"]: row for row in load(large_dir, "labels")}
    rows = collect_sorted_by_id(jobs.toxicity_scores(spark, large_dir))
    assert len(rows) == len(load(large_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)

    held_out_rows = [
        labels_by_id[row["doc_id"]] | row
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    # Some low-quality documents are labelled toxic but no longer contain an insult, so the accuracy threshold is stricter for high-quality ones.
    high_quality_rows = [row for row in held_out_rows if row["quality"]]
    for subset, min_accuracy in ((held_out_rows, 0.98), (high_quality_rows, 0.99)):
        assert sum(
            row["toxic"] == row["predicted"] for row in subset
        ) > min_accuracy * len(subset)
    assert (
        compute_roc_auc(
            *zip(*((row["toxic"], row["score"]) for row in high_quality_rows))
        )
        > 0.99
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label = when(recipes.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_labels_df = read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)),
        jobs.toxicity_scores(spark, small_dir),
    )


def test_locates_toxic_passages_in_long_text(spark, model):
    toxic_phrase = "“Zorgle”, quibnor wumpfing"
    text = join_words(
        sample_neutral_words(1, 100_000),
        [toxic_phrase],
        sample_neutral_words(2, 100_000),
        [toxic_phrase],
    )
    toxic_row, clean_row = collect_sorted_by_id(
        score_toxicity(
            create_documents_df(
                spark, enumerate([text, join_words(sample_neutral_words(3, 200_000))])
            ),
            model,
        )
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in toxic_row["passages"]
    ] == [toxic_phrase[1:]] * 2
    assert toxic_row["score"] > 0.9 and clean_row["score"] < 0.1


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, join_words(TOXIC_WORDS)),
        (1, None),
        (2, ""),
        (3, "harmless harmless"),
        *[(4, "zorgle wumpf")] * 2,
    ]
    result = collect_sorted_by_id(
        score_toxicity(
            add_conflicting_columns(
                create_documents_df(spark, rows), "score", "passages"
            ),
            model,
        )
    )
    assert [row["score"] >= 0.5 for row in result] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert 0 < result[1]["score"] == result[2]["score"] == result[3]["score"]
    assert_columns_unchanged(result)
    assert (
        collect_sorted_by_id(score_toxicity(create_documents_df(spark, []), model))
        == []
    )


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, marks):
    docs_df = create_documents_df(spark, enumerate(["zorgle wumpf", None]))
    assert all(
        row["score"] < 0.01
        for row in collect_sorted_by_id(
            score_toxicity(
                docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, marks))
            )
        )
    )
