"""Test the ordinal regression model on held-out ratings, along with its training helpers."""

import random

import numpy as np
import pytest

from firstbell.llm import jobs
from firstbell.llm.fitting import sample_labelled_texts, minimise
from firstbell.llm.grading import fit_grade_model, grade_texts
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.support import load, compute_roc_auc

GOOD = generate_words("good", 30)
BAD = generate_words("bad", 30)


def generate_graded_text(grade: int, seed: int, count: int = 120) -> str:
    """Generate text whose proportion of ``GOOD`` words increases with the grade (0 to 3)."""
    rng = random.Random(seed)
    return join_words(
        rng.choice(GOOD if rng.random() < grade / 3 else BAD) for _ in range(count)
    )


def create_ratings_df(spark, rows):
    return table(spark, "doc_id long, grade int", rows)


def fit_grading_model(spark, **kwargs):
    docs_df = create_documents_df(
        spark, [(n, generate_graded_text(n % 4, n)) for n in range(400)]
    )
    return fit_grade_model(
        docs_df, create_ratings_df(spark, [(n, n % 4) for n in range(400)]), 4, **kwargs
    )


def test_held_out_documents_are_ranked_by_true_grade(spark, large_dir):
    grade_by_id = {
        row["doc_id"]: row["quality"] * (2 - row["toxic"])
        for row in load(large_dir, "labels")
    }
    rows = [
        row
        for row in collect_sorted_by_id(jobs.quality_grades(spark, large_dir))
        if row["held_out"] and row["doc_id"] in grade_by_id
    ]
    true_grades = np.array([grade_by_id[row["doc_id"]] for row in rows])
    predicted_grades, is_kept = (
        np.array([row[name] for row in rows]) for name in ("expected_grade", "kept")
    )
    assert (is_kept == (true_grades > 0)).mean() > 0.99 and is_kept[
        true_grades > 0
    ].mean() > 0.995
    assert (
        compute_roc_auc(
            true_grades[true_grades > 0] - 1, predicted_grades[true_grades > 0]
        )
        > 0.9
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 100_000])
def test_model_learns_four_grades_from_single_or_multiple_shards(spark, shard_bytes):
    model = fit_grading_model(spark, shard_bytes=shard_bytes)
    assert (np.diff(model.thresholds) > 0).all()
    held_out_df = create_documents_df(
        spark, [(n, generate_graded_text(n % 4, n)) for n in range(1000, 1200)]
    )
    rows = collect_sorted_by_id(grade_texts(held_out_df, model, min_grade=2))
    assert (
        np.mean([abs(row["expected_grade"] - row["doc_id"] % 4) for row in rows]) < 0.1
    )
    assert np.mean([row["kept"] == (row["doc_id"] % 4 >= 2) for row in rows]) > 0.97


def test_predictions_for_identical_texts_match_rating_distribution(spark):
    grades = [0] * 10 + [1] * 30 + [3] * 60
    docs_df = create_documents_df(spark, [(n, "same") for n in range(101)])
    model = fit_grade_model(
        docs_df,
        create_ratings_df(
            spark, [*enumerate(grades), (None, 0), (0, None), (100, 9), (99, 0)]
        ),
        4,
    )
    for min_grade, expected_probability in ((1, 0.9), (2, 0.6), (3, 0.6)):
        row = grade_texts(docs_df, model, min_grade=min_grade).first()
        assert (row.tail_probability, row.expected_grade) == pytest.approx(
            (expected_probability, 2.1), abs=0.01
        )


def test_edge_case_rows(spark):
    model = fit_grading_model(spark)
    rows = [
        (None, generate_graded_text(3, 0)),
        (1, None),
        (2, ""),
        (3, generate_graded_text(0, 1)),
        (3, generate_graded_text(0, 1)),
        (4, generate_graded_text(3, 2, 200_000)),
    ]
    result = collect_sorted_by_id(
        grade_texts(
            add_conflicting_columns(create_documents_df(spark, rows), "kept"),
            model,
            min_grade=1,
        )
    )
    assert [row["kept"] for row in result] == [True, False, False, False, False, True]
    assert 0 < result[1]["expected_grade"] == result[2]["expected_grade"] < 3
    assert_columns_unchanged(result)
    assert (
        collect_sorted_by_id(
            grade_texts(create_documents_df(spark, []), model, min_grade=1)
        )
        == []
    )


@pytest.mark.parametrize("rows", [[], [(0, None), (1, ""), (2, " ")]])
def test_empty_training_text_gives_uniform_grade_distribution(spark, rows):
    model = fit_grade_model(
        create_documents_df(spark, rows),
        create_ratings_df(spark, [(0, 0), (1, 1), (2, 2)]),
        3,
    )
    row = grade_texts(
        create_documents_df(spark, [(1, "any")]), model, min_grade=2
    ).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 1 / 3), abs=0.02
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(500)])
    ratings_df = create_ratings_df(spark, [(n, 1) for n in range(500)])
    sample, repartitioned_sample = (
        collect_sorted_by_id(sample_labelled_texts(docs_df, df, "grade", 40))
        for df in (ratings_df, ratings_df.repartition(3))
    )
    assert len(sample) == 40 and sample == repartitioned_sample


def test_training_examples_are_deduplicated_by_id(spark):
    rows = [(n, generate_graded_text(n % 4, n)) for n in range(8)]
    ratings_df = create_ratings_df(spark, [(n, n % 4) for n in range(8)])
    baseline_model, model_with_duplicates = (
        fit_grade_model(
            create_documents_df(spark, rows + rows[:1] * copies), ratings_df, 4
        )
        for copies in (0, 500)
    )
    assert np.allclose(
        baseline_model.weights, model_with_duplicates.weights
    ) and np.allclose(baseline_model.thresholds, model_with_duplicates.thresholds)


def test_optimiser_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x**2) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x**2), 20 * (y - x**2)]
        )

    assert minimise(
        rosenbrock, np.array([-1.2, 1.0]), tolerance=1e-14
    ) == pytest.approx([1, 1], abs=1e-4)
