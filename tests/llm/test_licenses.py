"""Test the licence scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from firstbell.llm import jobs
from firstbell.llm.license_templates import TEMPLATES, LicenseTemplate
from firstbell.llm.licenses import MIN_DICE, scan_licenses
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    join_words,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, load


def extract_bigrams(text: str) -> set[tuple[str, str]]:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


TEMPLATE_BIGRAMS = [
    (template.license, extract_bigrams(template.text)) for template in TEMPLATES
]


def compute_expected_license_scores(
    text: str, min_dice: float = MIN_DICE
) -> dict[str, float]:
    """Return the highest Dice coefficient for each licence that is the best match for at least one passage."""
    scores = {}
    for passage in {
        text,
        *re.split(r"[.!?]\s|\n", text),
        *re.split(r"[.!?]\s|\n[^\w\n]*\n", text),
    }:
        bigrams = extract_bigrams(passage)
        candidates = (
            (
                2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams)),
                len(template_bigrams),
                name,
            )
            for name, template_bigrams in TEMPLATE_BIGRAMS
        )
        dice, _, name = max(candidates)
        if dice >= min_dice:
            scores[name] = max(dice, scores.get(name, 0))
    return scores


def test_sample_matches_brute_force_without_python_udfs_or_shuffle(spark, small_dir):
    expected = [
        compute_expected_license_scores(row["text"])
        for row in sorted(load(small_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    result_df = jobs.license_scan(spark, small_dir)
    rows = collect_sorted_by_id(result_df)
    assert [set(filter(None, row["licenses"].split(","))) for row in rows] == list(
        map(set, expected)
    )
    assert [row["dice"] for row in rows] == [
        max(scores.values(), default=None) for scores in expected
    ]
    assert any(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("min_dice", [0.5, MIN_DICE, 1.0])
def test_size_filter_keeps_all_matches_for_noisy_statements(spark, min_dice):
    # Deliberately corrupt the licence statements by dropping and appending random words.
    rng, texts = random.Random(0), []
    for template in rng.choices(TEMPLATES, k=200):
        words = [word for word in template.text.split() if rng.random() > 0.05]
        texts.append(
            join_words(
                words, generate_words(len(texts), rng.choice([0, 0, 1, 2, len(words)]))
            )
        )
    rows = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, enumerate(texts)), min_dice=min_dice)
    )
    actual = [
        {match["license"]: match["dice"] for match in row["matches"]} for row in rows
    ]
    assert actual == [compute_expected_license_scores(text, min_dice) for text in texts]


def test_handles_line_wrapping_comment_markers_and_similar_licenses(spark):
    header = textwrap.fill(
        TEMPLATES[1].text, 60, initial_indent=" * ", subsequent_indent=" * "
    )
    cases = {
        f"/* Copyright 2020 Someone\n *\n{header}\n */\n\n{join_words(generate_words('code', 400))}": [
            "MIT"
        ],
        "Photo by someone. ALL RIGHTS RESERVED! Text licenced under CC BY-SA 4.0.": [
            "LicenseRef-All-Rights-Reserved",
            "CC-BY-SA-4.0",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "She was released under the terms of a license to drive, with all rights.": [],
    }
    rows = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, enumerate(cases)))
    )
    assert [[match["license"] for match in row["matches"]] for row in rows] == list(
        cases.values()
    )
    assert [row["terms"] for row in rows] == [
        "permissive",
        "restricted",
        "copyleft",
        "permissive",
        None,
    ]


def test_edge_case_rows_and_tied_templates(spark):
    templates = [LicenseTemplate(name, "own", "It's free to use") for name in "AB"] + [
        LicenseTemplate("C", "own", "")
    ]
    rows = [
        (None, "it's free to use"),
        (1, None),
        (2, ""),
        (3, "free"),
        *[(4, "IT'S FREE TO USE")] * 2,
    ]
    rows.append(
        (5, join_words(generate_words("long", 100_000)) + "\nIt's free to use." * 2000)
    )
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "license", "matches", "p", "b"
    )
    result = collect_sorted_by_id(scan_licenses(docs_df, templates))
    assert [row["license"] for row in result] == ["B", None, None, None, "B", "B", "B"]
    assert result[1]["matches"] == [] and len(result[-1]["matches"]) == 1
    assert_columns_unchanged(result)
    assert not any(
        row["matches"] for row in collect_sorted_by_id(scan_licenses(docs_df, []))
    )
    assert collect_sorted_by_id(scan_licenses(create_documents_df(spark, []))) == []
