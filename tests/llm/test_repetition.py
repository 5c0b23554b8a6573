"""Tests for the repetition metrics, checked against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from firstbell.llm import jobs
from firstbell.llm.repetition import (
    MAX_LINE_SHARE,
    MAX_NGRAM_SHARES,
    apply_repetition_rules,
)
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    split_on_whitespace,
    join_words,
    add_conflicting_columns,
)
from tests.support import load


def compute_expected_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    shares = {
        "dup_line_share": sum(map(len, split_on_whitespace(" ".join(duplicate_lines))))
        / max(word_chars, 1)
    }
    for length in MAX_NGRAM_SHARES:
        seen_ngrams, covered_positions = set(), set()
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in seen_ngrams:
                covered_positions.update(range(start, start + length))
            seen_ngrams.add(ngram)
        shares[f"dup_{length}gram_share"] = sum(
            len(words[i]) for i in covered_positions
        ) / max(word_chars, 1)

    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    thresholds = [MAX_LINE_SHARE, *MAX_NGRAM_SHARES.values()]
    return shares | {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and all(
            share <= threshold
            for share, threshold in zip(shares.values(), thresholds, strict=True)
        ),
    }


def assert_expected_metrics(rows: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(rows, texts, strict=True):
        expected = compute_expected_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_sample_data_matches_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(load(data_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    assert_expected_metrics(
        collect_sorted_by_id(jobs.repetition_rules(spark, data_dir)), texts
    )


def test_random_small_alphabet_texts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é𝄞 ", "\n", "\n", " ", "\r\n", "#<", "\N{NO-BREAK SPACE}"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    assert_expected_metrics(
        collect_sorted_by_id(
            apply_repetition_rules(create_documents_df(spark, enumerate(texts)))
        ),
        texts,
    )


def test_rejects_repeated_passage_that_passes_base_rule(spark):
    passage = generate_words("passage", 30)
    filler = generate_words("filler", 100)
    docs_df = create_documents_df(
        spark,
        enumerate([join_words(passage, filler), join_words(passage, filler, passage)]),
    )
    actual = [
        (row["n_repeat_words"], row["base_failed"], row["kept"])
        for row in collect_sorted_by_id(apply_repetition_rules(docs_df))
    ]
    assert actual == [(0, False, True), (60, False, False)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c a b c"),
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (4, "x\nx"),
        (4, "x\nx"),
        (5, "y" * 3_000_000),
    ]
    rows.append((6, join_words(generate_words("long", 60_000) * 2)))
    result = collect_sorted_by_id(
        apply_repetition_rules(
            add_conflicting_columns(create_documents_df(spark, rows), "kept", "N_WORDS")
        )
    )
    assert_expected_metrics(result, [text for _, text in rows])
    assert_columns_unchanged(result)
    assert (
        collect_sorted_by_id(apply_repetition_rules(create_documents_df(spark, [])))
        == []
    )
