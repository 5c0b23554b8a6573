"""Test benchmark contamination detection against a brute-force reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from firstbell.llm import jobs
from firstbell.llm.decontamination import WuManber, find_contamination
from firstbell.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    sha256,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, load


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_matches(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple[int, list[int], list[str]]]:
    """Return the word count, matched word positions and matched benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(words_of, texts):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), sorted(positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def extract_reported_matches(
    rows: list[dict],
) -> list[tuple[int, list[int], list[str]]]:
    positions_per_row = [
        [
            pos
            for passage in row["passages"]
            for pos in range(passage["start"], passage["end"])
        ]
        for row in rows
    ]
    assert [(row["n_hit"], row["contaminated"]) for row in rows] == [
        (len(positions), bool(positions)) for positions in positions_per_row
    ]
    return [
        (row["n_words"], positions, row["item_ids"])
        for row, positions in zip(rows, positions_per_row)
    ]


def create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def test_sample_matches_brute_force_without_shuffle(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(load(data_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    expected = compute_expected_matches(
        texts, [tuple(row.values()) for row in load(data_dir, "benchmark")]
    )
    result_df = jobs.benchmark_contamination(spark, data_dir)
    expected_rows = [
        (n_words, len(positions), len(ids), sha256(",".join(ids)), bool(positions))
        for n_words, positions, ids in expected
    ]
    assert [
        tuple(row.values())[1:] for row in collect_sorted_by_id(result_df)
    ] == expected_rows
    assert any(positions for _, positions, _ in expected)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(10, 1 << 20), (4, 1 << 20), (10, 400)]
)
def test_overlapping_windows_of_every_length_match_brute_force(
    spark, window, shard_bytes
):
    rng = random.Random(window)

    def generate_text(count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "É", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(count)
        )

    items = [(item_id, generate_text(rng.randint(5, 16))) for item_id in range(40)] + [
        (50, "7"),
        (51, "x y"),
        (52, "a É a"),
    ]
    texts = [generate_text(rng.randrange(400)) for _ in range(60)] + [
        "77 7",
        "x",
        "y",
        "X-Y",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df,
        create_benchmark_df(spark, items),
        window_words=window,
        shard_bytes=shard_bytes,
    )
    assert extract_reported_matches(
        collect_sorted_by_id(result_df)
    ) == compute_expected_matches(texts, items, window)


def test_matcher_skips_most_windows_and_rejects_hash_collisions():
    items = TokenizedTexts(pa.array([join_words(generate_words("item", 500))]))
    text = TokenizedTexts(pa.array([join_words(generate_words("text", 20_000))]))
    matcher = WuManber(items, np.arange(491), 10, np.zeros(491, np.int64))
    assert len(matcher.stops(text)) < 400

    text.hashes[100:110] = items.hashes[:10]
    assert 100 in matcher.stops(text)
    assert not any(len(starts) for starts, _ in matcher.occurrences(text))


def test_edge_case_rows(spark):
    quote = generate_words("quote", 12)
    items = [
        (2, join_words(quote)),
        (2, join_words(quote)),
        (10, join_words(quote)),
        (None, "no id"),
        (3, None),
        (4, " ?! "),
    ]
    rows = [
        (None, "No id."),
        (1, None),
        (2, ""),
        (3, join_words(quote[:9])),
        (4, join_words(quote)),
        (4, join_words(quote)),
    ]
    rows.append((5, join_words(generate_words("long", 150_000), quote[1:])))
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "item_ids", "n_hit"
    )
    for shard_bytes in (1 << 20, 100):
        result = collect_sorted_by_id(
            find_contamination(
                docs_df, create_benchmark_df(spark, items), shard_bytes=shard_bytes
            )
        )
        assert extract_reported_matches(result) == compute_expected_matches(
            [text for _, text in rows], items
        )
        assert result[-1]["item_ids"] == ["10", "2"]
        assert_columns_unchanged(result)

    assert not any(
        row["contaminated"]
        for row in collect_sorted_by_id(
            find_contamination(docs_df, create_benchmark_df(spark, []))
        )
    )
    assert (
        collect_sorted_by_id(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, items)
            )
        )
        == []
    )
