"""Test token chunks against the reference tokenizer, and sequence packing against its invariants and bounds."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firstbell.llm import jobs, recipes
from firstbell.llm.packing import assemble_sequences, pack_pieces
from firstbell.llm.packing_plan import best_fit_decreasing, plan_layouts
from firstbell.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    table,
    join_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, load, to_records

LENGTHS_STRATEGY = st.lists(st.integers(1, 40), max_size=40)


def load_tokenizer(name: str = recipes.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def compute_expected_chunks(
    rows: list[tuple], tokenizer: Tokenizer, chunk_size: int = 2048
) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = (
            (start, token_ids[start : start + chunk_size])
            for start in range(0, len(token_ids), chunk_size)
        )
        expected += [
            (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return expected


def validate_and_count_sequences(packed_rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in chunks), initial=0)
        assert offsets == [offset for offset, _ in chunks] and end <= capacity
    assert set(sequences) == set(range(len(sequences)))
    return len(sequences)


def fills(layouts) -> list[int]:
    return sorted(
        sum(length_counts.elements())
        for length_counts, n_sequences in layouts
        for _ in range(n_sequences)
    )


def test_sample_matches_tokenizer_and_packs_near_lower_bound(spark, data_dir):
    chunks = compute_expected_chunks(
        [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")],
        load_tokenizer(),
    )
    packed_rows = to_records(jobs.sequence_packing(spark, data_dir))
    expected_rows = [
        (*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in chunks
    ]
    assert_same_rows([tuple(row.values())[:5] for row in packed_rows], expected_rows)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )


@settings(deadline=None, database=None)
@given(LENGTHS_STRATEGY)
def test_plan_assigns_every_chunk_and_finds_exact_fit_for_longest(lengths):
    layouts = plan_layouts(Counter(lengths), 40)
    assert Counter(
        size
        for length_counts, count in layouts
        for size in list(length_counts.elements()) * count
    ) == Counter(lengths)
    assert all(0 < sequence_length <= 40 for sequence_length in fills(layouts))

    longest, *others = sorted(lengths, reverse=True) or [0]
    if longest > 10 and any(
        sum(subset) == 40 - longest
        for size in range(4)
        for subset in combinations(others, size)
    ):
        assert longest in layouts[0].pieces and fills(layouts[:1])[0] == 40


@settings(deadline=None, database=None)
@given(LENGTHS_STRATEGY)
def test_best_fit_on_histogram_matches_per_chunk_best_fit(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (
                sequence_length
                for sequence_length in expected
                if sequence_length + length <= 40
            ),
            default=0,
        )
        if best_fit:
            expected.remove(best_fit)
        expected.append(best_fit + length)
    assert fills(best_fit_decreasing(Counter(lengths), 40)) == sorted(expected)


def test_exact_fit_outperforms_best_fit_and_plan_stays_compact():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sum(layout.sequences for layout in best_fit_decreasing(counts, 100))
        == 11 * 10**9
    )
    assert [layout.sequences for layout in plan_layouts(counts, 100)] == [
        6 * 10**9,
        3 * 10**9,
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(recipes.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(spark, name, by_word):
    edge_case_text = "It's ΟΔΟΣ e\u0301 \u0301x\N{NO-BREAK SPACE}\x1c\x0b <|endoftext|>İ 12½ \u2003 𝄞\0 'LL!!  \r\n"
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, edge_case_text),
        (4, edge_case_text),
        (5, "a " * 63),
        (6, "a " * 64),
    ]
    rows.append((7, join_words(generate_words("long", 20_000))))
    tokenizer = load_tokenizer(name)
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "ids")
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs_df, tokenizer, end_id=0, max_tokens=64, by_word=by_word
        ),
        64,
    )

    packed_rows = to_records(packed_df)
    tokens_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    assert validate_and_count_sequences(packed_rows, 64) == len(tokens_by_sequence)
    chunks = (
        tokens_by_sequence[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        for row in packed_rows
    )
    unpacked_rows = [
        (*list(row.values())[:4], chunk) for row, chunk in zip(packed_rows, chunks)
    ]
    assert_same_rows(unpacked_rows, compute_expected_chunks(rows, tokenizer, 64))


def test_per_word_encoding_matches_tokenizer_on_random_text(spark):
    rng = random.Random(0)
    special_fragments = [
        *".,!'<|>#1 \n",
        "'s",
        "'ll",
        "\u0301",
        "\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        " ",
    ]
    fragments = [*map(chr, range(384)), *special_fragments * 12]
    rows = [(doc_id, "".join(rng.choices(fragments, k=300))) for doc_id in range(1000)]
    chunks_df = recipes.build_token_pieces(create_documents_df(spark, rows)).drop(
        "ids_crc32"
    )
    assert_same_rows(chunks_df, compute_expected_chunks(rows, load_tokenizer()))


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([33, rng.randint(1, 100)]), "mine", "mine")
        for doc_id in range(20_000)
    ]
    rows += [
        (-3, None, "mine", "mine"),
        (-2, 0, "mine", "mine"),
        (-1, 101, "mine", "mine"),
    ]
    chunks_df = table(
        spark, "doc_id long, length long, rank string, sequence_id string", rows
    )
    packed_rows = collect_sorted_by_id(pack_pieces(chunks_df, 100))
    assert packed_rows == collect_sorted_by_id(
        pack_pieces(chunks_df.repartition(3), 100)
    )
    assert [
        (row["sequence_id"], row["offset"], row["rank"]) for row in packed_rows[:3]
    ] == [(None, None, "mine")] * 3
    assert (
        validate_and_count_sequences(packed_rows[3:], 100)
        < 1.01 * sum(row["length"] for row in packed_rows[3:]) / 100
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        to_records(
            assemble_sequences(
                pack_pieces(recipes.build_token_pieces(create_documents_df(spark, [])))
            )
        )
        == []
    )
