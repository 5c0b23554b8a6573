"""Tests for vectorised tokenization and hashing, checked against plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firstbell.llm.words import RollingHash, TokenizedTexts, slice_by_weight
from tests.llm.support import split_on_whitespace

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "𝄞",
    "\0",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\N{NO-BREAK SPACE}",
    "x" * 7,
    "x" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    tokens = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert tokens.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert [
        word.decode() for word in tokens.joined(np.arange(len(tokens)), 1).to_pylist()
    ] == expected
    assert (
        tokens.code_points(tokens.ends) - tokens.code_points(tokens.starts)
    ).tolist() == list(map(len, expected))

    bigram_hashes = RollingHash(tokens)(np.arange(max(len(tokens) - 1, 0)), 2)
    for values, hashes in (
        (expected, tokens.hashes),
        (list(pairwise(expected)), bigram_hashes),
    ):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_slices_are_bounded_by_weight_and_cover_all_items():
    slices = list(slice_by_weight(np.array([3, 3, 0, 20, 1, 5, 1]), 6))
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
