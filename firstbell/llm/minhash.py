"""Word shingles, MinHash signatures, and BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstbell.llm.words import (
    RollingHash,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
    slice_by_weight,
)

# Each band has four 16-bit MinHash values, so a signature is stored as one 64-bit key per band.
ROWS_PER_BAND = 4

_BANDS_PER_CHECK = 4
_MAX_BITSET_WORDS = 1 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word n-grams. Shorter texts yield one shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_size + 1, 1)
    shingle_lengths = np.repeat(np.minimum(words.counts, shingle_size), shingle_counts)
    hashes = RollingHash(words)(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_lengths
    )
    return [
        sorted_hashes[run_starts(sorted_hashes)]
        for sorted_hashes in map(
            np.sort, np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1])
        )
    ]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using bitsets over values found in multiple sets."""
    _, codes, value_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared[codes]
    ]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    sizes = np.zeros(len(left), np.int64)
    for batch in slice_by_weight(
        np.full(len(left), bitsets.shape[1]), _MAX_BITSET_WORDS
    ):
        sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return sizes


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``tolerance`` is the acceptable false-negative probability per pair. The number of bands is chosen so that a pair
    exactly at the threshold shares no band with at most that probability. A pair is pruned once its posterior
    probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], tolerance in (0, 1), and a shingle must have a word"
            )

    @cached_property
    def bands(self) -> int:
        band_mismatch_prob = 1 - self.threshold**ROWS_PER_BAND
        return (
            math.ceil(math.log(self.tolerance, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def posterior(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible number of matches among ``num_compared`` values.

        Under a uniform prior the similarity has a Beta posterior, whose tail is a binomial sum.
        """
        if self.threshold == 1:
            return [0.0] * num_compared + [1.0]
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        log_terms = (
            math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q
            for k in range(trials)
        )
        return list(accumulate(map(math.exp, log_terms)))

    def matches_needed(self, num_compared: int) -> int:
        """Return the minimum number of matches among ``num_compared`` values for a pair to avoid pruning."""
        return bisect_left(self.posterior(num_compared)[:-1], self.tolerance)

    @cached_property
    def _looks(self) -> list[tuple[slice, int]]:
        """The bands compared in each pruning round, and the cumulative matches a pair needs to pass that round."""
        band_slices = [
            slice(start, min(start + _BANDS_PER_CHECK, self.bands))
            for start in range(0, self.bands, _BANDS_PER_CHECK)
        ]
        return [
            (band_slice, self.matches_needed(band_slice.stop * ROWS_PER_BAND))
            for band_slice in band_slices
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, returning one row of band keys per set."""
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
        seeds = mix64(np.arange(1, self.bands * ROWS_PER_BAND + 1, dtype=np.uint64))
        min_hashes = np.empty((len(sets), len(seeds)), np.uint64)
        for index, (multiplier, mask) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            min_hashes[:, index] = np.minimum.reduceat(
                (values ^ mask) * (multiplier | 1), offsets
            )
        return mix64(min_hashes + seeds).astype(np.uint16).view(np.int64)

    def promising(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare MinHash values incrementally and return the candidate pairs that pass every pruning round."""
        matches = np.zeros(len(left), np.int64)
        for band_slice, min_matches in self._looks:
            values = np.ascontiguousarray(signatures[:, band_slice]).view(np.uint16)
            matches += (values[left] == values[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
