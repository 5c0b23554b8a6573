"""Build a bin-packing plan for sequences using only the histogram of piece lengths.

Runtime and plan size scale with the sequence length rather than the number of pieces, because each layout is repeated
until too few pieces of one of its lengths remain.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingLayout(NamedTuple):
    """A layout repeated ``sequences`` times, with ``pieces[length]`` pieces of each length per sequence."""

    pieces: Counter[int]
    sequences: int


def plan_layouts(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Fill sequences exactly where possible, longest pieces first, then pack the rest with best-fit decreasing."""
    inventory = _PieceInventory(length_counts, capacity)
    layouts = []
    leftover_counts = {}
    for length in sorted(length_counts, reverse=True):
        while available := int(inventory.counts[length]):
            # Start a sequence with several short pieces so that three more can fill the remaining gap.
            initial_count = min(available, max(1, capacity // length - 2))
            inventory.change(length, -initial_count)
            complement = inventory.take_complement(capacity - initial_count * length)
            if complement is None:
                leftover_counts[length] = available
                inventory.change(length, initial_count - available)
            else:
                piece_counts = Counter({length: initial_count}) + Counter(complement)
                layouts.append(
                    PackingLayout(
                        piece_counts, 1 + inventory.take_repeats(piece_counts)
                    )
                )
    return layouts + best_fit_decreasing(leftover_counts, capacity)


class _PieceInventory:
    """Unassigned pieces, with a subset-sum table counting the ways that one, two or three of them reach each total."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove pieces. At most three per length are indexed, since no combination uses more."""
        indexed_before = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        indexed_after = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        for _ in range(indexed_after - indexed_before):
            for size in range(MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(indexed_before - indexed_after):
            for size in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_complement(self, gap: int) -> list[int] | None:
        """Take the fewest pieces that sum to ``gap``, preferring similar lengths to save short pieces for small gaps."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        if not len(subset_sizes):
            return None
        selected_lengths = []
        for num_remaining in reversed(range(subset_sizes[0])):
            candidates = np.flatnonzero(
                (self.counts[: gap + 1] > 0) & (self._ways[num_remaining, gap::-1] > 0)
            )
            for length in candidates[
                np.argsort(abs(candidates * (num_remaining + 1) - gap), kind="stable")
            ].tolist():
                self.change(length, -1)
                if self._ways[num_remaining, gap - length]:
                    break
                # Backtrack: filling the rest of the gap would require reusing this piece.
                self.change(length, 1)
            selected_lengths.append(length)
            gap -= length
        return selected_lengths

    def take_repeats(self, piece_counts: Counter[int]) -> int:
        """Take this combination of pieces as many times as the inventory allows, and return the repeat count."""
        repeats = min(
            int(self.counts[length]) // count for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            self.change(length, -count * repeats)
        return repeats


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are processed together."""
    bins: list[tuple[int, PackingLayout]] = []
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=_remaining_capacity)
            fits_existing_bin = index < len(bins)
            free_space, layout = (
                bins.pop(index)
                if fits_existing_bin
                else (capacity, PackingLayout(Counter(), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(layout.sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingLayout(
                        layout.pieces + Counter({length: per_sequence}), num_filled
                    ),
                ),
                key=_remaining_capacity,
            )
            if fits_existing_bin and num_filled < layout.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingLayout(layout.pieces, layout.sequences - num_filled),
                    ),
                    key=_remaining_capacity,
                )
    return [layout for _, layout in bins]


def _remaining_capacity(entry: tuple[int, PackingLayout]) -> int:
    return entry[0]
