"""Vectorized tokenization and word hashing, using NumPy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NON_NEWLINE = byte_class(rb"[^\n]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lists_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """The words of a batch of texts, indexed across the whole batch. A word is a run of the bytes in ``word_bytes``.

    Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``; a null text contains none.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        encoded = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        # A newline delimits words in every byte class. Eight bytes of padding make reads past the final word safe.
        self.raw = b"\n".join([*encoded, b"\n" * 8])
        self.text_starts = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self._edges = np.flatnonzero(np.diff(self.flags(word_bytes), prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def positions(self, words: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to zero-based positions within each word's text."""
        return (words - self.bounds[self.rows[words]]).astype(np.int32)

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets."""
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.raw, np.uint8) & 0xC0 == 0x80)

    def _packed(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each offset into one integer."""
        windows = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return windows[offsets] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across processes."""
        return self._hashes_up_to(self.ends)

    def prefix_hashes(self, num_chars: int) -> np.ndarray:
        """Hash the first ``num_chars`` code points of each word."""
        char_starts = np.flatnonzero(np.frombuffer(self.raw, np.uint8) & 0xC0 != 0x80)
        prefix_ends = char_starts.take(
            self.code_points(self.starts) + num_chars, mode="clip"
        )
        return self._hashes_up_to(np.minimum(self.ends, prefix_ends))

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        sizes = ends - self.starts
        hashes = mix64(
            sizes.astype(np.uint64) * HASH_MULTIPLIERS[0]
            ^ self._packed(self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._packed(self.starts[pending] + offset, sizes[pending] - offset)
            )
            pending = pending[sizes[pending] > offset + 8]
        spans = zip(self.starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.raw[a:b]) for a, b in spans), np.uint64
        )
        return hashes

    def joined(self, start_indices: np.ndarray, length: int) -> pa.Array:
        """Return the space-separated n-gram of ``length`` words at each of ``start_indices``."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.raw)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), max(len(self._edges) - 1, 0), buffers
        )
        columns = (
            words_and_gaps.take(2 * (start_indices + offset))
            for offset in range(length)
        )
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))


class RollingHash:
    """A polynomial rolling hash that hashes any word n-gram in constant time."""

    def __init__(self, words: TokenizedTexts, base: int = HASH_MULTIPLIERS[0]):
        powers = np.cumprod(np.full(len(words), base, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(words) + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        return mix64(
            (self._sums[start_indices + length] - self._sums[start_indices])
            * self._inverse_powers[start_indices]
        )
