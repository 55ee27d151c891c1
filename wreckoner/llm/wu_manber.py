"""Multi-pattern search for equal-length patterns in a sequence of symbols.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). A window slides
over the sequence, and its suffix block determines how far it can shift without skipping a match.
When the shift is zero, the same block selects a bucket of candidate patterns. The candidates are
filtered by prefix block and then verified by direct comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wreckoner.llm.arrays import iter_bounded_slices, concat_ranges

_BLOCK = 3

# Segment length in symbols. Each segment has its own window, and all windows advance in lockstep.
_STRETCH = 192

_COMPARISON_BATCH_SIZE = 2**16


class WuManber:
    """A matcher for the rows of ``patterns``, a matrix of non-negative 32-bit symbols."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(_BLOCK, (self.length + 1) // 2)
        self._longest_shift = self.length - self._block + 1
        self._bits = (8 * len(patterns) * self._longest_shift).bit_length()

        self._shifts = np.full(
            2**self._bits, self._longest_shift, np.min_scalar_type(self.length)
        )
        for start in range(self._longest_shift):
            block_hashes = self._hash(patterns[:, start : start + self._block])
            self._shifts[block_hashes] = self._longest_shift - 1 - start

        keys = self._bucket_keys(
            patterns[:, -self._block :], patterns[:, : self._block]
        )
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlaps, as batches of start positions and pattern IDs."""
        if len(symbols) < self.length:
            return
        blocks = sliding_window_view(symbols, self._block)
        windows = sliding_window_view(symbols, self.length)
        suffix_blocks = blocks[self._longest_shift - 1 :]
        starts = self._stops(suffix_blocks)

        keys = self._bucket_keys(suffix_blocks[starts], blocks[starts])
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in iter_bounded_slices(bucket_sizes, _COMPARISON_BATCH_SIZE):
            positions = np.repeat(starts[batch], bucket_sizes[batch])
            pattern_ids = self._by_bucket[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_match = (windows[positions] == self._patterns[pattern_ids]).all(axis=1)
            yield positions[is_match], pattern_ids[is_match]

    def _stops(self, suffix_blocks: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(suffix_blocks), _STRETCH)
        segment_ends = np.minimum(cursors + _STRETCH, len(suffix_blocks))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._hash(suffix_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(
        self, suffix_blocks: np.ndarray, prefix_blocks: np.ndarray
    ) -> np.ndarray:
        return self._hash(suffix_blocks) << self._bits | self._hash(prefix_blocks)

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for column in blocks.T:
            hashes = (hashes + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> 64 - self._bits).view(np.int64)
