"""MinHash LSH with tensored banding: the executor-side logic.

Standard banding computes independent minhashes for every hash table. Here each text gets ``m``
half-keys of a few minhashes each, and every pair of half-keys forms the key of one table. This
gives m(m-1)/2 tables from roughly the square root of the usual number of minhashes (Andoni and
Indyk, "Efficient algorithms for substring near neighbor problem", 2006). Texts are partitioned by
the first half of a key, then bucketed by the second half within each task (Sundaram et al.,
"Streaming similarity search over one billion tweets", 2013), which reduces shuffle volume by the
same factor.

Each text also gets a parity bitmap, in which every shingle flips one bit. The Hamming distance
between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al.,
"Bitmap filter", 2020). This prunes most false positives without reading the texts, and never drops
a true match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from wreckoner.llm.arrays import (
    iter_bounded_slices,
    count_pairs,
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64_mix,
    to_list_array,
)
from wreckoner.llm.tasks import Columns
from wreckoner.llm.words import WHITESPACE, Words, text_bytes

SKETCH_DDL = "n_shingles long, fingerprint binary, halves array<long>, parity binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2**11
_PAIR_BATCH_SIZE = 2**15
_PARITY_WORD_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash sketcher with a configurable similarity threshold and false negative rate.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set
    holds its distinct shingles of ``shingle_words`` words; a shorter text forms a single shingle.
    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    The number of half-keys is chosen so that a pair exactly at the threshold shares no bucket with
    probability at most ``max_miss``. That probability drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes_per_half: int = 4
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.max_miss < 1):
            raise ValueError("threshold and max_miss must lie between 0 and 1")

    @cached_property
    def n_halves(self) -> int:
        p_match = self.threshold**self.hashes_per_half
        p_differ = 1 - p_match
        miss_probs = (
            (m, p_differ**m + m * p_match * p_differ ** (m - 1)) for m in count(2)
        )
        return next(m for m, p_miss in miss_probs if p_miss <= self.max_miss)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_DDL`` columns. Identical shingle sets get the same fingerprint."""
        n_hashes = self.n_halves * self.hashes_per_half
        multipliers = (
            splitmix64_mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.full((len(texts), n_hashes), 2**32 - 1, np.uint32)
        shingle_counts, fingerprints, bitmaps = [], [], []
        for signature, shingles in zip(signatures, self._hashed_sets(texts)):
            # Each odd multiplier permutes the odd integers, and no value is always the minimum.
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None]
                    * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
            n_bits = max(64, 2 ** (2 * len(shingles)).bit_length())
            flip_counts = np.bincount(
                (shingles & n_bits - 1).view(np.int64), minlength=n_bits
            )
            bitmaps.append(np.packbits(flip_counts.astype(np.uint8) & 1).tobytes())
            fingerprints.append(xxh3_128_digest(shingles))
            shingle_counts.append(len(shingles))

        half_keys = np.tile(np.arange(self.n_halves, dtype=np.uint64) << 32, len(texts))
        for column in signatures.reshape(-1, self.hashes_per_half).T:
            half_keys = splitmix64_mix(half_keys + column)
        return {
            "n_shingles": shingle_counts,
            "fingerprint": fingerprints,
            "halves": to_list_array(
                np.arange(len(texts) + 1) * self.n_halves, half_keys.view(np.int64)
            ),
            "parity": bitmaps,
        }

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = Words.split(texts, WHITESPACE)
        # Pad short texts to the shingle length so that they produce exactly one shingle.
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        offsets = counts_to_offsets(lengths)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = shingles * _MULTIPLIER + padded[shift : shift + len(shingles)]
        shingles = splitmix64_mix(shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes = np.sort(
                shingles[start : max(start, stop - self.shingle_words + 1)]
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set. The text must contain at least one word."""
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(self.shingle_words)))) or {
            tuple(words)
        }

    def are_linked(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        threshold = self._exact_threshold
        return overlap * threshold.denominator >= threshold.numerator * (
            len(left) + len(right) - overlap
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))


class Tiles:
    """Candidate pair generator for a batch of sketches grouped by ``tile``.

    Sketches in the same tile share the half-key at index ``position``. ``tags`` holds all of a
    sketch's half-keys, truncated to 32 bits.
    """

    def __init__(self, rows: pa.RecordBatch, threshold: float):
        self._rows, self._threshold = rows, threshold
        self._ids = rows["doc_id"].to_numpy()
        self._sizes = rows["n_shingles"].to_numpy()
        self._tags = from_list_array(rows["tags"])[1].reshape(len(rows), -1)
        parity, offsets = text_bytes(rows["parity"])
        self._parity = np.frombuffer(parity, np.uint64)
        self._parity_offsets = offsets // 8
        self._parity_words = np.diff(self._parity_offsets)

        # Build one entry per sketch and per hash table whose key starts with the tile's half-key.
        is_later = np.arange(self._tags.shape[1]) > rows["position"].to_numpy()[:, None]
        self._members, self._seconds = np.nonzero(is_later)
        second_halves = (self._seconds << 32) + self._tags[is_later].view(np.uint32)
        first_halves = rows["tile"].to_numpy()[self._members]
        self._keys = first_halves ^ splitmix64_mix(second_halves.view(np.uint64)).view(
            np.int64
        )

    def spanning_pairs(self) -> Columns:
        """Return a sparse set of candidate pairs that, if verified, connects most of each bucket.

        Each bucket member is paired with the first member and with its predecessor. Pairs that
        pass the bitmap filter are reduced to a spanning forest, preferring the likeliest matches.
        """
        order = np.lexsort((self._ids[self._members], self._keys))
        members = self._members[order]
        starts, sizes = find_runs(self._keys[order])
        tail_indices = concat_ranges(starts + 1, sizes - 1)
        partner_indices = np.concatenate(
            [np.repeat(starts, sizes - 1), tail_indices - 1]
        )
        left, right, _ = count_pairs(
            members[partner_indices], np.tile(members[tail_indices], 2)
        )

        distance = self._strain(left, right)
        left = self._ids[left]
        right = self._ids[right]
        distance = np.ceil(distance * 10).clip(8)
        order = np.lexsort((right, left, distance))
        order = order[find_runs(left[order], right[order])[0]]
        order = order[distance[order] <= 10]
        return _build_spanning_forest(left[order].tolist(), right[order].tolist())

    def crossing_pairs(self) -> Iterator[Columns]:
        """Yield all pairs that share a bucket, differ in ``label`` and pass the bitmap filter.

        A pair is emitted only for the first hash table in which it collides. If a tile holds two
        blocks, identified by ``side``, only cross-block pairs are emitted.
        """
        labels = self._rows["label"].to_numpy()
        sides = self._rows["side"].to_numpy()
        order = np.lexsort((labels[self._members], self._keys))
        members = self._members[order]
        keys = self._keys[order]
        second_positions = self._seconds[order]
        label_ends = _find_run_ends(keys, labels[members])
        n_partners = _find_run_ends(keys) - label_ends

        for chunk in iter_bounded_slices(n_partners, _PAIR_BATCH_SIZE):
            entries = np.repeat(np.arange(chunk.start, chunk.stop), n_partners[chunk])
            left = members[entries]
            right = members[concat_ranges(label_ends[chunk], n_partners[chunk])]
            side_mask = sides[left] + sides[right] == 0
            entries = entries[side_mask]
            left = left[side_mask]
            right = right[side_mask]
            is_earlier = (
                np.arange(self._tags.shape[1]) < second_positions[entries, None]
            )
            is_first_collision = (
                (self._tags[left] == self._tags[right]) & is_earlier
            ).sum(axis=1) == 1
            left = left[is_first_collision]
            right = right[is_first_collision]
            passes_filter = self._strain(left, right) <= 1
            yield {
                "a": self._ids[left[passes_filter]],
                "b": self._ids[right[passes_filter]],
            }

    def _strain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference, relative to the maximum for a match."""
        max_distance = (self._sizes[left] + self._sizes[right]) * (1 - self._threshold)
        max_distance = max_distance / (1 + self._threshold) + 1e-6
        lower_bound = abs(self._sizes[left] - self._sizes[right])
        widths = np.minimum(self._parity_words[left], self._parity_words[right])
        widths[lower_bound > max_distance] = 0
        for width in np.unique(widths[widths > 0]):
            pairs = np.flatnonzero(widths == width)
            sketch_indices, inverse = np.unique(
                [left[pairs], right[pairs]], return_inverse=True
            )
            bitmaps = self._folded(sketch_indices, width)
            for chunk in iter_bounded_slices(widths[pairs], _PARITY_WORD_BATCH_SIZE):
                popcounts = np.bitwise_count(
                    bitmaps[inverse[0, chunk]] ^ bitmaps[inverse[1, chunk]]
                )
                hamming_distance = popcounts.sum(axis=1, dtype=np.int64)
                lower_bound[pairs[chunk]] = np.maximum(
                    lower_bound[pairs[chunk]], hamming_distance
                )
        return lower_bound / max_distance

    def _folded(self, sketch_indices: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the bitmaps to ``width`` 64-bit words, as if they were built at that size."""
        n_words = self._parity_words[sketch_indices]
        segments = self._parity[
            concat_ranges(self._parity_offsets[sketch_indices], n_words)
        ].reshape(-1, width)
        return np.bitwise_xor.reduceat(
            segments, counts_to_offsets(n_words // width)[:-1]
        )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(*columns)
    return np.repeat(starts + sizes, sizes)


def _build_spanning_forest(left: list[int], right: list[int]) -> Columns:
    """Run union-find over the edges in input order, keeping those that merge two trees."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    forest = {"a": [], "b": []}
    for a, b in zip(left, right):
        root_a, root_b = find_root(a), find_root(b)
        if root_a != root_b:
            parents[root_b] = root_a
            forest["a"].append(a)
            forest["b"].append(b)
    return forest
