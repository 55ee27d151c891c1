"""Tokenize batches of text into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wreckoner.llm.arrays import (
    iter_bounded_slices,
    counts_to_offsets,
    counts_to_parent_indices,
)

# Word separator bytes. Non-ASCII characters are always part of a word.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Intermediate arrays use tens of bytes per input byte, so text is processed in slices of this size.
SLICE_BYTES = 2**20


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy array of the segments of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order, with ASCII letters lowercased.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``. ``starts`` and ``ends``
    give each word's byte range within its source text.
    """

    values: pa.LargeBinaryArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Words:
        data, text_offsets = text_bytes(texts)
        in_word = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), bool
        )
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word > mid_word[:-1])
        ends = np.flatnonzero(in_word > mid_word[1:]) + 1

        values = split_at_offsets(
            data.translate(None, separators).lower(), counts_to_offsets(ends - starts)
        )
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(values, offsets, starts - text_starts, ends - text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return counts_to_parent_indices(self.counts)

    def encoded(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def symbols(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's 1-based index in ``vocabulary``, or 0 for out-of-vocabulary words."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.encoded()
        return hash_words(vocabulary)[indices]


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word that is deterministic across machines."""
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
