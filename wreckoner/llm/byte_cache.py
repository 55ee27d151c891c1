"""A cache of short byte strings with vectorised lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wreckoner.llm.arrays import counts_to_offsets, splitmix64_mix
from wreckoner.llm.words import split_at_offsets, text_bytes

# Fixed width of a key or value field. The last byte stores the length.
_FIELD_BYTES = 24
_LENGTH_MASKS = np.arange(_FIELD_BYTES) < np.arange(_FIELD_BYTES + 1)[:, None]


class ByteCache:
    """Direct-mapped cache with ``n_slots`` 48-byte slots. A collision evicts the existing entry.

    Keys are compared in full, so there are no false positives. Empty keys, and keys or values
    longer than 23 bytes, are never cached.
    """

    def __init__(self, n_slots: int):
        self._slots = np.zeros(n_slots, f"V{2 * _FIELD_BYTES}")

    def get(self, keys: pa.Array) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return a boolean hit mask for the keys and the cached values for the hits."""
        query_keys = _to_fixed_width(keys)
        entries = (
            self._slots.take(self._places(query_keys))
            .view(np.uint8)
            .reshape(-1, 2, _FIELD_BYTES)
        )
        is_hit = query_keys[:, -1] > 0
        for query, stored in zip(
            query_keys.view(np.uint64).T, entries[:, 0].view(np.uint64).T
        ):
            is_hit &= query == stored
        values = entries[:, 1].compress(is_hit, axis=0)
        lengths = values[:, -1].astype(np.int64)
        value_bytes = values[_LENGTH_MASKS.take(lengths, axis=0)]
        return is_hit, split_at_offsets(
            value_bytes.tobytes(), counts_to_offsets(lengths)
        )

    def put(self, keys: pa.Array, values: pa.Array) -> None:
        keys = _to_fixed_width(keys)
        values = _to_fixed_width(values)
        fits = np.maximum(keys[:, -1], values[:, -1]) < _FIELD_BYTES
        entries = np.hstack([keys, values]).view(self._slots.dtype).ravel()
        self._slots[self._places(keys)[fits]] = entries[fits]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.view(np.uint64).T:
            hashes = splitmix64_mix(hashes + part)
        return (hashes % len(self._slots)).view(np.int64)


def _to_fixed_width(strings: pa.Array) -> np.ndarray:
    """Zero-pad strings to fixed-width fields. Oversized strings store ``_FIELD_BYTES`` as length."""
    data, offsets = text_bytes(strings)
    lengths = np.diff(offsets).clip(max=_FIELD_BYTES)
    padded = data + bytes(_FIELD_BYTES)
    sliding_windows = np.ndarray(
        len(data) + 1, f"V{_FIELD_BYTES}", padded, strides=(1,)
    )
    fields = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, _FIELD_BYTES)
    fields *= _LENGTH_MASKS.take(lengths, axis=0)
    fields[:, -1] = lengths
    return fields
