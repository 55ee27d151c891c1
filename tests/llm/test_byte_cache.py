"""Tests that ByteCache never returns an incorrect value, although it may evict entries."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wreckoner.llm.byte_cache import ByteCache

# Use a small alphabet with NUL so keys often differ only in length or past the fixed-width field.
STRINGS = st.tuples(
    st.sampled_from([b"", b"a" * 21]), st.lists(st.sampled_from([b"\0", b"a"]))
)
STRINGS = STRINGS.map(lambda parts: parts[0] + b"".join(parts[1]))


def binary(strings) -> pa.Array:
    return pa.array(list(strings), pa.large_binary())


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(STRINGS, STRINGS), st.lists(STRINGS), st.sampled_from([1, 3, 1000])
)
def test_cache_hits_return_stored_values(entries, extra_keys, n_slots):
    cache = ByteCache(n_slots)
    lookup_keys = [*entries, *extra_keys]
    cache.put(binary(entries), binary(entries.values()))
    hit_mask, values = cache.get(binary(lookup_keys))
    assert values.to_pylist() == [
        entries[key] for key, hit in zip(lookup_keys, hit_mask) if hit
    ]


def test_skips_oversized_entries_and_empty_keys():
    entries = {
        b"k" * 23: b"v" * 23,
        b"no value": b"",
        b"k" * 24: b"v",
        b"k": b"v" * 24,
        b"": b"v",
    }
    cache = ByteCache(1000)
    cache.put(binary(entries), binary(entries.values()))
    assert cache.get(binary(entries))[0].tolist() == [True, True, False, False, False]
