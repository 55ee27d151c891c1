"""Tests for the array helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import alphanumeric_words
from wreckoner.llm.arrays import iter_bounded_slices
from wreckoner.llm.tasks import rebatch_by_key
from wreckoner.llm.words import NOT_ALPHANUMERIC, Words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ9 \n_\0éİ 😀"), max_size=6))
def test_word_splitting_matches_regex_reference(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    for text, start, stop in zip(texts, words.offsets, words.offsets[1:]):
        assert words.values[start:stop].to_pylist() == alphanumeric_words(text)
        byte_spans = zip(words.starts[start:stop], words.ends[start:stop])
        assert [
            text.encode()[a:b].lower() for a, b in byte_spans
        ] == alphanumeric_words(text)


def test_oversized_item_gets_its_own_slice():
    slices = iter_bounded_slices(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3])]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3]]
