"""Tests for benchmark decontamination, checked against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    alphanumeric_words,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm.decontamination import drop_contaminated, find_contamination
from wreckoner.llm.wu_manber import WuManber
from wreckoner.operators.frames import small_frame


def benchmark(spark, items):
    return small_frame(spark, items, "item_id long, text string")


def brute_force_contamination(text, items):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        size = min(13, len(item_words))
        ngrams = (
            {tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)}
            if item_words
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 13])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 3000, np.int32)
    patterns = np.array(
        [symbols[n : n + length] for n in (0, 190, 191, 1500, 3000 - length)]
    )
    matches = [
        pair for batch in WuManber(patterns).find(symbols) for pair in zip(*batch)
    ]
    assert sorted(matches) == [
        (start, pattern_id)
        for start in range(3001 - length)
        for pattern_id, pattern in enumerate(patterns)
        if (symbols[start : start + length] == pattern).all()
    ]


@pytest.mark.parametrize("block_bytes", [200, 2**20])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, size, "cc"))
        for n, size in enumerate([1, 2, 5, 12, 13, 14, 40] * 2)
    ]
    items += [
        (100, items[6][1]),
        (6, generate_text(rng, 20)),
        (None, generate_text(rng, 20)),
        (8, None),
        (9, "?!"),
    ]

    def generate_excerpt():
        words = (rng.choice(items)[1] or "").split()
        return (
            rng.choice([" ", ",\n", "_"])
            .join(words[rng.randint(0, 3) :])
            .replace("e", "E")
        )

    def generate_document():
        return " ".join(
            rng.choice([generate_excerpt(), generate_text(rng, 60)]) for _ in range(4)
        )

    texts = [generate_document() for _ in range(150)]
    item_words = items[4][1].split()
    texts += [None, "", "...", " ".join(item_words[:6]), " ".join(item_words[6:])]
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    actual = collect_by_id(
        find_contamination(docs, benchmark(spark, items), block_bytes=block_bytes)
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items)
        for span in row.spans:
            passage = text.encode()[span.start_byte : span.end_byte].decode()
            assert (
                alphanumeric_words(passage)
                == alphanumeric_words(text)[span[0] : span[1]]
            )


def test_drop_contaminated_handles_threshold_boundary_and_edge_cases(spark):
    item = generate_text(random.Random(2), 13, "bb")
    rows = [(1, item + " x" * 247), (2, item + " x" * 248), (3, "x " * 900_000 + item)]
    rows += [(4, f"{item} " * 20_000), (None, item), (None, None), (5, ""), (5, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, item)]))
    assert clean_df.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == [
        "2",
        "3",
        "5",
        "5",
        "None",
    ]


def test_handles_empty_inputs(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "two words")]))
    row = find_contamination(docs, benchmark(spark, [])).first()
    assert (row.n_words, row.n_hit, row.spans, row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "x")])).collect()
        == []
    )
