"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm import near_duplicates
from wreckoner.llm.minhash import TensoredMinHash
from wreckoner.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wreckoner.operators import skew


def brute_force_groups(
    texts: dict[int, str], threshold_pct: int
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - 4)) if words else []
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of incrementally edited texts, pairs at both thresholds, and edge cases."""
    rng, corpus = random.Random(1), []
    for n_words, n_variants in [(140, 120), (66, 50), (36, 20), (520, 15)]:
        variants = [generate_text(rng, n_words).split()]
        for _ in range(n_variants):
            words = rng.choice(variants)[rng.randint(0, 2) :]
            for _ in range(rng.randint(0, 1 + n_words // 60)):
                words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
            variants.append(words)
        corpus += map(" ".join, variants)
    for pair_id, n_words in enumerate([89, 88, 84, 83]):
        base_words = [f"{pair_id}-{i}" for i in range(104)]
        corpus += [" ".join(base_words), " ".join(base_words[:n_words])]
    corpus += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x y",
        "x y",
        "z " * 50,
    ]
    return dict(zip(rng.sample(range(-50, 2000), len(corpus)), corpus))


def collect_duplicate_groups(spark, texts, threshold, **options):
    docs = documents(spark, texts.items())
    rows_by_id = collect_by_id(
        find_near_duplicate_groups(docs, TensoredMinHash(threshold), **options)
    )
    assert all(
        row.kept == (row.doc_id == row.component_id) for row in rows_by_id.values()
    )
    return {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows_by_id.items()
    }


def test_groups_match_brute_force(spark, texts):
    assert collect_duplicate_groups(spark, texts, 0.8) == brute_force_groups(texts, 80)


def test_groups_match_brute_force_with_split_buckets_and_no_broadcast(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert collect_duplicate_groups(
        spark, texts, 0.85, block_docs=3
    ) == brute_force_groups(texts, 85)


def test_second_pass_finds_all_groups_without_spanning_pairs(spark, texts, monkeypatch):
    def empty_spanning_pairs(search, candidates):
        return candidates.selectExpr("doc_id AS a", "doc_id AS b").limit(0)

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "spanning_pairs", empty_spanning_pairs
    )
    assert collect_duplicate_groups(
        spark, texts, 0.85, block_docs=7
    ) == brute_force_groups(texts, 85)


def test_half_key_collisions_match_binomial_mean_and_variance():
    minhash = TensoredMinHash(0.85)
    word_lists = [[f"{n}-{i}" for i in range(104)] for n in range(3000)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (104, 89)]
    half_keys = np.array(minhash.sketch(pa.array(texts))["halves"].to_pylist())
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    probability = 0.85**4
    assert collisions.mean() == pytest.approx(minhash.n_halves * probability, rel=0.02)
    assert collisions.var() == pytest.approx(
        minhash.n_halves * probability * (1 - probability), rel=0.1
    )
    assert collisions.min() >= 2


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(random.Random(2), 250_000)
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same  text"),
        (3, long_text),
        (4, long_text + " more"),
    ]
    rows += [
        (5, None),
        (6, None),
        (None, "same text"),
        (7, "one version"),
        (7, "another version"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "3",
        "5",
        "6",
        "7",
        "None",
    ]
