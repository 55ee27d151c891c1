"""Tests for top-k search, checked against brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wreckoner.llm.arrays import find_sorted
from wreckoner.llm.queries import read_table, similar_documents
from wreckoner.llm.search import SearchIndex
from wreckoner.llm.wand import Bm25, Shard, TermCounts, build_shards
from wreckoner.operators.frames import small_frame


def brute_force_bm25(docs, queries, k, k1=1.2, b=0.75):
    term_freqs = [
        (n, Counter(alphanumeric_words(text))) for n, text in docs if n is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        t: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for t, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    for query_id, text in queries:
        terms, scored_docs = set(alphanumeric_words(text)), []
        for doc_id, tf in term_freqs:
            length_norm = k1 * (1 - b + b * tf.total() / avg_doc_length)
            term_scores = [
                idf[t] * tf[t] * (k1 + 1) / (tf[t] + length_norm)
                for t in terms & set(tf)
            ]
            scored_docs += (
                [(-round(sum(term_scores), 6), doc_id)] if term_scores else []
            )
        for rank, (neg_score, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            yield query_id, rank, doc_id, -neg_score


def create_queries_df(spark, rows):
    return small_frame(spark, rows, "query_id long, text string")


@pytest.mark.parametrize("k, bm25", [(1, Bm25()), (7, Bm25(k1=2, b=0.3))])
def test_multi_shard_search_matches_brute_force(spark, tmp_path, k, bm25):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(1, 80), rng.choice(["aa", "bb"])))
        for n in range(900)
    ]
    rows += [(n, "tied Copies") for n in range(900, 940)]
    rows += [(950, None), (951, ""), (None, "rare"), (952, "rare th"), (952, "rare th")]
    rows += [(953, "th " * 400_000 + "last")]
    queries = [(n, generate_text(rng, rng.choice([1, 3, 60]))) for n in range(25)]
    queries += [
        (30, "copies, tied!"),
        (31, "rare"),
        (32, "last"),
        (33, None),
        (34, "unknown"),
    ]

    docs = with_conflicting_columns(documents(spark, rows)).repartition(40)
    index = SearchIndex.build(docs, str(tmp_path / "index"))
    actual_df = index.search(
        create_queries_df(spark, [*queries, queries[0], (None, "th")]), k, bm25
    )
    assert_rows(
        actual_df, brute_force_bm25(rows, queries, k, bm25.k1, bm25.b), rel=1e-6
    )


def test_wand_prunes_most_documents(data_root):
    texts = pq.read_table(data_root / "sf0.1/documents.parquet")["text"][
        :4000
    ].to_pylist()
    batch = pa.record_batch({"doc_id": np.arange(4000), "text": texts})
    (columns,) = build_shards(iter([batch]), 10**7)
    row = pa.record_batch(columns).to_struct_array()[0]
    shard = Shard(row, Bm25(), columns["n_words"][0] / 4000)
    term_indices = find_sorted(shard.terms, TermCounts.of(pa.array(texts[5:6])).terms)
    idf = np.log(4000 / row["list_sizes"].values.to_numpy()[term_indices])
    assert shard.top(term_indices, idf, 10, 0)[0][0] == 5
    assert shard.n_scored < 800


def test_handles_empty_inputs(spark, tmp_path):
    empty_index = SearchIndex.build(documents(spark, []), str(tmp_path / "empty"))
    assert empty_index.search(create_queries_df(spark, [(1, "word")])).collect() == []
    index = SearchIndex.build(
        documents(spark, [(1, "word"), (2, None)]), str(tmp_path / "two")
    )
    assert index.search(create_queries_df(spark, [])).collect() == []
    assert [
        row.doc_id
        for row in index.search(create_queries_df(spark, [(1, "word")])).collect()
    ] == [1]


def test_search_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_bm25(rows, [row for row in rows if row.doc_id % 50 == 0], 10)
    assert_rows(similar_documents(spark, data_dir), expected, rel=1e-6)
