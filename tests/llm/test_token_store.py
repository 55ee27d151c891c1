"""Tests that token ids match the reference tokenizer on full texts and round-trip through ORC."""

from __future__ import annotations

import random
import struct
import zlib
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wreckoner.llm.queries import read_table, stored_token_ids
from wreckoner.llm.token_store import TokenStore, default_tokenizer_path
from wreckoner.llm.tokenizing import Encoder
from wreckoner.session import session_settings

FRAGMENTS = [*" \n\t\r.,!'\"éàß1  \x85\x1c😀", "'s", "'ll", "the", "A", "<|endoftext|>"]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = (
        default_tokenizer_path().with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(
        tokenizer_json, remembered_pieces=20
    )


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    offsets, ids = tokenizers_of(name)[1].encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    long_text = generate_text(random.Random(1), 60_000, "bb")
    rows = [
        (-5, "x"),
        (1, None),
        (2, ""),
        (3, "twice!"),
        (3, "twice!"),
        (2**40, long_text),
        (None, "y"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = TokenStore.write(docs, str(tmp_path / "store"), end_id=7).read().collect()
    expected_ids = [reference_token_ids(text) + [7] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected_ids)
    ]


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path / "store"))
    assert store.read().collect() == store.covering(0, 10).collect() == []


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        return TokenStore.write(
            docs, str(tmp_path_factory.mktemp("orc") / "s"), stripe_bytes=2**16
        )


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return max(metrics.apply("numOutputRows").value() for metrics in leaf_metrics)


def test_indexes_and_bloom_filters_prune_row_groups(spark, striped):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert [row.doc_id for row in striped.lookup([31_000]).collect()] == [31_000]
        assert count_scanned_rows(striped.lookup([31_000])) <= 1000
        # This absent id is within a row group's min/max range, so only the Bloom filter can prune it.
        assert count_scanned_rows(striped.lookup([31_001])) <= 1


def test_reads_stripes_of_single_file_in_parallel(spark, striped):
    assert striped.shards().count() == 1
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        partition_counts_df = (
            striped.read()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        counts = [row["count"] for row in partition_counts_df.collect()]
    assert len(counts) > 2 and sum(counts) == 20_000


def test_covering_returns_rows_overlapping_token_range(striped):
    rows = sorted(striped.covering(5000, 5200).collect())
    assert rows[0].start <= 5000 < rows[1].start
    assert rows[-1].start < 5200 <= rows[-1].start + rows[-1].n_tokens


def test_stored_tokens_match_reference_on_sample_documents(
    spark, data_root, as_on_a_cluster
):
    data_dir = str(data_root / "sf0.001")
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_table(spark, data_dir, "documents").collect()):
        ids = reference_token_ids(text) + [0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            sorted(map(tuple, stored_token_ids(spark, data_dir).collect())) == expected
        )
