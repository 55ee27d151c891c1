"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm.token_store import TokenStore
from wreckoner.operators.frames import small_frame
from wreckoner.sources.scratch import materialize

BENCHMARK_QUESTION = generate_text(random.Random(0), 30, "cc")


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = small_frame(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 100), "aa", "small" if n < 20 else "large")
        for n in range(100)
    ]
    bad_rows = [
        (100, None),
        (101, "12 34"),
        (102, clean_rows[0][1] + " more"),
        (103, f"so {BENCHMARK_QUESTION}"),
    ]
    rows = [*clean_rows, clean_rows[5], *[(*row, "cc") for row in bad_rows]]
    docs = with_conflicting_columns(documents(spark, rows))
    data_dir = write_tables(spark, tmp_path, docs)
    id_counts_by_stage = []

    def materialize_spy(df, staging_dir):
        materialized_df = materialize(df, staging_dir)
        assert materialized_df.dtypes == docs.dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in materialized_df.collect())
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    result = collect_by_id(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    )
    language_filtered, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert language_filtered == Counter([*range(100), 5, 102, 103])
    assert deduplicated == Counter([*range(100), 103])
    assert decontaminated == Counter(range(100))
    assert (
        set(mixed.values()) == {1} and len(mixed) == 80 and set(range(20)) <= set(mixed)
    )
    assert result.keys() == mixed.keys()
    assert TokenStore(spark, str(tmp_path / "tokens")).read().count() == 80


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.collect() == []
