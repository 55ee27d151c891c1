"""Tests that temperature mixing reaches the target entropy and samples rows by source weight."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns
from tests.support import get_physical_plan
from wreckoner.llm.mixing import TemperatureMix

N_DOCS = {"web": 1500, "books": 300, None: 120, "": 60}
MAX_DOC_TOKENS = 20


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = Counter(N_DOCS).elements()
    return [
        (n, "w " * rng.randint(1, MAX_DOC_TOKENS), None, source)
        for n, source in enumerate(sources)
    ]


def test_weights_reach_target_entropy(spark, rows):
    mix = TemperatureMix(target_entropy=0.9, max_epochs=None)
    plan = mix.plan(documents(spark, rows)).collect()
    weights = np.array([row.weight for row in plan])
    raw_weights = np.array([row.source_tokens**row.exponent for row in plan])
    assert weights == pytest.approx(raw_weights / raw_weights.sum())
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.9, abs=1e-6
    )


def test_sampling_fills_source_quotas_within_max_epochs(spark, rows, either_route):
    mix = TemperatureMix(target_entropy=0.99, max_epochs=2.5, block_tokens=200)
    docs = documents(spark, rows)
    plan = collect_by_id(mix.plan(docs), "source")
    sampled_rows = mix.apply(docs.repartition(5)).collect()
    assert plan[""].quota / plan[""].source_tokens == pytest.approx(2.5, abs=0.005)
    for source, source_plan in plan.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert (
            0
            <= source_plan.quota - sum(row.n_tokens for row in source_rows)
            < MAX_DOC_TOKENS
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        epochs = source_plan.quota // source_plan.source_tokens
        assert {doc_counts[row[0]] for row in rows if row[3] == source} == {
            epochs,
            epochs + 1,
        }

    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert all(0 <= row.position <= 1 for row in sampled_rows)
    first_half = [row for row in sampled_rows if row.position < 0.5]
    web_share = sum(r.n_tokens for r in first_half if r.source == "web") / sum(
        r.n_tokens for r in first_half
    )
    assert web_share == pytest.approx(plan["web"].weight, abs=0.12)


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", None, "s")] * 2 + [
        (None, "c " * 500_000, None, "s"),
        (2, None, None, "s"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, "", None, "no tokens")])
    )
    mixed_df = TemperatureMix(budget=2).resample(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}
    assert {row.epoch for row in TemperatureMix(budget=2).apply(docs).collect()} == {
        0,
        1,
    }
    assert TemperatureMix().apply(documents(spark, [])).collect() == []


def test_resample_with_precomputed_counts_avoids_shuffle_and_python_udfs(spark):
    docs = spark.range(40).selectExpr(
        "id doc_id", "'' text", "string(id < 10) source", "5 size"
    )
    mixed_df = TemperatureMix(tokens_column="size").resample(docs)
    assert not [
        keyword
        for keyword in ("hashpartitioning", "Python", "Arrow")
        if keyword in get_physical_plan(mixed_df)
    ]
    assert Counter(row.source for row in mixed_df.collect()) == {
        "true": 20,
        "false": 20,
    }


@pytest.mark.parametrize(
    "settings", [{"budget": 0}, {"budget": 5}, {"target_entropy": 1.1}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        TemperatureMix(**settings)
