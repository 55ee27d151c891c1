"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm.quality import CoTraining
from wreckoner.llm.queries import read_table
from wreckoner.operators.frames import small_frame


def create_labels_df(spark, rows):
    return small_frame(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy_and_calibration(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    scores = collect_by_id(CoTraining().score(docs, labels.where("doc_id % 7 = 0")))
    held_out = labels.where("doc_id % 7 <> 0").collect()
    assert len(scores) == docs.count()
    for quality in (0, 1):
        predictions = [
            scores[row.doc_id].kept for row in held_out if row.quality == quality
        ]
        assert abs(np.mean(predictions) - quality) < 0.08
    assert (
        np.mean([(scores[row.doc_id].score - row.quality) ** 2 for row in held_out])
        < 0.015
    )


def test_pseudo_labels_train_metadata_view_on_unlabelled_sources(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        source = ["library", "spam", "new library", "new spam"][doc_id % 4]
        text = generate_text(rng, 80)
        rows.append((doc_id, text.upper() if "spam" in source else text, "aa", source))
    docs = documents(spark, rows)
    labels = create_labels_df(spark, [(n, 1 - n % 2) for n in range(400) if n % 4 < 2])

    def compute_metadata_score_gap(model):
        scores = dict(model.score(docs).select("doc_id", "metadata_score").collect())
        return np.mean([scores[n] - scores[n + 1] for n in range(2, 1200, 4)])

    baseline = CoTraining(exchanges=0).fit(docs, labels)
    co_trained = CoTraining().fit(docs, labels)
    assert baseline.n_pseudo_labels == (0, 0) and min(co_trained.n_pseudo_labels) > 900
    assert (
        abs(compute_metadata_score_gap(baseline)) < 0.1
        and compute_metadata_score_gap(co_trained) > 0.8
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 50) if n % 2 else "$$$ ### " * 40, "aa", "s")
        for n in range(40)
    ]
    edge_cases = [
        (40, None),
        (41, ""),
        (42, "x"),
        (42, "x"),
        (None, "y"),
        (43, generate_text(rng, 300_000)),
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (40, None),
        (42, 0),
        (42, 1),
        (None, 1),
        (99, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_cases))
    scores = (
        CoTraining(max_calibration_rows=5)
        .score(docs, create_labels_df(spark, labels))
        .collect()
    )
    assert len(scores) == 46 and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.kept == row.doc_id % 2 for row in scores if row.doc_id in [*range(40), 43]
    )


def test_handles_empty_inputs(spark):
    trainer = CoTraining(exchanges=1)
    assert (
        trainer.score(documents(spark, []), create_labels_df(spark, [(1, 1)])).collect()
        == []
    )
    scores_df = trainer.score(
        documents(spark, [(1, "text")]), create_labels_df(spark, [])
    )
    assert scores_df.collect() == [(1, 0.5, 0.5, 0.5, True)]
