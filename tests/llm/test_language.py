"""Tests for language identification on synthetic languages and held-out sample documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm.language import MAX_LANGUAGES, LanguageModel, filter_by_language
from wreckoner.llm.queries import document_languages, read_table


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    return [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 8)
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return LanguageModel.fit(documents(spark, training_rows))


def test_estimates_language_proportions_in_mixed_text(spark, model):
    rng = random.Random(2)
    mixtures = [{"aa": 1}, {"bb": 0.7, "cc": 0.3}, {"cc": 0.5, "aa": 0.3, "bb": 0.2}]
    rows = []
    for doc_id, mixture in enumerate(mixtures):
        words = " ".join(
            generate_text(rng, int(600 * share), lang)
            for lang, share in mixture.items()
        ).split()
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    predictions = collect_by_id(model.identify(documents(spark, rows)))
    for doc_id, mixture in enumerate(mixtures):
        assert [entry.lang for entry in predictions[doc_id].languages] == list(mixture)
        assert dict(predictions[doc_id].languages) == pytest.approx(mixture, abs=0.02)
        assert predictions[doc_id].lang_pred == next(iter(mixture))


def test_penalty_prevents_loanword_from_adding_language(spark, model):
    docs = documents(
        spark, [(1, generate_text(random.Random(3), 300) + " verkeitungsch")]
    )
    assert [entry.lang for entry in model.identify(docs).first().languages] == ["aa"]
    assert [
        entry.lang for entry in model.identify(docs, penalty=0).first().languages
    ] == ["aa", "bb"]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(4), 400_000, "cc")
    texts = [None, "", " 12 €!", "совсем другой язык", "SCHUNG", long_text]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *[(None, "thering")] * 2])
    )
    predictions = sorted(
        model.identify(docs).select("doc_id", "lang_pred", "score").collect(), key=str
    )
    assert [tuple(row[1:]) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in SYLLABLES and predictions[3].score == 0
    assert [row.lang_pred for row in predictions[4:]] == ["bb", "cc", "aa", "aa"]

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "4",
        "5",
        "None",
        "None",
    ]
    single_language_df = filter_by_language(docs, model, languages=["bb"])
    assert [(row.doc_id, row.score) for row in single_language_df.collect()] == [
        (4, "extra")
    ]


def test_fit_ignores_rows_without_label_or_letters(spark, model, training_rows):
    ignored_rows = [(90, "keitung", None), (91, None, "xx"), (92, "123", "yy")]
    refitted_model = LanguageModel.fit(
        documents(spark, training_rows + ignored_rows).repartition(5)
    )
    assert refitted_model.languages == model.languages
    assert np.array_equal(refitted_model.log_odds, model.log_odds)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = LanguageModel.fit(documents(spark, []))
    docs = documents(spark, [(1, "thering"), (2, "42")])
    assert [row.lang_pred for row in empty_model.identify(docs).collect()] == [
        "und",
        "und",
    ]
    assert list(collect_by_id(filter_by_language(docs, empty_model))) == [1]
    assert model.identify(documents(spark, [])).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.fit(
            documents(spark, [(n, "x", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = collect_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "lang")
    )
    predictions = collect_by_id(document_languages(spark, data_dir))
    assert predictions.keys() == labels.keys()
    held_out_ids = [n for n in labels if zlib.crc32(str(n).encode()) % 3 == 1]
    assert {n for n, row in predictions.items() if row.held_out} == set(held_out_ids)
    assert (
        np.mean([predictions[n].lang_pred == labels[n].lang for n in held_out_ids])
        > 0.97
    )
