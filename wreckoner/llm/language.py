"""Language identification for documents that may mix several languages.

Each language is a distribution over the byte n-grams of its words, and a document is a mixture of
languages. Expectation-maximisation (EM) estimates the mixture weights for a set of languages, and a
language is added only if it improves the log-likelihood by more than a penalty (based on Lui, Lau
and Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.llm.arrays import (
    count_pairs,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
)
from wreckoner.llm.tasks import (
    Batches,
    Columns,
    annotate,
    sum_partition_arrays,
    as_valid_utf8,
)
from wreckoner.llm.words import (
    NOT_ALPHABETIC,
    SLICE_BYTES,
    Words,
    text_bytes,
    text_slices,
)

UNDETERMINED = "und"

# The model uses half a megabyte per language, regardless of training set size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS

_MAX_NGRAM_SIZE = 4

# Probability mass that each language reserves for unseen n-grams.
_SMOOTHING_WEIGHT = 0.02

# Floor on a word's likelihood relative to its best language, as it may be a name or a loanword.
_LOANWORD_ODDS = 1e-4

# EM has converged when no mixture weight changes by more than this in one iteration.
_TOLERANCE = 1e-4

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_DDL = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. ``log_odds[language, bucket]`` is relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> LanguageModel:
        """Fit a model from the n-gram counts of ``text``, grouped by ``lang``.

        Rows with a null label or no letters are ignored. Duplicate rows are counted each time.
        Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        labelled_df = labelled_df.select(as_valid_utf8("lang"), as_valid_utf8()).where(
            "lang IS NOT NULL"
        )
        label_rows = (
            labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(sorted(row.lang for row in label_rows))

        def count_ngrams(batches: Batches) -> np.ndarray:
            counts = np.zeros((len(languages), _BUCKETS))
            for batch in batches:
                for language in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    for text_slice in text_slices(texts):
                        counts[languages.index(language.as_py())] += _count_ngrams(
                            texts[text_slice]
                        )
            return counts

        train_df = labelled_df.where(F.col("text").rlike(_LETTER_PATTERN))
        counts = sum_partition_arrays(train_df, count_ngrams, len(languages) * _BUCKETS)
        counts = counts.reshape(len(languages), _BUCKETS)
        trained_indices = np.flatnonzero(counts.any(axis=1))
        freq_ratios = (
            _BUCKETS
            * counts[trained_indices]
            / counts[trained_indices].sum(axis=1, keepdims=True)
        )
        log_odds = np.log(
            (1 - _SMOOTHING_WEIGHT) * freq_ratios + _SMOOTHING_WEIGHT
        ).astype(np.float32)
        return cls(tuple(languages[idx] for idx in trained_indices), log_odds)

    def identify(self, docs: DataFrame, penalty: float = 2.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``languages`` columns, based only on each row's text.

        ``languages`` lists the detected languages by descending share of words, and ``lang_pred``
        is the first. Ties are broken by label sort order. Each additional language must improve
        the log-likelihood by more than ``penalty * log(1 + word count)``.
        ``score`` is the top share times the fraction of words that resemble any trained language,
        so an unknown script scores near 0. Text that is null or has no letters is labelled ``und``
        with score 0, as is all text if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_languages(texts: pa.Array) -> Columns:
            return broadcast_model.value._judge(texts, penalty)

        # The likelihood matrix is languages x words, so use smaller slices for more languages.
        slice_bytes = SLICE_BYTES * 16 // max(16, len(self.languages))
        return annotate(docs, identify_languages, _PREDICTION_DDL, slice_bytes)

    def _judge(self, texts: pa.Array, penalty: float) -> Columns:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        valid_indices = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        weights = np.zeros((len(texts), len(self.languages) + 1))
        coverage = np.zeros(len(texts))
        if len(valid_indices):
            evidence, coverage[valid_indices] = self._evidence(
                texts.take(valid_indices)
            )
            weights[valid_indices, 1:] = evidence.best_mixture(penalty)

        labels = pa.array([UNDETERMINED, *self.languages])
        doc_indices, lang_indices = np.nonzero(weights)
        order = np.lexsort((-weights[doc_indices, lang_indices], doc_indices))
        components = pa.StructArray.from_arrays(
            [
                labels.take(lang_indices[order]),
                weights[doc_indices, lang_indices][order],
            ],
            ["lang", "share"],
        )
        return {
            "lang_pred": labels.take(weights.argmax(axis=1)),
            "score": (weights.max(axis=1) * coverage).clip(0, 1),
            "languages": to_list_array(
                counts_to_offsets(np.count_nonzero(weights, axis=1)), components
            ),
        }

    def _evidence(self, texts: pa.Array) -> tuple[_WordLikelihoods, np.ndarray]:
        """Return word likelihoods and the fraction of recognised words per text. Each text needs a word."""
        words = _tokenize(texts)
        vocabulary, word_ids = words.encoded()
        offsets, buckets = _hash_ngrams(vocabulary)
        word_log_odds = np.zeros((len(self.languages), len(vocabulary)))
        for lang_log_odds, table in zip(word_log_odds, self.log_odds):
            table = np.append(table, np.float32(0))
            lang_log_odds += np.add.reduceat(
                sum(table.take(bucket_ids) for bucket_ids in buckets), offsets[:-1]
            )
        # Each n-gram size covers the whole word, so average over sizes to avoid overcounting.
        word_log_odds /= _MAX_NGRAM_SIZE
        max_log_odds = word_log_odds.max(axis=0)
        likelihoods = np.exp(word_log_odds - max_log_odds).clip(_LOANWORD_ODDS)

        doc_indices, word_ids, term_counts = count_pairs(words.owners, word_ids)
        coverage = (
            np.bincount(doc_indices, term_counts * (max_log_odds[word_ids] > 0))
            / words.counts
        )
        return (
            _WordLikelihoods(
                likelihoods.take(word_ids, axis=1),
                term_counts,
                np.bincount(doc_indices),
            ),
            coverage,
        )


@dataclass(frozen=True)
class _WordLikelihoods:
    """``likelihoods[language, word]`` for each document's distinct words, in document order."""

    likelihoods: np.ndarray
    repeats: np.ndarray
    n_distinct: np.ndarray

    def of(self, doc_indices: np.ndarray) -> _WordLikelihoods:
        sizes = self.n_distinct[doc_indices]
        word_indices = concat_ranges(
            counts_to_offsets(self.n_distinct)[doc_indices], sizes
        )
        return _WordLikelihoods(
            self.likelihoods.take(word_indices, axis=1),
            self.repeats[word_indices],
            sizes,
        )

    def total(self, word_values: np.ndarray | int) -> np.ndarray:
        """Sum ``word_values`` per document, weighted by term frequency."""
        return np.add.reduceat(
            word_values * self.repeats, counts_to_offsets(self.n_distinct)[:-1], axis=-1
        )

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's likelihood under the mixture ``weights[language, document]``."""
        return (np.repeat(weights, self.n_distinct, axis=1) * self.likelihoods).sum(
            axis=0
        )

    def best_mixture(self, penalty: float) -> np.ndarray:
        """Greedily add languages to each document's likeliest one while the gain exceeds the penalty."""
        single_lang_loglik = self.total(np.log(self.likelihoods))
        active_docs = np.arange(len(self.n_distinct))
        weights = np.zeros_like(single_lang_loglik)
        loglik = single_lang_loglik.max(axis=0)
        weights[single_lang_loglik.argmax(axis=0), active_docs] = 1
        min_gain = penalty * np.log1p(self.total(1))

        evidence = self
        for _ in range(len(weights) - 1):
            current_weights = weights[:, active_docs]
            # Bound each language's gain using only the words it fits better than the current mixture.
            gain_bound = evidence.total(
                np.log(evidence.likelihoods / evidence.mixed(current_weights)).clip(0)
            )
            gain_bound[current_weights > 0] = 0
            candidates = np.flatnonzero(gain_bound.max(axis=0) > min_gain[active_docs])
            active_docs = active_docs[candidates]
            evidence = evidence.of(candidates)
            trial = current_weights[:, candidates]
            trial[
                gain_bound[:, candidates].argmax(axis=0), np.arange(len(candidates))
            ] = 0.25
            trial = evidence.maximise(trial / trial.sum(axis=0))

            trial_loglik = evidence.total(np.log(evidence.mixed(trial)))
            accepted = np.flatnonzero(
                trial_loglik > loglik[active_docs] + min_gain[active_docs]
            )
            active_docs = active_docs[accepted]
            evidence = evidence.of(accepted)
            weights[:, active_docs], loglik[active_docs] = (
                trial[:, accepted],
                trial_loglik[accepted],
            )
            if not len(active_docs):
                break
        return weights.T

    def maximise(self, weights: np.ndarray) -> np.ndarray:
        """Run EM until each document's mixture weights converge. Zero weights stay zero."""
        evidence = self
        active_docs = np.arange(len(self.n_distinct))
        while len(active_docs):
            prev_weights = weights[:, active_docs]
            expected_counts = prev_weights * evidence.total(
                evidence.likelihoods / evidence.mixed(prev_weights)
            )
            weights[:, active_docs] = expected_counts / expected_counts.sum(axis=0)
            unconverged = np.flatnonzero(
                abs(weights[:, active_docs] - prev_weights).max(axis=0) > _TOLERANCE
            )
            evidence = evidence.of(unconverged)
            active_docs = active_docs[unconverged]
        return weights


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), NOT_ALPHABETIC)


def _hash_ngrams(words: pa.LargeBinaryArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Concatenate the space-padded words and hash the n-grams at every byte offset.

    Returns the word offsets and, for each n-gram size, the bucket of the n-gram starting at each
    byte. Padding-only unigrams and n-grams that overrun the padded word get the sentinel ``_BUCKETS``.
    """
    padding, separator = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = text_bytes(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    values = np.frombuffer(data + bytes(_MAX_NGRAM_SIZE), np.uint8)

    def iter_buckets_by_size() -> Iterator[np.ndarray]:
        ngrams = np.zeros(len(data), np.uint32)
        for lookahead in range(_MAX_NGRAM_SIZE):
            ngrams = ngrams << 8 | values[lookahead : lookahead + len(data)]
            buckets = (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
                np.intp
            )
            for from_end in range(1, max(lookahead, 1) + 1):
                buckets[offsets[1:] - from_end] = _BUCKETS
            if not lookahead:
                buckets[offsets[:-1]] = _BUCKETS
            yield buckets

    return offsets, list(iter_buckets_by_size())


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    vocabulary, word_ids = _tokenize(texts).encoded()
    offsets, buckets = _hash_ngrams(vocabulary)
    term_counts = np.repeat(np.bincount(word_ids).astype(float), np.diff(offsets))
    return sum(
        np.bincount(bucket_ids, term_counts, _BUCKETS + 1) for bucket_ids in buckets
    )[:_BUCKETS]


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) that score at least ``min_score``.

    The default threshold keeps an even mixture of two or three languages. Rows with no letters are
    always dropped. If the model has no languages, those are the only rows dropped.
    """
    if not model.languages:
        return docs.where(as_valid_utf8().rlike(_LETTER_PATTERN))
    predictions_df = model.identify(docs.select(F.struct("*").alias("row"), "text"))
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.where(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")
