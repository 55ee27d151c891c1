"""Build inverted index shards and search them with block-max WAND.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). A
document is a pivot only if its score upper bound, summed over the posting lists that may contain
it, reaches the threshold (the current k-th best score). Only pivots are scored, and each better
score raises the threshold.

This implementation is vectorized: cursors advance one array at a time, not one posting at a time.
A query's short posting lists are fully scanned, so they contribute only to the documents they
contain. Long lists, which hold most of the postings, are bounded by the maximum of the document's
block and are read only at pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wreckoner.llm.arrays import (
    count_pairs,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from wreckoner.llm.tasks import Batches, Columns
from wreckoner.llm.words import NOT_ALPHANUMERIC, Words, hash_words, text_slices

SHARD_DDL = (
    "n_docs long, n_words long, doc_ids array<long>, lengths array<long>, "
    "terms array<long>, list_sizes array<int>, postings binary, frequencies binary"
)

# Round scores before comparing them, so that equal scores tie regardless of each shard's
# floating-point summation order.
SCORE_DECIMALS = 6
_SCORE_EPSILON = 10.0**-SCORE_DECIMALS

_BLOCK_DOCS = 8

# A posting list is long if its size is at least the shard's document count divided by this value.
_LONG_POSTING_LIST_DIVISOR = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation, ``b`` length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, frequencies: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


@dataclass(frozen=True)
class TermCounts:
    """Lengths, distinct term counts, term hashes and term frequencies for a batch of texts."""

    lengths: np.ndarray
    n_terms: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        vocabulary, term_indices = words.encoded()
        doc_indices, term_indices, frequencies = count_pairs(words.owners, term_indices)
        terms = hash_words(vocabulary).view(np.int64)[term_indices]
        n_terms = np.bincount(doc_indices, minlength=len(texts))
        return cls(words.counts, n_terms, terms, frequencies.astype("<i4"))

    @classmethod
    def joined(cls, parts: list[TermCounts]) -> TermCounts:
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def commonest_terms(self) -> np.ndarray:
        doc_indices = counts_to_parent_indices(self.n_terms)
        max_frequencies = np.zeros(len(self.lengths), np.int32)
        top_terms = np.zeros_like(self.lengths)
        np.maximum.at(max_frequencies, doc_indices, self.frequencies)
        is_most_frequent = self.frequencies == max_frequencies[doc_indices]
        top_terms[doc_indices[is_most_frequent]] = self.terms[is_most_frequent]
        return top_terms


def build_shards(batches: Batches, shard_postings: int) -> Iterator[Columns]:
    """Index a partition's documents into shards of about ``shard_postings``, one row per shard."""
    doc_ids, term_counts, shard_size = [], [], 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            doc_ids.append(batch["doc_id"][row_slice].to_numpy().copy())
            term_counts.append(TermCounts.of(batch["text"][row_slice]))
            shard_size += len(doc_ids[-1]) + len(term_counts[-1].terms)
            if shard_size >= shard_postings:
                yield _build_inverted_index(
                    np.concatenate(doc_ids), TermCounts.joined(term_counts)
                )
                doc_ids, term_counts, shard_size = [], [], 0
    if term_counts:
        yield _build_inverted_index(
            np.concatenate(doc_ids), TermCounts.joined(term_counts)
        )


def _build_inverted_index(doc_ids: np.ndarray, counts: TermCounts) -> Columns:
    # Cluster documents with similar vocabulary and length to tighten the block-max bounds.
    doc_order = np.lexsort((counts.lengths, counts.commonest_terms()))
    local_doc_ids = np.argsort(doc_order).astype("<i4")
    term_order = np.argsort(counts.terms)
    starts, list_sizes = find_runs(counts.terms[term_order])

    def to_single_row(values: np.ndarray) -> pa.ListArray:
        return to_list_array(np.array([0, len(values)]), values)

    return {
        "n_docs": [len(doc_ids)],
        "n_words": [int(counts.lengths.sum())],
        "doc_ids": to_single_row(doc_ids[doc_order]),
        "lengths": to_single_row(counts.lengths[doc_order]),
        "terms": to_single_row(counts.terms[term_order[starts]]),
        "list_sizes": to_single_row(list_sizes.astype(np.int32)),
        "postings": [np.repeat(local_doc_ids, counts.n_terms)[term_order].tobytes()],
        "frequencies": [counts.frequencies[term_order].tobytes()],
    }


class Shard:
    """An index shard loaded for search, normalized by the corpus-wide average document length."""

    def __init__(self, row: pa.StructScalar, bm25: Bm25, avg_doc_length: float):
        self.terms = row["terms"].values.to_numpy()
        self.n_scored = 0
        self._doc_ids = row["doc_ids"].values.to_numpy()
        self._sizes = row["list_sizes"].values.to_numpy().astype(np.int64)
        self._starts = counts_to_offsets(self._sizes)
        self._postings = np.frombuffer(row["postings"].as_buffer(), "<i4")
        frequencies = np.frombuffer(row["frequencies"].as_buffer(), "<i4")
        relative_lengths = row["lengths"].values.to_numpy() / avg_doc_length
        self._impacts = bm25.impacts(frequencies, relative_lengths[self._postings])

        # Store long lists as a dense document-term matrix for random access at pivots.
        long_indices = np.flatnonzero(
            self._sizes * _LONG_POSTING_LIST_DIVISOR >= len(self._doc_ids)
        )
        self._long_number = np.full(len(self.terms), -1, np.int32)
        self._long_number[long_indices] = np.arange(len(long_indices))
        n_blocks = -(-len(self._doc_ids) // _BLOCK_DOCS)
        self._long_lists = np.zeros((n_blocks * _BLOCK_DOCS, len(long_indices)))
        posting_indices = concat_ranges(
            self._starts[long_indices], self._sizes[long_indices]
        )
        self._long_lists[
            self._postings[posting_indices],
            counts_to_parent_indices(self._sizes[long_indices]),
        ] = self._impacts[posting_indices]
        blocks = self._long_lists.reshape(n_blocks, _BLOCK_DOCS, len(long_indices))
        self._block_maxima = np.ascontiguousarray(blocks.max(axis=1).T)

    def top(
        self, term_indices: np.ndarray, weights: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` matches that score at least ``threshold``.

        ``term_indices`` locates the query's terms in ``terms``, and ``weights`` is aligned with it.
        """
        long_columns = self._long_number[term_indices]
        is_long = long_columns >= 0
        long_columns = long_columns[is_long]
        long_weights = np.zeros(len(self._block_maxima))
        long_weights[long_columns] = weights[is_long]
        partial_scores = self._step_through(term_indices[~is_long], weights[~is_long])
        upper_bounds = partial_scores + np.repeat(
            weights[is_long] @ self._block_maxima[long_columns], _BLOCK_DOCS
        )

        doc_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        pivots = np.flatnonzero(upper_bounds > max(threshold - _SCORE_EPSILON, 0))
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        batch_size = 4 * k
        while len(pivots):
            pivot_batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            self.n_scored += len(pivot_batch)
            exact_scores = (
                partial_scores[pivot_batch]
                + self._long_lists[pivot_batch] @ long_weights
            )
            rounded_scores = exact_scores.round(SCORE_DECIMALS)
            is_competitive = (exact_scores > 0) & (rounded_scores >= threshold)
            if is_competitive.any():
                doc_ids = np.concatenate(
                    [doc_ids, self._doc_ids[pivot_batch[is_competitive]]]
                )
                scores = np.concatenate([scores, rounded_scores[is_competitive]])
                top_indices = np.lexsort((doc_ids, -scores))[:k]
                doc_ids = doc_ids[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(scores) == k else threshold
                pivots = pivots[upper_bounds[pivots] > threshold - _SCORE_EPSILON]
            batch_size *= 2
        return doc_ids, scores

    def _step_through(
        self, term_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        sizes = self._sizes[term_indices]
        posting_indices = concat_ranges(self._starts[term_indices], sizes)
        term_scores = self._impacts.take(posting_indices) * np.repeat(weights, sizes)
        return np.bincount(
            self._postings.take(posting_indices), term_scores, len(self._long_lists)
        )
