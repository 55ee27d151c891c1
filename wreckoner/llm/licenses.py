"""Detect licence texts and notices in documents.

Texts and templates are tokenised, normalised and compared as bags of word bigrams using the Dice
coefficient: twice the shared bigram count divided by the combined count. A licence is usually a
small part of a document, so matching is done on passages.

A passage and a template can reach a coefficient of ``t`` only if each has at least ``t / (2 - t)``
times as many bigrams as the other. This bound first prunes templates that share too few bigrams
with a document, and then passages that are too short or too long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckoner.llm.arrays import (
    count_pairs,
    find_sorted,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from wreckoner.llm.license_templates import (
    CATEGORIES,
    PROPRIETARY,
    Template,
    standard_templates,
)
from wreckoner.llm.tasks import Columns, annotate
from wreckoner.llm.words import NOT_ALPHANUMERIC, Words

# Size limit for the broadcast templates. The full SPDX list is well below it.
MAX_TEMPLATE_BYTES = 16 * 2**20

# Normalisation ignores case and punctuation, drops stop words and canonicalises synonyms.
_STOP_WORDS = ("a", "an", "the", "v", "version")
_SYNONYMS = {
    "license": ("licence",),
    "licensed": ("licenced", "released", "distributed", "published", "available"),
    "noderivatives": ("noderivs",),
    "authorized": ("authorised",),
    **{str(version): (f"v{version}",) for version in range(1, 5)},
}

# Typographic spaces, dashes and quotes delimit words, like their ASCII equivalents.
_TYPOGRAPHY_REPLACEMENTS = {"[ ©«»]": "  ", "[ -⁯]": "   "}

_LICENSES_DDL = (
    "license string, category string, dice double, licenses array<string>, "
    "matches array<struct<license:string,dice:double,start_byte:long,end_byte:long>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Annotate each row with the licences named or quoted in its text, without a shuffle.

    ``matches`` lists the passages scoring at least ``min_dice``, with their UTF-8 byte offsets.
    Among overlapping passages, the one with the highest shared bigram count times Dice coefficient
    is kept; ties are broken by template order. ``licenses`` lists the matched licences, sorted.
    ``license``, ``category`` and ``dice`` describe the most restrictive match, since that limits
    the document's use. They are null when nothing matches, including for null or empty text.
    Duplicate rows are scanned independently.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie between 0 and 1")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates may hold at most {MAX_TEMPLATE_BYTES} bytes")
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        LicenseMatcher(templates, min_dice)
    )

    def match_licenses(texts: pa.Array) -> Columns:
        return broadcast_matcher.value.judge(texts)

    return annotate(docs, match_licenses, _LICENSES_DDL)


class LicenseMatcher:
    """Match texts to templates as bags of bigrams, using an inverted index of the templates."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        self._templates = list(templates)
        self._min_dice = min_dice - 1e-12
        self._size_ratio = self._min_dice / (2 - self._min_dice)
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        self._learn_words(template_texts)

        self._bags = self._bags_of(template_texts)
        key_bags = self._bags_of(
            pa.array([template.key for template in templates], pa.string())
        )
        self._keys = [
            key_bag.keys() & bag.keys() for key_bag, bag in zip(key_bags, self._bags)
        ]
        self._sizes = np.array([bag.total() for bag in self._bags], np.int64)
        self._key_sizes = np.array([len(key) for key in self._keys], np.int64)

        postings = sorted(
            (bigram, template_id, count, bigram in self._keys[template_id])
            for template_id, bag in enumerate(self._bags)
            for bigram, count in bag.items()
        )
        bigrams, *self._postings = np.array(postings, np.int64).reshape(-1, 4).T
        self._pairs, self._n_postings = np.unique(bigrams, return_counts=True)
        self._first_postings = counts_to_offsets(self._n_postings)

    def judge(self, texts: pa.Array) -> Columns:
        words, word_indices, offsets, bigrams = self._normalise(texts)
        doc_passages = [[] for _ in range(len(texts))]
        for doc_idx, template_id in self._candidates(offsets, bigrams):
            base = offsets[doc_idx]
            for n_shared, dice, start, end in self._passages(
                bigrams[base : offsets[doc_idx + 1]], template_id
            ):
                byte_span = int(words.starts[word_indices[base + start]]), int(
                    words.ends[word_indices[base + end]]
                )
                doc_passages[doc_idx].append(
                    (-n_shared * dice, template_id, dice, *byte_span)
                )

        doc_matches = [
            list(self._without_overlaps(passages)) for passages in doc_passages
        ]
        no_match = (Template(None, None, ""), None)
        strictest = [
            max(matches, key=_strictness_key, default=no_match)
            for matches in doc_matches
        ]
        return {
            "license": [match[0].license for match in strictest],
            "category": [match[0].category for match in strictest],
            "dice": [match[1] for match in strictest],
            "licenses": [
                sorted({match[0].license for match in matches})
                for matches in doc_matches
            ],
            "matches": [
                [(match[0].license, *match[1:]) for match in matches]
                for matches in doc_matches
            ],
        }

    def _learn_words(self, template_texts: pa.Array) -> None:
        """Build the vocabulary with 1-based IDs. Synonyms share an ID and stop words map to -1."""
        canonical = {
            synonym: word
            for word, synonyms in _SYNONYMS.items()
            for synonym in synonyms
        }
        template_words = {
            word.decode() for word in _tokenize(template_texts).encoded()[0].to_pylist()
        }
        vocabulary = sorted({*template_words, *canonical, *_SYNONYMS, *_STOP_WORDS})
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        word_to_id |= dict.fromkeys(_STOP_WORDS, -1)
        self._vocabulary = pa.array(
            [word.encode() for word in vocabulary], pa.large_binary()
        )
        self._numbers = np.array(
            [0, *(word_to_id[canonical.get(word, word)] for word in vocabulary)]
        )

    def _normalise(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return all words, non-stop-word indices, per-text offsets into those, and a bigram per index.

        A bigram is encoded as 0 if either word is out of vocabulary, and at the end of a text.
        """
        words = _tokenize(texts)
        word_ids = self._numbers[words.symbols(self._vocabulary)]
        word_indices = np.flatnonzero(word_ids >= 0)
        offsets = np.searchsorted(word_indices, words.offsets)
        left_ids = word_ids[word_indices]
        right_ids = np.append(left_ids, 0)
        right_ids[offsets] = 0
        right_ids = right_ids[1:]
        bigrams = np.where(
            (left_ids > 0) & (right_ids > 0), left_ids << 32 | right_ids, 0
        )
        return words, word_indices, offsets, bigrams

    def _bags_of(self, texts: pa.Array) -> list[Counter]:
        *_, offsets, bigrams = self._normalise(texts)
        return [
            Counter(bigrams[start:stop][:-1].tolist())
            for start, stop in pairwise(offsets)
        ]

    def _candidates(self, offsets: np.ndarray, bigrams: np.ndarray) -> list[list[int]]:
        """Return (document, template) pairs that share enough bigrams, including all key bigrams."""
        positions = np.flatnonzero(bigrams)
        bigram_ids = find_sorted(self._pairs, bigrams[positions])
        doc_indices = np.searchsorted(offsets, positions[bigram_ids >= 0], "right") - 1
        doc_indices, bigram_ids, doc_counts = count_pairs(
            doc_indices, bigram_ids[bigram_ids >= 0]
        )

        parent_indices = counts_to_parent_indices(self._n_postings[bigram_ids])
        postings = concat_ranges(
            self._first_postings[bigram_ids], self._n_postings[bigram_ids]
        )
        template_ids, template_counts, in_key = (
            column[postings] for column in self._postings
        )
        group_keys, group_ids = np.unique(
            doc_indices[parent_indices] << 32 | template_ids, return_inverse=True
        )
        doc_indices = group_keys >> 32
        template_ids = group_keys & 0xFFFFFFFF
        n_shared = np.bincount(
            group_ids, np.minimum(doc_counts[parent_indices], template_counts)
        )
        has_min_overlap = n_shared >= self._size_ratio * self._sizes[template_ids]
        has_key = np.bincount(group_ids, in_key) == self._key_sizes[template_ids]
        return np.column_stack([doc_indices, template_ids])[
            has_min_overlap & has_key
        ].tolist()

    def _passages(
        self, bigrams: np.ndarray, template_id: int
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield the best qualifying passage starting at each template bigram found in the text.

        Each passage is (shared bigram count, Dice coefficient, first word index, last word index).
        """
        bag = self._bags[template_id]
        template_size = int(self._sizes[template_id])
        hits = np.isin(bigrams, list(bag))
        cumulative_hits = counts_to_offsets(hits)
        for start in np.flatnonzero(hits).tolist():
            max_end = min(start + int(template_size / self._size_ratio), len(bigrams))
            if (
                cumulative_hits[max_end] - cumulative_hits[start]
                < self._size_ratio * template_size
            ):
                continue
            # Starting a word earlier scores higher, unless the passage already exhausts that bigram's count.
            if (
                start
                and (bigrams[start:max_end] == bigrams[start - 1]).sum()
                < bag[bigrams[start - 1]]
            ):
                continue
            remaining = bag.copy()
            missing_keys = set(self._keys[template_id])
            n_shared = 0
            best = (0, 0.0, 0, 0)
            for length, bigram in enumerate(bigrams[start:max_end].tolist(), 1):
                if remaining.get(bigram):
                    remaining[bigram] -= 1
                    missing_keys.discard(bigram)
                    n_shared += 1
                    dice = 2 * n_shared / (length + template_size)
                    if dice > best[1] and not missing_keys:
                        best = n_shared, dice, start, start + length
            if best[1] >= self._min_dice:
                yield best

    def _without_overlaps(
        self, passages: list
    ) -> Iterator[tuple[Template, float, int, int]]:
        covered_mask = bytearray(max((end for *_, end in passages), default=0))
        for _, template_id, dice, start, end in sorted(passages):
            if covered_mask.find(1, start, end) < 0:
                covered_mask[start:end] = b"\1" * (end - start)
                yield self._templates[template_id], dice, start, end


def _tokenize(texts: pa.Array) -> Words:
    # Replace each character with one space per UTF-8 byte to preserve byte offsets.
    for pattern, replacement in _TYPOGRAPHY_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.split(texts, NOT_ALPHANUMERIC)


def _strictness_key(match: tuple) -> tuple:
    """Rank by restrictiveness, with "All rights reserved" lowest as many licences start with it."""
    category = match[0].category
    rank = CATEGORIES.index(category) if category in CATEGORIES else len(CATEGORIES)
    return category != PROPRIETARY, rank
