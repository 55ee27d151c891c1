"""Detect evaluation benchmark contamination in training documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each sliding
window of ``window`` words in a benchmark item is a pattern; a shorter item is a single pattern.
A document word counts as a hit if any pattern match covers it.

Documents are never shuffled. Each task runs Wu-Manber matchers over its texts, loading one
benchmark block at a time, so there is no limit on benchmark size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.llm.arrays import count_pairs, concat_ranges, find_runs
from wreckoner.llm.storage import SideTable
from wreckoner.llm.tasks import Columns, annotate, as_valid_utf8
from wreckoner.llm.words import NOT_ALPHANUMERIC, Words, text_slices
from wreckoner.llm.wu_manber import WuManber

# Matchers are rebuilt for each document chunk, so chunks are sized to amortise that cost.
_BENCHMARK_BLOCK_BYTES = 2 * 2**20
_DOCUMENT_CHUNK_BYTES = 16 * 2**20

_CONTAMINATION_DDL = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start_word:long,end_word:long,start_byte:long,end_byte:long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = _BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Adds ``n_words``; ``n_hit``; ``item_ids``, the matched item IDs as sorted strings; ``spans``,
    the start and end offsets of each run of hits, in words and in UTF-8 bytes; and
    ``contaminated``, true if there are hits and they make up at least ``min_percent`` of the words.

    Null text is treated as empty in both inputs. Duplicate documents are scored independently.
    Items with the same ID count as one. Items with a null ID produce hits but are not listed.
    """
    benchmark_table = SideTable.store(
        benchmark.select(as_valid_utf8("item_id"), as_valid_utf8()).hint("rebalance")
    )

    def match_benchmark(texts: pa.Array) -> Columns:
        n_words = np.zeros(len(texts), np.int64)
        matches_by_doc = defaultdict(_DocumentMatches)
        for block in _blocks(benchmark_table, window, block_bytes):
            for text_slice in text_slices(texts):
                words = Words.split(texts[text_slice], NOT_ALPHANUMERIC)
                n_words[text_slice] = words.counts
                block.search(words, matches_by_doc, text_slice.start)
        no_matches = _DocumentMatches()
        doc_matches = [
            matches_by_doc.get(doc_idx, no_matches) for doc_idx in range(len(texts))
        ]
        spans = [matches.merged_spans() for matches in doc_matches]
        return {
            "n_words": n_words,
            "n_hit": [
                sum(end - start for start, end, *_ in doc_spans) for doc_spans in spans
            ],
            "item_ids": [sorted(matches.item_ids - {None}) for matches in doc_matches],
            "spans": spans,
        }

    annotated_df = annotate(
        docs, match_benchmark, _CONTAMINATION_DDL, _DOCUMENT_CHUNK_BYTES
    )
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    return annotated_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    annotated_df = find_contamination(packed_df, benchmark, window, min_percent)
    return annotated_df.where("NOT contaminated").select("row.*")


@dataclass
class _DocumentMatches:
    """Matched spans and benchmark item IDs accumulated for one document."""

    spans: list[tuple[int, int, int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)

    def merged_spans(self) -> list[tuple[int, int, int, int]]:
        merged = []
        for start, end, start_byte, end_byte in sorted(self.spans):
            if not merged or start > merged[-1][1]:
                merged.append((start, end, start_byte, end_byte))
            elif end > merged[-1][1]:
                merged[-1] = (merged[-1][0], end, merged[-1][2], end_byte)
        return merged


class _PatternSet:
    """Deduplicated patterns of one length, each mapped to its source benchmark items."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        row_keys = windows.view(f"V{windows.shape[1] * windows.itemsize}").ravel()
        _, first_indices, pattern_ids = np.unique(
            row_keys, return_index=True, return_inverse=True
        )
        self.matcher = WuManber(windows[first_indices])
        pattern_ids, self._items, _ = count_pairs(pattern_ids, item_indices)
        self._starts, self._counts = find_runs(pattern_ids)

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        pattern_ids = np.unique(pattern_ids)
        return np.unique(
            self._items[
                concat_ranges(self._starts[pattern_ids], self._counts[pattern_ids])
            ]
        )


class _BenchmarkBlock:
    """A block of items, with one matcher per pattern length so short items do not limit shifts."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        words = Words.split(texts, NOT_ALPHANUMERIC)
        self._item_ids = item_ids
        self._vocabulary, word_ids = words.encoded()
        self._by_length = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            n_windows = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], n_windows)
            windows = sliding_window_view(word_ids + 1, length)[starts]
            self._by_length.append(
                _PatternSet(windows, np.repeat(item_indices, n_windows))
            )

    def search(
        self, words: Words, matches_by_doc: dict[int, _DocumentMatches], doc_offset: int
    ) -> None:
        """Record all matches in ``matches_by_doc``, indexing documents from ``doc_offset``."""
        symbols = words.symbols(self._vocabulary)
        for patterns in self._by_length:
            length = patterns.matcher.length
            for starts, pattern_ids in patterns.matcher.find(symbols):
                doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
                in_bounds = np.flatnonzero(
                    starts + length <= words.offsets[doc_indices + 1]
                )
                order = in_bounds[np.argsort(starts[in_bounds])]
                for run_start, run_length in zip(*find_runs(doc_indices[order])):
                    match_indices = order[run_start : run_start + run_length]
                    doc_idx = int(doc_indices[match_indices[0]])
                    matches = matches_by_doc[doc_offset + doc_idx]
                    matches.spans += _merge_spans(
                        words, doc_idx, starts[match_indices], length
                    )
                    item_indices = patterns.items_of(pattern_ids[match_indices])
                    matches.item_ids.update(self._item_ids[idx] for idx in item_indices)


def _merge_spans(
    words: Words, doc_idx: int, starts: np.ndarray, length: int
) -> list[tuple]:
    """Merge overlapping or adjacent matches into spans. ``starts`` must be sorted."""
    gaps = np.diff(starts) > length
    span_starts = starts[np.append(True, gaps)]
    span_ends = starts[np.append(gaps, True)] + length
    base = words.offsets[doc_idx]
    columns = (
        span_starts - base,
        span_ends - base,
        words.starts[span_starts],
        words.ends[span_ends - 1],
    )
    return list(zip(*(column.tolist() for column in columns)))


def _blocks(
    benchmark_table: SideTable, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark in blocks. An empty benchmark yields a single empty block."""
    is_empty = True
    for batch in benchmark_table.blocks(n_rows=2**16):
        for text_slice in text_slices(batch["text"], block_bytes):
            is_empty = False
            yield _BenchmarkBlock(
                batch["item_id"][text_slice].to_pylist(),
                batch["text"][text_slice],
                window,
            )
    if is_empty:
        yield _BenchmarkBlock([], pa.array([], pa.string()), window)
