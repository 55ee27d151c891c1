"""Exact top-k BM25 search over a sharded inverted index.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and is
stored as a 64-bit hash. Each task builds index shards from its own documents, so text is never
shuffled. Shards store only raw counts. Document frequencies and the average document length are
computed over the whole corpus, so scores are comparable across shards and the merge is exact.

Shards are searched in rounds of increasing size. A query's k-th best score from earlier rounds is
its initial threshold in the next, so later shards prune more and return very few hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckoner.llm.arrays import find_sorted, from_list_array
from wreckoner.llm.storage import SideTable
from wreckoner.llm.tasks import Batches, Columns, as_long_id, map_batches, as_valid_utf8
from wreckoner.llm.wand import SHARD_DDL, Bm25, Shard, TermCounts, build_shards
from wreckoner.llm.words import text_slices
from wreckoner.operators.frames import empty_frame
from wreckoner.session import session_settings
from wreckoner.sources import files
from wreckoner.sources.scratch import materialize, temporary_folder

# Searching a shard uses about 30 bytes of memory per posting.
SHARD_POSTINGS = 2_000_000

_QUERY_ROUND_GROWTH_FACTOR = 4
_QUERY_BATCH_SIZE = 1024
_HITS_DDL = "query_id long, doc_id long, score double"

# A shard is one large row. These settings give each its own row group and read one at a time.
_SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SHARD_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "1"}


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index at ``path``, with tables ``shards`` and ``terms`` (document frequencies)."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, shard_postings: int = SHARD_POSTINGS
    ) -> SearchIndex:
        """Build a full-text index of ``docs`` in the new directory ``path``.

        Null text is indexed as a document with no terms. Rows with a null id cannot be identified
        and are dropped. Rows with duplicate ids are separate documents, and each can be returned.
        """

        def invert_documents(batches: Batches) -> Iterator[Columns]:
            return build_shards(batches, shard_postings)

        valid_docs = docs.select(as_long_id(), as_valid_utf8()).where(
            "doc_id IS NOT NULL"
        )
        # Multiples of the golden ratio modulo 1 are evenly distributed, which balances the rounds.
        shard_key_sql = "spark_partition_id() + 1.5 * (monotonically_increasing_id() % shiftleft(1L, 33))"
        shards = map_batches(valid_docs, invert_documents, SHARD_DDL).selectExpr(
            "*", f"pmod(({shard_key_sql}) * (sqrt(5) - 1) / 2, 1) AS lot"
        )
        shards.write.options(**_SHARD_FILE_OPTIONS).parquet(files.join(path, "shards"))

        index = cls(docs.sparkSession, path)
        with session_settings(index.spark, _SHARD_SCAN_SETTINGS):
            posting_counts = index._shards().selectExpr(
                "inline(arrays_zip(terms, list_sizes)) AS (term, n)"
            )
            doc_freqs = posting_counts.groupBy("term").agg(
                F.sum("n").alias("n_holding")
            )
            doc_freqs.write.parquet(files.join(path, "terms"))
        return index

    def search(self, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()) -> DataFrame:
        """Return the top ``k`` documents per ``query_id`` and ``text``, with ``rank`` and ``score``.

        A query is treated as a set of terms. A term that occurs in ``n`` of ``N`` documents has IDF
        ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Only documents containing a query term match, so a
        null or empty query returns no rows. Scores are rounded to six decimals, and ties go to the
        lower document id. Rows with the same query id form one query, and null ids are dropped.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        totals = self._shards().selectExpr("count(*)", "sum(n_docs)", "sum(n_words)")
        n_shards, n_docs, n_words = totals.first()
        top_hits = _top_k_hits(empty_frame(self.spark, _HITS_DDL), k)
        if not n_words:
            return top_hits

        with temporary_folder(self.spark, "search") as temp_dir:
            weighted_queries = materialize(self._weighted(queries, n_docs), temp_dir)
            initial_fraction = self.spark.sparkContext.defaultParallelism / n_shards
            for round_index, (start, stop) in enumerate(
                _query_round_ranges(initial_fraction)
            ):
                thresholds = top_hits.where(f"rank = {k}").select(
                    "query_id", "score", "doc_id"
                )
                round_queries = weighted_queries.join(
                    thresholds, "query_id", "left"
                ).fillna({"score": -1.0, "doc_id": 0})
                query_table = SideTable.store(
                    round_queries, files.join(temp_dir, f"queries-{round_index}")
                )
                shards = self._shards().where(
                    (F.col("lot") >= start) & (F.col("lot") < stop)
                )
                with session_settings(self.spark, _SHARD_SCAN_SETTINGS):
                    hits = materialize(
                        _search_shards(shards, query_table, k, bm25, n_words / n_docs),
                        temp_dir,
                    )
                merged_hits = _top_k_hits(top_hits.drop("rank").unionByName(hits), k)
                top_hits = materialize(merged_hits, temp_dir if stop < 1 else None)
        return top_hits

    def _shards(self) -> DataFrame:
        reader = self.spark.read.schema(f"{SHARD_DDL}, lot double")
        return reader.parquet(files.join(self.path, "shards"))

    def _weighted(self, queries: DataFrame, n_docs: int) -> DataFrame:
        """Return one row per query, with its indexed ``terms`` and their IDF ``weights``."""

        def tokenize_queries(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    counts = TermCounts.of(batch["text"][row_slice])
                    query_ids = np.repeat(
                        batch["query_id"][row_slice].to_numpy(), counts.n_terms
                    )
                    yield {"query_id": query_ids, "term": counts.terms}

        valid_queries = queries.select(as_long_id("query_id"), as_valid_utf8()).where(
            "query_id IS NOT NULL"
        )
        query_terms = map_batches(
            valid_queries, tokenize_queries, "query_id long, term long"
        )
        doc_freqs = self.spark.read.parquet(files.join(self.path, "terms"))
        idf = F.expr(
            f"ln(1 + ({n_docs} - n_holding + 0.5D) / (n_holding + 0.5D)) AS weight"
        )
        by_query = query_terms.join(doc_freqs.hint("merge"), "term").groupBy("query_id")
        term_weights = by_query.agg(
            F.sort_array(F.collect_set(F.struct("term", idf))).alias("each")
        )
        return term_weights.selectExpr(
            "query_id", "each.term AS terms", "each.weight AS weights"
        )


def _query_round_ranges(initial_fraction: float) -> Iterator[tuple[float, float]]:
    """Yield geometrically growing ranges that cover the ``lot`` values from 0 to 1."""
    start, stop = 0.0, initial_fraction
    while start < 1:
        yield start, stop
        start = stop
        stop = stop * _QUERY_ROUND_GROWTH_FACTOR


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked_hits = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked_hits.where(F.col("rank") <= k)


def _search_shards(
    shards: DataFrame, query_table: SideTable, k: int, bm25: Bm25, avg_doc_length: float
) -> DataFrame:
    """Run all queries against each shard, one batch of queries at a time."""

    def search_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                shard = Shard(row, bm25, avg_doc_length)
                for queries in query_table.blocks(_QUERY_BATCH_SIZE):
                    yield _search_block(shard, queries, k)

    return map_batches(shards, search_shards, _HITS_DDL)


def _search_block(shard: Shard, queries: pa.RecordBatch, k: int) -> Columns:
    """Return hits that outrank each query's current k-th hit, given by ``score`` and ``doc_id``."""
    (offsets, terms), (_, weights) = from_list_array(queries["terms"]), from_list_array(
        queries["weights"]
    )
    term_indices = find_sorted(shard.terms, terms)
    offsets = np.searchsorted(np.flatnonzero(term_indices >= 0), offsets).tolist()
    term_indices, weights = term_indices[term_indices >= 0], weights[term_indices >= 0]
    thresholds = queries["score"].to_numpy()
    threshold_doc_ids = queries["doc_id"].to_numpy()

    hits = [
        shard.top(term_indices[start:stop], weights[start:stop], k, threshold)
        for start, stop, threshold in zip(offsets, offsets[1:], thresholds.tolist())
    ]
    query_indices = np.repeat(
        np.arange(len(hits)), [len(doc_ids) for doc_ids, _ in hits]
    )
    doc_ids, scores = map(np.concatenate, zip(*hits))
    is_competitive = (scores > thresholds[query_indices]) | (
        doc_ids < threshold_doc_ids[query_indices]
    )
    query_ids = queries["query_id"].to_numpy()[query_indices]
    return {
        "query_id": query_ids[is_competitive],
        "doc_id": doc_ids[is_competitive],
        "score": scores[is_competitive],
    }
