"""Store token ids in ORC files, sorted by ascending document id.

A store is a directory with two ORC tables. ``tokens`` has one row per document and one file per
shard (a range of document ids). ORC compresses token ids with integer run-length encoding, and
writes a row index and a Bloom filter on ``doc_id`` every 1,000 rows. Spark reads a file's stripes
in parallel, and predicate pushdown skips files, stripes and row groups. ``shards`` records each
shard's start offset in the global token stream, which tasks cannot know at write time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.llm.arrays import from_list_array, to_list_array
from wreckoner.llm.tasks import (
    Batches,
    Columns,
    as_long_id,
    map_batches,
    get_or_build_cached,
    as_valid_utf8,
)
from wreckoner.llm.tokenizing import Encoder
from wreckoner.llm.words import text_slices
from wreckoner.operators.sequences import OrderedScan
from wreckoner.operators.skew import lookup_join
from wreckoner.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENS_DDL = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_DDL = "shard int, shard_start long, shard_tokens long, shard_docs long"

_ORC_OPTIONS = {
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size more often than the default.
    "orc.rows.between.memory.checks": "250",
}


def default_tokenizer_path() -> Path:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Reads return ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global offset: the total token count of all preceding documents.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str | Path | None = None,
        end_id: int = 0,
        stripe_bytes: int = 16 * 2**20,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id`` and write to the new directory ``path``.

        ``tokenizer_path`` is a local ``tokenizers`` JSON file. Null text is treated as empty and
        produces only ``end_id``. No rows are dropped: rows with duplicate ids are adjacent and in
        deterministic order, and null ids sort last. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

        def encode_shard(batches: Batches) -> Iterator[Columns]:
            # Disable tokenizer parallelism because Spark allocates one core to this task.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder = get_or_build_cached(Encoder, tokenizer_broadcast.value)
            tokens_written = 0
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    offsets, ids = encoder.encode(batch["text"][row_slice])
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": batch["shard"][row_slice],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_list_array(offsets, ids),
                    }
                    tokens_written += len(ids)

        sort_keys = [F.asc_nulls_last("doc_id"), "tie_break"]
        keyed_df = docs.select(
            as_long_id(), as_valid_utf8(), F.xxhash64("text").alias("tie_break")
        )
        sharded_df = (
            keyed_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        )
        writer = map_batches(sharded_df, encode_shard, _TOKENS_DDL).write.options(
            **_ORC_OPTIONS
        )
        writer.option("orc.stripe.size", stripe_bytes).orc(files.join(path, "tokens"))

        store = cls(spark, path)
        shard_sizes = (
            store._tokens()
            .groupBy("shard")
            .agg(
                F.sum("n_tokens").alias("shard_tokens"),
                F.count("*").alias("shard_docs"),
            )
        )
        end_offsets = OrderedScan(
            ["shard"], totals={"shard_end": "shard_tokens"}
        ).over_all(shard_sizes)
        shards = end_offsets.withColumn(
            "shard_start", F.expr("shard_end - shard_tokens")
        )
        shards.drop("shard_end").hint("rebalance").write.orc(files.join(path, "shards"))
        return store

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._placed(self._tokens())

    def lookup(self, doc_ids: Collection[int]) -> DataFrame:
        """Look up documents by id, using row indexes and Bloom filters to skip other row groups."""
        return self._placed(self._tokens().where(F.col("doc_id").isin(list(doc_ids))))

    def covering(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap ``[start, stop)`` in the global token stream."""
        overlap_filter = (
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        min_shard, max_shard = (
            self.shards()
            .where(overlap_filter)
            .agg(F.min("shard"), F.max("shard"))
            .first()
        )
        candidates = self._placed(
            self._tokens().where(F.col("shard").between(min_shard, max_shard))
        )
        return candidates.where(f"start < {stop} AND start + n_tokens > {start}")

    def shards(self) -> DataFrame:
        """Return each shard's global start offset, token count and document count."""
        return self.spark.read.schema(_SHARDS_DDL).orc(files.join(self.path, "shards"))

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_DDL).orc(files.join(self.path, "tokens"))

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined_df = lookup_join(tokens, self.shards(), ["shard"], row_bytes="48")
        return joined_df.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum_ids(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            offsets, ids = from_list_array(batch["ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "ids_crc32": checksums,
            }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(tokens, checksum_ids, schema)
