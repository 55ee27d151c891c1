"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take
turns claiming their next free slot (Eisenbud et al., "Maglev: a fast and reliable software
network load balancer", 2016). Slots are balanced across shards, and adding or removing a shard
reassigns little more than its own share. Each document hashes to a slot, so assignment needs one
broadcast lookup and no shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537

# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that allocates slots to the shard ids in ``weights``, in proportion to weight.

    ``n_slots`` must be prime and must not change when shards are added or removed. Using 100 slots
    per shard keeps each shard's share within 1% of its target.
    """

    weights: Mapping[int, float]
    n_slots: int = DEFAULT_SLOTS

    @classmethod
    def even(cls, n_shards: int, n_slots: int = DEFAULT_SLOTS) -> ShardTable:
        return cls(dict.fromkeys(range(n_shards), 1.0), n_slots)

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights.values()) <= 0:
            raise ValueError(
                "there must be at least one shard, and weights must be positive"
            )
        if not max(2, len(self.weights)) <= self.n_slots <= MAX_SLOTS:
            raise ValueError(
                f"n_slots must lie between the number of shards and {MAX_SLOTS}"
            )
        if any(
            self.n_slots % factor == 0
            for factor in range(2, math.isqrt(self.n_slots) + 1)
        ):
            raise ValueError(f"n_slots must be prime, which {self.n_slots} is not")

    @cached_property
    def owners(self) -> list[int]:
        """The shard id for each slot. Depends only on the configuration, not on the data."""
        slot_to_shard: list[int | None] = [None] * self.n_slots
        weights = self.weights
        heap = sorted((1 / weights[s], s, 1, *self._preference(s)) for s in weights)
        for _ in range(self.n_slots):
            _, shard, turn, slot, step = heap[0]
            while slot_to_shard[slot] is not None:
                slot = (slot + step) % self.n_slots
            slot_to_shard[slot] = shard
            heapq.heapreplace(
                heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, step)
            )
        return slot_to_shard

    def _preference(self, shard: int) -> tuple[int, int]:
        """Return the probe offset and step. Any step visits every slot, as ``n_slots`` is prime."""
        seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
        quotient, offset = divmod(seed, self.n_slots)
        return offset, quotient % (self.n_slots - 1) + 1

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame of ``slot`` and ``shard``."""
        slot_to_shard = F.from_json(F.lit(json.dumps(self.owners)), "array<int>")
        return spark.range(0, 1, 1, 1).select(
            F.posexplode(slot_to_shard).alias("slot", "shard")
        )

    def assign(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns by hashing the ``key`` column as a string.

        Rows with the same key go to the same shard. Rows with a null key are hashed by their text
        instead, to avoid skew.
        """
        shard_key = F.coalesce(F.col(key).cast("string"), F.col("text"))
        slot = F.pmod(F.xxhash64(shard_key), F.lit(self.n_slots)).cast("int")
        hashed_df = docs.withColumn("slot", slot).drop("shard")
        return hashed_df.join(F.broadcast(self.slots(docs.sparkSession)), "slot")

    def write(self, docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
        """Write all rows to a new directory as Parquet partitioned by shard, and read them back.

        Spark splits large shards across tasks and files, and coalesces small ones into shared tasks.
        """
        sharded_df = self.assign(docs, key)
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def moves(self, sharded_df: DataFrame) -> DataFrame:
        """Return rows reassigned to a ``new_shard``. The input must use the same ``n_slots``."""
        slots = self.slots(sharded_df.sparkSession).withColumnRenamed(
            "shard", "new_shard"
        )
        return (
            sharded_df.drop("new_shard")
            .join(F.broadcast(slots), "slot")
            .where("new_shard <> shard")
        )
