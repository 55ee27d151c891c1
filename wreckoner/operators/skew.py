"""Skew-aware joins and group aggregates for rows that cannot be pre-aggregated.

Hot keys are detected from the data. Detection only affects partitioning: every row contributes to
the result, regardless of which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckoner.operators.sizing import estimate_task_count, row_size_sql

# Approximate row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS_SETTING = "spark.wreckoner.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Track up to this many hot keys per shuffle partition, largest first. Any key beyond the limit
# therefore holds under 1/16 of the rows in an evenly sized partition.
HOT_KEYS_PER_PARTITION = 16
_MIN_HOT_KEY_CAPACITY = 1000

MAX_BROADCAST_BYTES = 64 * 2**20

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """High-frequency values of a set of key columns, stored as hashes."""

    columns: list[str]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, rows: DataFrame, columns: list[str], paired: bool = False) -> HotKeys:
        """Detect hot keys by sampling ``rows`` in a single scan of the key columns.

        Set ``paired`` for a self-join, where quadratic fan-out calls for a much lower threshold.
        """
        threshold = int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        threshold = math.isqrt(threshold) if paired else threshold
        min_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
        sampled_keys = rows.sample(min_samples / threshold, seed=0).selectExpr(
            f"{_hash(columns)} AS key"
        )
        hot_key_counts = (
            sampled_keys.groupBy("key").count().where(f"count >= {min_samples}")
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_keys = max(_MIN_HOT_KEY_CAPACITY, HOT_KEYS_PER_PARTITION * num_partitions)
        top_keys = hot_key_counts.orderBy(F.desc("count"), "key").limit(max_keys)
        return cls(columns, tuple(row.key for row in top_keys.collect()))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> Column:
        """True for rows with a hot key. Key column types must match those of the sampled data."""
        if not self:
            return F.lit(False)
        return F.expr(
            f"{_hash(self.columns)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )


def _hash(columns: list[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` on ``hot_keys.columns`` to a ``lookup_df`` that has few rows per key.

    Rows with a hot key are salted across all shuffle partitions, and only that key's lookup rows
    are replicated per salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not hot_keys:
        return rows.join(lookup_df, hot_keys.columns, how)
    if (
        rows.select(*hot_keys.columns).dtypes
        != lookup_df.select(*hot_keys.columns).dtypes
    ):
        raise TypeError(
            f"both sides need the same types for {', '.join(hot_keys.columns)}"
        )

    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hashing the partition ID spreads even duplicate rows, and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    max_salt = F.when(hot_keys.condition, num_salts - 1).otherwise(0)
    salted_df = rows.withColumn("_salt", F.when(hot_keys.condition, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*hot_keys.columns, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    row_bytes: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if it is small enough, else use a salted join.

    ``row_bytes`` is a SQL expression for the in-memory size of a lookup row. Spark uses on-disk
    sizes, and repetitive text compresses so well that it could wrongly broadcast either side.
    """
    if (
        lookup_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), on, how)
    return salted_join(rows.hint("merge"), lookup_df, HotKeys.find(rows, on), how)


def aggregate_in_one_shuffle(
    rows: DataFrame, hot_keys: HotKeys, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping keys all include ``hot_keys.columns``.

    Non-hot keys are shuffled once into partitions of bounded size, and the aggregations then need
    no further shuffle. Hot keys take one shuffle per aggregation, so their rows are partially
    aggregated first and distributed by the finer-grained keys.
    """
    num_partitions = estimate_task_count(rows, row_size_sql(rows))
    non_hot_results = aggregate(
        rows.where(~hot_keys.condition).repartition(num_partitions, *hot_keys.columns)
    )
    return (
        non_hot_results.unionByName(aggregate(rows.where(hot_keys.condition)))
        if hot_keys
        else non_hot_results
    )


def with_group_aggregates(
    rows: DataFrame, hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``hot_keys.columns``.

    Non-hot groups use a window. Hot groups are partially aggregated on the map side, and their
    results, one row per hot key, are joined back by broadcast.
    """
    window = Window.partitionBy(*hot_keys.columns)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return rows.withColumns(window_cols)

    # Struct fields are compared null-safely, so null can be a hot key too.
    hot_rows = rows.where(hot_keys.condition).withColumn(
        "_group", F.struct(*hot_keys.columns)
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    hot_results = F.broadcast(hot_rows.groupBy("_group").agg(*agg_exprs))
    non_hot_results = rows.where(~hot_keys.condition).withColumns(window_cols)
    return non_hot_results.unionByName(
        hot_rows.join(hot_results, "_group").drop("_group")
    )
