"""Joins that count matches without materializing row pairs.

*Counted rows* have a column ``n`` with the number of source rows each represents. Pre-aggregating
duplicates before a join reduces even the largest key to one row per label, so no task receives all
of a hot key's rows and no many-to-many join fans out (Yan and Larson, "Eager aggregation and lazy
aggregation", 1995). Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys


def fold(counts: DataFrame) -> DataFrame:
    """Sum ``n`` across counted rows that match on all other columns."""
    group_cols = [name for name in counts.columns if name != "n"]
    return counts.groupBy(*group_cols).agg(F.sum("n").alias("n"))


def repartition_by_key(
    counts: DataFrame, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Repartition counted rows by ``hot_keys.columns`` so aggregations and joins need no shuffle.

    Only rows with hot keys are pre-aggregated. All other rows are shuffled just once.
    """
    if hot_keys:
        counts = counts.where(~hot_keys.condition).unionByName(
            fold(counts.where(hot_keys.condition))
        )
    return counts.repartition(num_partitions, *hot_keys.columns)


def join_counted_rows(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two DataFrames of counted rows, multiplying their counts."""
    right_counts = fold(right).withColumnRenamed("n", "_partners")
    joined_df = fold(left).join(right_counts, on)
    return joined_df.withColumn("n", F.expr("n * _partners")).drop("_partners")


def semi_join_all(df: DataFrame, on: list[str], *others: DataFrame) -> DataFrame:
    """Return the rows whose join key occurs in every DataFrame in ``others``.

    The keys of all ``others`` are combined in one aggregation, so any number of them takes one
    shuffle and one join. Pre-aggregate or deduplicate ``df`` if it may have hot keys.
    """
    if len(others) == 1:
        return df.join(others[0].select(*on).distinct(), on, "left_semi")
    tagged_keys = union_by_name(
        other.selectExpr(*on, f"{2**i} AS _source") for i, other in enumerate(others)
    )
    source_masks = tagged_keys.groupBy(*on).agg(F.bit_or("_source").alias("_sources"))
    return df.join(
        source_masks.where(f"_sources = {2 ** len(others) - 1}"), on, "left_semi"
    )


def anti_join(df: DataFrame, on: list[str], other: DataFrame) -> DataFrame:
    """Return the rows whose join key is not in ``other``, including all rows with a null key.

    Pre-aggregate or deduplicate ``df`` if it may have hot keys.
    """
    return df.join(other.select(*on).distinct(), on, "left_anti")


def groups_of_two(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Return the keys with exactly two rows, with those rows' columns as the structs ``a <= b``.

    The two rows are selected with min and max, so larger groups are never collected.
    """
    row_struct = F.struct(*columns)
    groups = df.groupBy(key).agg(
        F.count("*").alias("_size"),
        F.min(row_struct).alias("a"),
        F.max(row_struct).alias("b"),
    )
    return groups.where("_size = 2").drop("_size")
