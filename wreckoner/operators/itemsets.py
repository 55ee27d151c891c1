"""Frequent itemset mining by pattern growth, one level per Spark pass.

Spark's FPGrowth only counts baskets. This implementation also sums other weights per itemset, such
as the number of baskets with some outcome, and accepts duplicate baskets as one weighted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.frames import union_by_name
from wreckoner.sources.scratch import materialize, temporary_folder


def frequent_itemsets(
    baskets: DataFrame, weight_cols: list[str], min_support: int
) -> DataFrame:
    """Return each ``itemset`` with support of at least ``min_support``, with its weight sums.

    ``baskets`` has an array of distinct ``items`` and the weight columns. Support is the sum of the
    first weight column. Items within each itemset are sorted.

    Each intermediate row holds a frequent itemset and the basket suffix that can still extend it.
    Rows with the same itemset and suffix are merged, like branches of an FP-tree, and an item is
    pruned from a suffix once it fails to extend the itemset. Basket subsets are never enumerated.
    """
    weight_sums = [F.expr(f"sum({name}) AS {name}") for name in weight_cols]
    projected_df = baskets.selectExpr(
        "slice(items, 1, 0) AS itemset", "sort_array(items) rest", *weight_cols
    )
    levels = []
    with temporary_folder(baskets.sparkSession, "itemsets") as temp_dir:
        while True:
            projected_df = materialize(
                projected_df.groupBy("itemset", "rest").agg(*weight_sums), temp_dir
            )
            candidates = projected_df.selectExpr(
                "itemset", "explode(rest) AS item", *weight_cols
            )
            candidates = candidates.groupBy("itemset", "item").agg(*weight_sums)
            candidates = materialize(
                candidates.where(f"{weight_cols[0]} >= {min_support}")
            )
            levels.append(
                candidates.selectExpr(
                    "array_append(itemset, item) AS itemset", *weight_cols
                )
            )

            extensions = candidates.groupBy("itemset").agg(
                F.expr("collect_list(item) AS followers")
            )
            extensions = extensions.where("size(followers) > 1")
            if extensions.isEmpty():
                return union_by_name(levels)
            if len(levels) == 1:
                # All rows share the empty itemset, so there is only one row to broadcast.
                extensions = F.broadcast(extensions)
            projected_df = _extend_itemsets(
                projected_df.join(extensions, "itemset"), weight_cols
            )


def _extend_itemsets(df: DataFrame, weight_cols: list[str]) -> DataFrame:
    """Extend each row's itemset with each frequent item in its suffix."""
    return (
        df.withColumn("rest", F.array_intersect("rest", "followers"))
        .selectExpr(
            "itemset", "rest", *weight_cols, "posexplode(rest) AS (index, item)"
        )
        .where("index + 1 < size(rest)")
        .selectExpr(
            "array_append(itemset, item) AS itemset",
            "slice(rest, index + 2, size(rest)) AS rest",
            *weight_cols,
        )
    )
