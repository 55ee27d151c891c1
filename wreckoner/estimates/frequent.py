"""Approximate frequent items (heavy hitters) in long-tailed, free-text columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.estimates.lanes import group_by_salted_keys


def estimate_frequent_items(
    df: DataFrame, column: str, support: float = 0.01
) -> DataFrame:
    """Estimate the trimmed, upper-cased values found in at least ``support`` of non-empty rows.

    Each task builds a frequent-items sketch tracking 30 / ``support`` values, with a count error
    below ``support`` / 10 of all rows. The result includes every value with a frequency of at least
    ``support`` and none with a frequency below ``support`` / 2.
    """
    max_items_tracked = math.ceil(30 / support)
    k = math.ceil(2 / support)
    normalized = df.select(F.upper(F.trim(column)).alias("wording")).where(
        "wording <> ''"
    )
    return (
        group_by_salted_keys(normalized)
        .agg(
            F.expr(f"approx_top_k_accumulate(wording, {max_items_tracked}) sketch"),
            F.expr("count(*) n"),
        )
        # Group by a constant so empty input yields no rows. Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS n"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {k}))")
        .where(f"count >= {0.75 * support} * n")
        .selectExpr("item AS wording", "count AS approx_rows")
    )
