"""Deterministic rankings. Ties are broken by label in code point order, with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckoner.functions.sql import quoted


def top(
    counts: DataFrame,
    label: str,
    measure: str,
    max_rank: int,
    min_rank: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the labels ranked ``min_rank`` to ``max_rank`` by descending count.

    The rank is returned as ``position``. Each task emits only its local top ``max_rank`` rows (per
    ``by`` group), which avoids a full sort.
    """
    order_by = [F.desc(measure), F.asc_nulls_last(label)]
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        ranked = counts.select(*by, label, measure, row_number.alias("position"))
    else:
        sort_struct = f"struct(-{measure}, {label} IS NULL, {label}, {measure})"
        ranked = (
            counts.orderBy(*order_by)
            .limit(max_rank)
            .selectExpr(
                f"posexplode(sort_array(collect_list({sort_struct}))) AS (index, row)"
            )
            .selectExpr(f"row.{label}", f"row.{measure}", "index + 1 AS position")
        )
    return ranked.where(f"position >= {min_rank} AND position <= {max_rank}")


def top_by_count(df: DataFrame, label: str, measure: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of ``label``, with their row counts as ``measure``."""
    counts = df.groupBy(label).agg(F.count("*").alias(measure))
    return counts.orderBy(F.desc(measure), F.asc_nulls_last(label)).limit(k)


def filter_to_top_values(
    df: DataFrame, top_values: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows that match a result of :func:`top`, which is small enough to broadcast."""
    return df.join(F.broadcast(top_values.select(*on)), list(on), "left_semi")


def top_per_group_with_ties(
    counts: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Return the rows with the highest measure in each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(measure)))
    return counts.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then the other columns, with nulls lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    columns = df.columns
    max_rows = df.groupBy(*keys).agg(
        F.expr(f"max({_rank_struct(columns, keys, order_by)}) AS _row")
    )
    return max_rows.selectExpr(
        *(c if c in keys else f"_row.{quoted(c)}" for c in columns)
    )


def filter_upserts(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the source rows that are new or rank above the target row with the same key.

    Keys must be unique on both sides, and rows are compared as in :func:`max_row_per_key`. The
    ``replaced`` struct holds the superseded values, and is null for a new key.
    """
    rank_sql = _rank_struct(source_df.columns, keys, order_by)
    existing_df = target_df.selectExpr(*keys, f"{rank_sql} AS replaced")
    upserts = source_df.join(existing_df, list(keys), "left").where(
        f"replaced IS NULL OR {rank_sql} > replaced"
    )
    return upserts.select(*source_df.columns, "replaced")


def _rank_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    tiebreakers = [
        name for name in columns if name not in keys and name not in order_by
    ]
    return f"struct({', '.join(quoted(name) for name in [*order_by, *tiebreakers])})"
