"""Ordered window functions for groups that may be too large for one task.

A large group is range-partitioned into slices. The window is evaluated on each slice independently,
and values from outside the slice boundaries come from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys
from wreckoner.sources.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedScan:
    """Window columns to compute per group, as mappings from output column to SQL expression.

    ``order`` lists the ascending sort columns; the order of tied rows is nondeterministic.
    ``totals`` are running sums up to and including the current row. ``previous`` and ``following``
    are lag and lead values, null at the group boundaries.
    """

    order: list[str]
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def over_groups(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Compute the window columns per ``hot_keys.columns`` group, slicing only hot groups."""
        if hot_keys:
            sliced_df = self._sliced(df.where(hot_keys.condition), hot_keys.columns)
            return self._scan_slices(
                union_by_name([sliced_df, df.where(~hot_keys.condition)]),
                hot_keys.columns,
            )
        window = self._window(hot_keys.columns)
        return df.selectExpr(
            "*",
            *(
                f"sum({v}) OVER ({window} {_FRAME_THROUGH_CURRENT_ROW}) AS {name}"
                for name, v in self.totals.items()
            ),
            *(
                f"lag({v}) OVER ({window}) AS {name}"
                for name, v in self.previous.items()
            ),
            *(
                f"lead({v}) OVER ({window}) AS {name}"
                for name, v in self.following.items()
            ),
        )

    def over_all(self, df: DataFrame) -> DataFrame:
        """Compute the window columns over the whole DataFrame as one group."""
        return self._scan_slices(self._sliced(df, []), [])

    def _window(self, keys: list[str]) -> str:
        return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self.order)}"

    def _sliced(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Assign slice IDs and initialize each output column to the slice's boundary value."""
        partitioned_df = df.repartitionByRange(*keys, *self.order)
        group_sql = f"struct({', '.join(['0', *keys])}) AS _group"
        # Materialize so that the rows and their summary use the same partition boundaries.
        sliced_df = materialize(
            partitioned_df.selectExpr("*", group_sql, "spark_partition_id() AS _slice")
        )

        sort_key = f"struct({', '.join(self.order)})"
        summary = sliced_df.groupBy("_group", "_slice").agg(
            *(F.expr(f"sum({v}) AS {name}") for name, v in self.totals.items()),
            *(
                F.expr(f"max_by({v}, {sort_key}) AS {name}")
                for name, v in self.previous.items()
            ),
            *(
                F.expr(f"min_by({v}, {sort_key}) AS {name}")
                for name, v in self.following.items()
            ),
        )
        window = "PARTITION BY _group ORDER BY _slice"
        boundary_values = summary.selectExpr(
            "_group",
            "_slice",
            *(
                f"sum({name}) OVER ({window} {_FRAME_BEFORE_CURRENT_ROW}) AS {name}"
                for name in self.totals
            ),
            *(f"lag({name}) OVER ({window}) AS {name}" for name in self.previous),
            *(f"lead({name}) OVER ({window}) AS {name}" for name in self.following),
        )
        # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
        return sliced_df.join(F.broadcast(boundary_values), ["_group", "_slice"]).drop(
            "_group"
        )

    def _scan_slices(self, df: DataFrame, keys: list[str]) -> DataFrame:
        window = self._window([*keys, "_slice"])
        added_cols = {"_slice", *self.totals, *self.previous, *self.following}
        return df.selectExpr(
            *(name for name in df.columns if name not in added_cols),
            *(
                f"coalesce({name}, 0) + sum({v}) OVER ({window} {_FRAME_THROUGH_CURRENT_ROW}) AS {name}"
                for name, v in self.totals.items()
            ),
            *(
                f"lag({v}, 1, {n}) OVER ({window}) AS {n}"
                for n, v in self.previous.items()
            ),
            *(
                f"lead({v}, 1, {n}) OVER ({window}) AS {n}"
                for n, v in self.following.items()
            ),
        )


def with_row_number(counts: DataFrame, label: str, measure: str) -> DataFrame:
    """Add a 1-based ``position`` ordered by descending measure, then by label with nulls last."""
    keyed_df = counts.selectExpr(
        "*", f"-{measure} AS _shortfall", f"{label} IS NULL AS _unlabelled"
    )
    scan = OrderedScan(["_shortfall", "_unlabelled", label], totals={"_place": "1"})
    return scan.over_all(keyed_df).selectExpr(
        *counts.columns, "int(_place) AS position"
    )


def with_rank(counts: DataFrame, label: str, measure: str, rank_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher measure, so ties share a rank.

    Each row is duplicated. The copy sorts after all its ties, and only copies add to the total.
    """
    duplicated_df = counts.selectExpr(
        "*", f"-{measure} _shortfall", "explode(array(0, 1)) _counts"
    )
    scan = OrderedScan(["_shortfall", "_counts", label], totals={"_above": "_counts"})
    ranked = scan.over_all(duplicated_df).where("_counts = 0")
    return ranked.selectExpr(*counts.columns, f"int(_above + 1) AS {rank_col}")
