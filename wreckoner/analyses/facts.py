"""Fact tables that provide the inputs for several analyses from one scan of each source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.base import (
    Analysis,
    SelectedFrames,
    Selection,
    to_labeled_counts,
)
from wreckoner.schema import TABLES, Table
from wreckoner.sources.catalog import Catalog


class FactTables:
    """Narrow fact tables for the selections of ``analyses``, from batch or streaming ``tables``.

    Each fact table contains the crash id, the label columns, and one count column per selection,
    which is null for rows outside that selection. Materialized facts are read in place of the
    source tables, so text is parsed and predicates are evaluated only once.
    """

    def __init__(self, tables: Catalog, analyses: Sequence[Analysis]):
        self._source = tables
        self._selections = {
            analysis: analysis.selections(tables) for analysis in analyses
        }
        self.counts: dict[str, Selection] = {
            self.count_column(analysis, name): selection
            for analysis, selections in self._selections.items()
            for name, selection in selections.items()
        }
        self.tables = [
            t for t in TABLES if any(s.table is t for s in self.counts.values())
        ]

    @staticmethod
    def count_column(analysis: Analysis, selection_name: str) -> str:
        return f"{analysis.name}__{selection_name}"

    def of(self, table: Table) -> DataFrame:
        """Build the facts for ``table``. A label is null unless a selection using it counts the row."""
        selections = {name: s for name, s in self.counts.items() if s.table is table}
        labels = dict.fromkeys(
            label for selection in selections.values() for label in selection.labels
        )

        def build_count_expr(selection: Selection):
            n = F.expr(f"bigint({selection.n})")
            return n if selection.where is None else F.when(selection.where, n)

        def mask_unused_label(label: str) -> str:
            count_cols = ", ".join(
                name for name, s in selections.items() if label in s.labels
            )
            return f"if(coalesce({count_cols}) IS NULL, NULL, {label}) AS {label}"

        facts_df = self._source[table].select(
            "crash_id",
            *labels,
            *(
                build_count_expr(selection).alias(name)
                for name, selection in selections.items()
            ),
        )
        return facts_df.selectExpr(
            "crash_id", *(mask_unused_label(label) for label in labels), *selections
        )

    def fold(self, facts_df: DataFrame) -> DataFrame:
        """Drop rows whose counts are all null, then sum the counts by crash and labels."""
        columns = facts_df.columns
        count_cols = [name for name in columns if name in self.counts]
        grouped = facts_df.dropna("all", subset=count_cols).groupBy(
            [c for c in columns if c not in count_cols]
        )
        return grouped.agg(*(F.expr(f"sum({name}) AS {name}") for name in count_cols))

    def select(
        self, analysis: Analysis, facts: Catalog, by: Sequence[str] = ()
    ) -> SelectedFrames:
        """Read an analysis's labeled counts from the fact tables instead of the source tables."""
        selected = {}
        for name, selection in self._selections[analysis].items():
            count_col = self.count_column(analysis, name)
            filtered_df = facts[selection.table].where(f"{count_col} IS NOT NULL")
            selected[name] = to_labeled_counts(
                filtered_df, *selection.labels, n=count_col, by=by
            )
        return selected
