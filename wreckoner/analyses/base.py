"""Base classes for the ten standard analyses.

Each analysis has three steps:

``selections``
    defines the row filters and grouping columns (labels) for each table. Applying them produces
    *labeled counts*: rows with a crash id, up to two labels and a count ``n``.
``combine``
    joins the labeled counts within each crash. ``tally`` then sums the result by label.
``cut``
    derives the final result from the aggregated counts.

Labeled counts are additive across input batches, and aggregated counts are additive across crashes.
One definition therefore serves the batch report, the yearly report (which passes ``by`` columns)
and the streaming report.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.ranking import top_per_group_with_ties, top
from wreckoner.schema import Table
from wreckoner.sources.catalog import Catalog

LABEL_COLUMNS = ("label", "sublabel")

SelectedFrames = dict[str, DataFrame]


def to_labeled_counts(
    df: DataFrame, *labels: str, n: str = "1", by: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` to labeled counts, aliasing ``labels`` as ``label`` and ``sublabel``."""
    label_exprs = (f"{column} AS {name}" for column, name in zip(labels, LABEL_COLUMNS))
    return df.selectExpr(*by, "crash_id", *label_exprs, f"bigint({n}) AS n")


@dataclass(frozen=True, eq=False)
class Selection:
    """A table with an optional filter, up to two label columns and a count expression ``n``."""

    table: Table
    where: Column | None = None
    labels: Sequence[str] = ()
    n: str = "1"

    def rows(self, tables: Catalog) -> DataFrame:
        df = tables[self.table]
        filtered_df = df if self.where is None else df.where(self.where)
        return to_labeled_counts(filtered_df, *self.labels, n=self.n)


@dataclass(frozen=True)
class Analysis(ABC):
    """Base class for an analysis of the crash tables. Subclass fields are its parameters."""

    name: ClassVar[str]
    reads: ClassVar[tuple[Table, ...]]
    # Output names for the label columns and the count column.
    labels: ClassVar[tuple[str, ...]] = ()
    measure: ClassVar[str]
    # SQL expression summed over the combined rows to get each group's count.
    score: ClassVar[str] = "n"
    # Selections that are aggregated across all crashes instead of joined within each crash.
    overall: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        for parameter in fields(self):
            value = getattr(self, parameter.name)
            expected_type = type(parameter.default)
            if type(value) is not expected_type:
                raise ValueError(
                    f"{self.name}: {parameter.name} must be of type {expected_type.__name__}"
                )
            min_value = parameter.metadata.get("least")
            if min_value is not None and value < min_value:
                raise ValueError(
                    f"{self.name}: {parameter.name} must be at least {min_value}"
                )

    @abstractmethod
    def selections(self, tables: Catalog) -> dict[str, Selection]:
        """Return the input selections, keyed by their argument names in ``combine``."""

    @abstractmethod
    def combine(self, join_keys: list[str], **selected: DataFrame) -> DataFrame:
        """Join the selections on ``join_keys`` and return the labeled counts to aggregate."""

    @abstractmethod
    def cut(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Derive the result rows from the aggregated counts, each with its ``position``."""

    @property
    def label_columns(self) -> tuple[str, ...]:
        return LABEL_COLUMNS[: len(self.labels)]

    def select(self, tables: Catalog) -> SelectedFrames:
        return {
            name: selection.rows(tables)
            for name, selection in self.selections(tables).items()
        }

    def tally(self, selected: SelectedFrames, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate the combined selections into a count ``n`` per combination of labels."""
        grouped = self.combine([*by, "crash_id"], **selected).groupBy(
            *by, *self.label_columns
        )
        return grouped.agg(F.expr(f"sum({self.score}) AS n"))

    def answer(self, tables: Catalog, positions: bool = False) -> DataFrame:
        """Return the result with this analysis's output column names. Evaluation is lazy."""
        return self.answer_from(self.select(tables), positions)

    def answer_from(
        self, selected: SelectedFrames, positions: bool = False
    ) -> DataFrame:
        label_exprs = (
            f"{column} AS {name}" for column, name in zip(LABEL_COLUMNS, self.labels)
        )
        position_cols = ["position"] if positions else []
        return self.cut(self.tally(selected)).selectExpr(
            *position_cols, *label_exprs, f"n AS {self.measure}"
        )

    def report_rows(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the result in the shared schema: ``analysis``, ``label``, ``sublabel``, ``n``."""
        label_exprs = (
            c if c in self.label_columns else f"string(NULL) AS {c}"
            for c in LABEL_COLUMNS
        )
        return self.cut(counts_df, by).selectExpr(
            *by, f"'{self.name}' AS analysis", *label_exprs, "n"
        )


@dataclass(frozen=True)
class Count(Analysis):
    """An analysis that returns a single count."""

    def cut(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return counts_df.groupBy(*by).agg(
            F.expr("coalesce(sum(n), 0) AS n"), F.expr("1 AS position")
        )


@dataclass(frozen=True)
class Ranking(Analysis):
    """An analysis that ranks labels by count and returns a range of ranks."""

    @property
    @abstractmethod
    def places(self) -> tuple[int, int]:
        """The first and last rank to report, inclusive."""

    def cut(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        first_rank, last_rank = self.places
        return top(counts_df, "label", "n", last_rank, first_rank, by)


@dataclass(frozen=True)
class Leaders(Analysis):
    """An analysis that returns the most frequent sublabel for each label, including ties."""

    def cut(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return top_per_group_with_ties(counts_df, [*by, "label"], "n").selectExpr(
            "*", "1 AS position"
        )
