"""Incrementally maintained results for the ten standard analyses."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.analyses.base import LABEL_COLUMNS, Analysis, SelectedFrames
from wreckoner.analyses.facts import FactTables
from wreckoner.analyses.standard import STANDARD_ANALYSES, TopSpeedingMakes
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import fold
from wreckoner.operators.skew import HotKeys, salted_join
from wreckoner.session import run_concurrently
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.scratch import materialize, temporary_folder
from wreckoner.sources.versioned import VersionedTable
from wreckoner.streaming.job import StreamJob

_SPEEDING = TopSpeedingMakes()
_SIGN = ["sign"]


class LiveReport(StreamJob):
    """Maintain the ten standard analyses over all rows, including late and out-of-order ones.

    Late rows can retract results, e.g. when a female or a damage record arrives for an old crash.
    The facts from each batch are therefore stored. For each affected crash, its old contribution to
    every aggregate is subtracted and its new one is added. Other crashes are not recomputed.
    """

    name = "report"

    @cached_property
    def _facts(self) -> FactTables:
        return FactTables(Catalog(self._stream), STANDARD_ANALYSES)

    @cached_property
    def _arriving(self) -> DataFrame:
        return union_by_name(self._facts.of(table) for table in self._facts.tables)

    def _tallies(self, analysis: Analysis) -> VersionedTable:
        # A group can exist with a count of 0, so ``support`` tracks its number of underlying rows.
        labels = "".join(f"{name} string, " for name in analysis.label_columns)
        return self._table(
            f"tallies/{analysis.name}", f"{labels} n bigint, support bigint"
        )

    def _answers(self, analysis: Analysis) -> VersionedTable:
        schema = "analysis string, label string, sublabel string, n bigint"
        return self._table(f"answers/{analysis.name}", schema)

    def _writer(self) -> DataStreamWriter:
        return self._arriving.writeStream.foreachBatch(self._take_in)

    def result(self) -> DataFrame:
        """Return the results as of the last batch completed by all ten analyses."""
        result_tables = [self._answers(analysis) for analysis in STANDARD_ANALYSES]
        next_batch_id = min(table.next_version() for table in result_tables)
        if next_batch_id == 0:
            return union_by_name(
                a.report_rows(self._tallies(a).read(before=0))
                for a in STANDARD_ANALYSES
            )
        return union_by_name(
            table.read(before=next_batch_id) for table in result_tables
        )

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        fact_table = self._table("facts", batch.schema.toDDL(), by_crash=True)
        fact_table.compact(before=batch_id, reduce=self._facts.fold)
        incoming = fact_table.append(self._facts.fold(batch), batch_id)
        existing = fact_table.read(before=batch_id, near=incoming)
        fleet = self._update_fleet(incoming, batch_id)

        with temporary_folder(self.spark, "touched-facts") as temp_dir:
            if batch_id > 0:
                affected = incoming
                # A change in the top states or colours is rare, but can affect any crash.
                if (change_filter := _top_state_or_color_changed(fleet)) is not None:
                    existing = fact_table.read(before=batch_id)
                    affected = union_by_name([incoming, existing.where(change_filter)])
                existing = materialize(
                    _filter_to_matching_crashes(existing, affected), temp_dir
                )
            signed = union_by_name(
                [_with_signs(existing, -1, 1), _with_signs(incoming, 1)]
            )

            def update_analysis(analysis: Analysis) -> None:
                selected = self._facts.select(
                    analysis, Catalog(lambda table: signed), _SIGN
                )
                if analysis == _SPEEDING:
                    selected["fleet"] = fleet
                self._update_answer(analysis, selected, batch_id)

            run_concurrently(self.spark, update_analysis, STANDARD_ANALYSES)

    def _update_fleet(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Update car counts by plate state and colour, and return the before and after counts.

        States and colours are ranked over all crashes, not only the affected ones.
        """
        table = self._table("fleet", "label string, sublabel string, n bigint")
        before = table.read(before=batch_id)
        deltas = self._facts.select(_SPEEDING, Catalog(lambda table: incoming))[
            "fleet"
        ].drop("crash_id")
        after = table.replace(fold(before.union(deltas)), batch_id)
        return union_by_name([_with_signs(before, -1), _with_signs(after, 1)])

    def _update_answer(
        self, analysis: Analysis, selected: SelectedFrames, batch_id: int
    ) -> None:
        labels = analysis.label_columns
        totals_table = self._tallies(analysis)
        deltas = analysis.combine([*_SIGN, "crash_id"], **selected).selectExpr(
            *labels, f"sign * {analysis.score}", "sign * n"
        )
        grouped = totals_table.read(before=batch_id).union(deltas).groupBy(*labels)
        totals = grouped.agg(F.expr("sum(n) AS n"), F.expr("sum(support) AS support"))
        stored_totals = totals_table.replace(totals.where("support > 0"), batch_id)
        self._answers(analysis).replace(analysis.report_rows(stored_totals), batch_id)


def _with_signs(df: DataFrame, *signs: int) -> DataFrame:
    """Emit each row once per sign: -1 marks the state before the batch and 1 the state after."""
    return df.selectExpr("*", f"explode(array({', '.join(map(str, signs))})) AS sign")


def _top_state_or_color_changed(fleet: DataFrame) -> Column | None:
    """Return a filter for states or colours that entered or left the top N, or None if none did."""
    top_values = union_by_name(
        [_SPEEDING.common_states(fleet, _SIGN), _SPEEDING.common_colors(fleet, _SIGN)]
    )
    top_rows = top_values.select(*_SIGN, *LABEL_COLUMNS).collect()
    conditions = []
    for label, column in zip(LABEL_COLUMNS, _SPEEDING.looks):
        before, after = (
            {row[label] for row in top_rows if row.sign == sign} for sign in (-1, 1)
        )
        if changed_values := (before ^ after) - {None}:
            conditions.append(F.col(column).isin(list(changed_values)))
    return reduce(or_, conditions) if conditions else None


def _filter_to_matching_crashes(facts: DataFrame, affected: DataFrame) -> DataFrame:
    """Semi join ``facts`` to ``affected`` on crash ID. A struct key makes the join null-safe."""
    join_key = F.struct("crash_id").alias("crash")
    keyed = facts.select("*", join_key)
    crash_ids = affected.select(join_key).distinct()
    return salted_join(
        keyed, crash_ids, HotKeys.find(keyed, ["crash"]), "left_semi"
    ).drop("crash")
