"""Read and write report results as CSV."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wreckoner.analyses.base import Analysis, Count, SelectedFrames
from wreckoner.analyses.standard import STANDARD_ANALYSES
from wreckoner.operators.frames import union_by_name
from wreckoner.sources import files
from wreckoner.sources.csv_files import read_count, read_export, write_count, write_csv

COMPLETION_MARKER_FILE = "_RECEIPT"


class CompletionMarker(NamedTuple):
    """Marks a result as complete, with its run number and input/parameter fingerprint."""

    run_no: int = 1
    basis: str = ""


class ResultStore:
    """Stores one CSV directory per analysis: a table with a header, or the line ``count,<number>``.

    A completion marker is written after all of a result's files. A directory without one is
    partial output from an interrupted run and is never read.
    """

    def __init__(self, spark: SparkSession, path: str, positions: bool = False):
        self.spark = spark
        self.path = path
        self.positions = positions

    def store(
        self,
        analysis: Analysis,
        selected: SelectedFrames,
        marker: CompletionMarker = CompletionMarker(),
    ) -> None:
        """Compute and write a result from the selected rows, overwriting any previous result."""
        result_dir = files.join(self.path, analysis.name)
        if isinstance(analysis, Count):
            write_count(analysis.answer_from(selected), result_dir)
        else:
            write_csv(analysis.answer_from(selected, self.positions), result_dir)
        marker_json = json.dumps(marker._asdict())
        files.write_line(
            self.spark, files.join(result_dir, COMPLETION_MARKER_FILE), marker_json
        )

    def receipt(self, analysis: Analysis) -> CompletionMarker | None:
        """Return the result's completion marker, or None if it is missing or truncated."""
        path = files.join(self.path, analysis.name, COMPLETION_MARKER_FILE)
        if not files.exists(self.spark, path):
            return None
        try:
            return CompletionMarker(
                **json.loads(files.read_first_line(self.spark, path) or "")
            )
        except json.JSONDecodeError:
            return None

    def read(self, analyses: Sequence[Analysis] = STANDARD_ANALYSES) -> DataFrame:
        """Read the stored results into a single DataFrame.

        The columns are ``analysis``, ``position`` (if enabled), ``label``, ``sublabel``,
        the count ``n`` and the ``run_no`` of the run that wrote the row.
        """
        return union_by_name(self._read_answer(analysis) for analysis in analyses)

    def _read_answer(self, analysis: Analysis) -> DataFrame:
        marker = self.receipt(analysis)
        if marker is None:
            raise FileNotFoundError(
                f"{self.path} holds no complete answer to {analysis.name}"
            )
        result_dir = files.join(self.path, analysis.name)
        position_cols = ["position"] if self.positions else []
        if isinstance(analysis, Count):
            df = read_count(self.spark, result_dir).selectExpr(
                "1 position", f"n {analysis.measure}"
            )
        else:
            columns = [f"{name} int" for name in position_cols]
            columns += [f"{name} string" for name in analysis.labels]
            schema = ", ".join([*columns, f"{analysis.measure} bigint"])
            df = read_export(self.spark, result_dir, schema, keep_empty_text=True)
        label, sublabel, *_ = (*analysis.labels, "string(NULL)", "string(NULL)")
        return df.selectExpr(
            f"'{analysis.name}' AS analysis",
            *position_cols,
            f"{label} AS label",
            f"{sublabel} AS sublabel",
            f"{analysis.measure} AS n",
            f"{marker.run_no} AS run_no",
        )
