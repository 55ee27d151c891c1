"""Report configuration: inputs, analyses and output location."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

from wreckoner.analyses.base import Analysis
from wreckoner.analyses.standard import STANDARD_ANALYSES, get_analysis
from wreckoner.schema import TABLES, Table, get_table
from wreckoner.sources.csv_tables import CsvFormat


@dataclass(frozen=True)
class ReportConfig:
    """Settings for a report, validated before any data is read or written.

    inputs
        Mapping of table name to path. The standard report requires all six tables; a subset of
        analyses requires only the tables they read.
    output
        Output directory, with one subdirectory per result.
    input_format
        ``csv`` or ``parquet``.
    csv
        Parsing options for CSV inputs; see :class:`wreckoner.sources.csv_tables.CsvFormat`.
    positions
        Whether ranked results include each row's position.
    concurrency
        Maximum number of analyses to run at once. With 1, results are written strictly in order.
    """

    inputs: Mapping[str, str]
    output: str
    analyses: tuple[Analysis, ...] = STANDARD_ANALYSES
    input_format: str = "csv"
    csv: CsvFormat = CsvFormat()
    positions: bool = False
    concurrency: int = len(STANDARD_ANALYSES)

    def __post_init__(self) -> None:
        if self.input_format not in ("csv", "parquet"):
            raise ValueError(
                f"input_format must be csv or parquet, not {self.input_format!r}"
            )
        if self.concurrency < 1:
            raise ValueError("concurrency must be at least 1")
        if not self.output:
            raise ValueError("output must name a folder")
        names = [analysis.name for analysis in self.analyses]
        if not names or len(set(names)) < len(names):
            raise ValueError("choose at least one analysis, and each only once")
        missing_tables = [
            table.name for table in self.tables if table.name not in self.paths
        ]
        if missing_tables:
            raise ValueError(f"no input is configured for {', '.join(missing_tables)}")

    @property
    def tables(self) -> list[Table]:
        """The input tables required by the report."""
        if len(self.analyses) == len(STANDARD_ANALYSES):
            return list(TABLES)
        return [
            t for t in TABLES if any(t in analysis.reads for analysis in self.analyses)
        ]

    @property
    def paths(self) -> dict[str, str]:
        """The configured paths of the required tables, keyed by table name."""
        paths_by_table = {get_table(name): path for name, path in self.inputs.items()}
        return {
            table.name: paths_by_table[table]
            for table in self.tables
            if table in paths_by_table
        }

    @classmethod
    def from_mapping(cls, settings: Mapping[str, object]) -> ReportConfig:
        """Build a config from a mapping. ``analyses`` lists names or maps names to parameters."""
        _reject_unknown_settings(settings, cls)
        _reject_unknown_settings(settings.get("csv", {}), CsvFormat)
        if "inputs" not in settings or "output" not in settings:
            raise ValueError("a report needs the settings inputs and output")
        if "analyses" in settings:
            names = settings["analyses"]
            parameters = names if isinstance(names, Mapping) else {}
            analyses = tuple(get_analysis(name, parameters.get(name)) for name in names)
            settings = {**settings, "analyses": analyses}
        return cls(**{**settings, "csv": CsvFormat(**settings.get("csv", {}))})

    @classmethod
    def from_file(cls, path: str | Path, **overrides: object) -> ReportConfig:
        """Load a config from a JSON file, applying ``overrides`` on top."""
        return cls.from_mapping(
            {**json.loads(Path(path).read_text("utf-8")), **overrides}
        )


def _reject_unknown_settings(settings: Mapping[str, object], config_cls: type) -> None:
    unknown = set(settings) - {setting.name for setting in fields(config_cls)}
    if unknown:
        raise ValueError(f"unknown report setting {', '.join(sorted(unknown))}")
