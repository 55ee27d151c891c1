"""Reports over a directory of Parquet tables. Written output is read back and returned."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wreckoner.analyses import evidence
from wreckoner.analyses.standard import TwoWheelerCount
from wreckoner.operators.frames import spread
from wreckoner.plans.config import ReportConfig
from wreckoner.plans.report import (
    report_from_extracts,
    report_on_current_records,
    report_on_deduplicated_crashes,
    run_report,
)
from wreckoner.sources.catalog import folder_paths, open_folder
from wreckoner.sources.csv_files import read_count, write_count
from wreckoner.sources.extracts import read_extract_lines
from wreckoner.sources.scratch import scratch_path

# Configures six analyses with swapped gender filters and larger top-N limits.
LONG_LISTS_CONFIG_PATH = Path(__file__).with_name("long_lists.json")


def crash_report_with_parameters(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    config_path: str | Path = LONG_LISTS_CONFIG_PATH,
) -> DataFrame:
    """Run the report with the analyses and parameters specified in a config file."""
    output_dir = store or scratch_path(spark, "report")
    config = ReportConfig.from_file(
        config_path, inputs=folder_paths(data_dir), output=output_dir
    )
    return run_report(spark, config).select("analysis", "position", "label", "n")


def crash_report_from_extracts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the ten analyses directly on the raw extracts, quarantining invalid lines."""
    lines_df = spread(read_extract_lines(spark, data_dir))
    return report_from_extracts(lines_df, store or scratch_path(spark, "report")).drop(
        "run_no"
    )


def crash_report_on_current_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the ten analyses on only the latest record for each vehicle and person."""
    tables = open_folder(spark, data_dir)
    return report_on_current_records(
        tables, store or scratch_path(spark, "report")
    ).drop("run_no")


def crash_report_without_double_filing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the ten analyses after deduplicating crashes filed under multiple IDs."""
    tables = open_folder(spark, data_dir)
    output_dir = store or scratch_path(spark, "report")
    return report_on_deduplicated_crashes(tables, output_dir).drop("run_no")


def crash_report_evidence(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write an audit trail of the crashes that contribute to each figure in the report."""
    return evidence.write_audit_trail(
        open_folder(spark, data_dir), store or scratch_path(spark, "trail")
    )


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap crashes to estimate how likely each make, state and ZIP code is to be ranked."""
    return evidence.bootstrap_ranking_stability(open_folder(spark, data_dir))


def stored_two_wheeler_count(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the two-wheeler count as the single line ``count,<number>``."""
    path = store or scratch_path(spark, "count")
    write_count(TwoWheelerCount().answer(open_folder(spark, data_dir)), path)
    return read_count(spark, path)
