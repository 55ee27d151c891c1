"""Queries that validate, read and load the delivered extracts in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators.frames import spread
from wreckoner.schema import CHARGES, PERSONS
from wreckoner.sources import extracts
from wreckoner.sources.extract_store import ExtractStore
from wreckoner.sources.extracts import FILE_KEY, read_extract_lines
from wreckoner.sources.scratch import scratch_path


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for the columns that the analyses require."""
    headers = extracts.check_headers(read_extract_lines(spark, data_dir))
    return headers.select(*FILE_KEY, "n_columns", "missing", "accepted", "n_lines")


def extract_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load all delivered files and return the quarantined lines with their rejection reasons."""
    extract_store = ExtractStore(spark, store or scratch_path(spark, "extracts"))
    extract_store.replace(spread(read_extract_lines(spark, data_dir)))
    return extract_store.quarantined()


def extract_persons_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the delivered person files into one typed table with each row's source file and line."""
    extract_store = ExtractStore(spark, store or scratch_path(spark, "extracts"))
    extract_store.replace(spread(read_extract_lines(spark, data_dir, PERSONS.feed)))
    return extract_store.accepted(PERSONS).select(
        "file_id", "line_no", *PERSONS.required
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each accepted file from all of its values."""
    return extracts.infer_column_types(spread(read_extract_lines(spark, data_dir)))


def csv_scan_raw(
    spark: SparkSession, data_dir: str, feed: str = CHARGES.feed
) -> DataFrame:
    """Read the delivered charge files as positional fields, without headers or type inference."""
    return extracts.raw_fields(read_extract_lines(spark, data_dir, feed))
