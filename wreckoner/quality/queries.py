"""Profiling, audit and cleaning queries over a directory of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.quality import audits, cleaning, profile
from wreckoner.schema import PERSON_KEY
from wreckoner.sources.catalog import open_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, placeholders, exact distinct counts and max text length per input column."""
    return profile.column_profile(open_folder(spark, data_dir))


def top_labels_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent labels in each categorical column."""
    return profile.top_labels(open_folder(spark, data_dir))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input for duplicate rows and keys with conflicting versions."""
    return audits.audit_duplicates(open_folder(spark, data_dir))


def orphan_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys in each input that have no matching crash or vehicle."""
    return audits.orphan_rows(open_folder(spark, data_dir))


def person_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person records that violate a key, death count, age, ZIP code or license rule."""
    persons_df = open_folder(spark, data_dir).persons
    return audits.rule_violations(persons_df, PERSON_KEY, audits.person_rules())


def unit_labels_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle row with normalized, typed labels."""
    return cleaning.clean_unit_labels(open_folder(spark, data_dir).units)


def charge_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each charge description to its most likely canonical spelling."""
    return cleaning.build_spelling_map(open_folder(spark, data_dir).charges, "charge")
