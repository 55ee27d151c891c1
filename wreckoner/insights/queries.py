"""Entry points for running the statistics over a folder of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.insights import (
    alcohol,
    casualties,
    drivers,
    free_text,
    patterns,
    timing,
    vehicles,
)
from wreckoner.sources.catalog import open_folder


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people, deaths and crashes by role, gender and injury severity, with all subtotals."""
    return casualties.build_casualty_cube(open_folder(spark, data_dir).persons)


def driver_death_rates_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver death rates by make and airbag status, with confidence intervals."""
    tables = open_folder(spark, data_dir)
    return casualties.compute_driver_death_rates(tables.persons, tables.units)


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly crashes and fatal crashes, with 12-month totals and year-over-year change."""
    return timing.compute_monthly_trend(open_folder(spark, data_dir).persons)


def risk_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alcohol, speeding and hit-and-run crashes by weekday and hour."""
    tables = open_folder(spark, data_dir)
    return timing.compute_risk_by_weekday_hour(
        tables.persons, tables.units, tables.charges
    )


def collision_partner_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of body styles occurs in the same crash."""
    return vehicles.count_collision_pairs(open_folder(spark, data_dir).units)


def damage_by_cover_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by insurance cover type and most severe damage class."""
    return vehicles.pivot_damage_by_cover(open_folder(spark, data_dir).units)


def license_condition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alcohol, speeding and hit-and-run drivers per licence restriction and endorsement."""
    return drivers.count_outcomes_by_license_condition(open_folder(spark, data_dir))


def fault_ratio_by_driver_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of at-fault to not-at-fault drivers in two-unit crashes by age band."""
    tables = open_folder(spark, data_dir)
    return drivers.compute_fault_ratio_by_age(tables.persons, tables.units)


def blood_alcohol_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact blood alcohol quantiles for positive tests by age band and gender."""
    return alcohol.compute_blood_alcohol_quantiles(open_folder(spark, data_dir).persons)


def alcohol_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ZIP codes with more positive alcohol tests than expected for their test count."""
    return alcohol.find_zip_hotspots(open_folder(spark, data_dir).persons)


def charge_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charges that contain each offence keyword."""
    return free_text.count_charge_keywords(open_folder(spark, data_dir).charges)


def damaged_property_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash counts and fatal share for each term in the damaged property records."""
    tables = open_folder(spark, data_dir)
    return free_text.summarize_damage_terms(tables.damages, tables.persons)


def crash_circumstance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of crash circumstances, with the fatality lift of each."""
    tables = open_folder(spark, data_dir)
    return patterns.mine_frequent_itemsets(tables.persons, tables.units)
