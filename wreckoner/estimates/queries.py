"""Query entry points that run the estimates on a folder of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.estimates.delays import estimate_reporting_delays
from wreckoner.estimates.distinct import (
    MonthlyVehicleSketches,
    estimate_crashes_by_make,
)
from wreckoner.estimates.frequent import estimate_frequent_items
from wreckoner.sources.catalog import open_folder
from wreckoner.sources.scratch import scratch_path


def approx_crashes_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crashes and vehicles per make."""
    return estimate_crashes_by_make(open_folder(spark, data_dir).units)


def approx_rolling_vehicle_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles per month and per trailing year from stored monthly sketches."""
    sketches = MonthlyVehicleSketches(
        spark, store or scratch_path(spark, "vehicle-sketches")
    )
    sketches.rebuild(open_folder(spark, data_dir).units)
    return sketches.rolling_counts()


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay quantiles by table and crash month."""
    return estimate_reporting_delays(open_folder(spark, data_dir))


def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge descriptions that each account for roughly 1% or more of all charges."""
    return estimate_frequent_items(open_folder(spark, data_dir).charges, "charge")
