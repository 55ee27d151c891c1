"""Entry points for running vehicle linkage over a folder of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.linkage import networks, sightings
from wreckoner.sources.catalog import open_folder


def repeat_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered history of vehicles with multiple crashes, with the time between crashes."""
    return sightings.build_repeat_crash_history(open_folder(spark, data_dir).units)


def double_filed_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes filed under multiple ids and assign a master id to each group."""
    return sightings.find_double_filed_groups(open_folder(spark, data_dir).units)


def vehicle_pairs_in_repeat_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles recorded together in two or more crashes."""
    return networks.find_recurring_pairs(open_folder(spark, data_dir).units)


def linked_vehicle_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles into networks (connected components) linked by shared crashes."""
    return networks.find_vehicle_networks(open_folder(spark, data_dir).units)
