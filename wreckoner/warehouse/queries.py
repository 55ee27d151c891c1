"""Entry points that build the derived tables from a folder of Parquet crash tables.

Stored tables are backfilled one period at a time in arrival order. ``store`` is the output folder
for the table and defaults to shared scratch storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wreckoner.functions.times import arrival_period_filters
from wreckoner.schema import UNITS
from wreckoner.sources.catalog import open_folder
from wreckoner.sources.scratch import scratch_path
from wreckoner.warehouse.crashes import CrashTable
from wreckoner.warehouse.current import CurrentTable
from wreckoner.warehouse.history import death_toll_by_month, injury_history
from wreckoner.warehouse.licenses import conditions_per_driver
from wreckoner.warehouse.monthly import MonthlyTable
from wreckoner.warehouse.release import write_release
from wreckoner.warehouse.sampling import write_sample


def crash_summary_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and return the crash summary table, overwriting any existing one."""
    table = CrashTable(spark, store or scratch_path(spark, "crashes"))
    table.rebuild(open_folder(spark, data_dir))
    return table.read()


def crash_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff_dates: Sequence[str] = ("2023-07-01", "2024-01-01"),
) -> DataFrame:
    """Build the crash table as of the first cutoff, merge later deliveries and flag the changes."""
    tables = open_folder(spark, data_dir)
    table = CrashTable(spark, store or scratch_path(spark, "crashes"))
    first_period, *later_periods = arrival_period_filters(*cutoff_dates).values()
    base_version = table.rebuild(tables.where(first_period))
    for period in later_periods:
        table.merge(tables.where(period))
    return table.changes_since(base_version)


def unit_supplement_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff_dates: Sequence[str] = ("2023-01-01",),
) -> DataFrame:
    """Upsert each delivery and return the latest record for each vehicle."""
    units = open_folder(spark, data_dir).units
    table = CurrentTable(spark, store or scratch_path(spark, "current-units"), UNITS)
    for delivery, period in arrival_period_filters(*cutoff_dates).items():
        table.merge(units.where(period), delivery)
    return table.read()


def units_monthly_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff_dates: Sequence[str] = ("2023-07-01",),
) -> DataFrame:
    """Partition vehicles by crash month and return totals, with the last delivery's additions."""
    units = open_folder(spark, data_dir).units
    table = MonthlyTable(spark, store or scratch_path(spark, "monthly-units"), UNITS)
    periods = arrival_period_filters(*cutoff_dates)
    for delivery, period in periods.items():
        table.add(units.where(period), delivery)
    return table.month_totals(delivery=list(periods)[-1])


def person_injury_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's injury severity history across supplements."""
    return injury_history(open_folder(spark, data_dir).persons)


def death_toll_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported death toll as of each month end, with additions and retractions."""
    return death_toll_by_month(injury_history(open_folder(spark, data_dir).persons))


def driver_license_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of licence restrictions and endorsements per unit that has a driver."""
    return conditions_per_driver(open_folder(spark, data_dir))


def crash_sample_extract(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all fatal crashes and a 10% sample of the rest as six tables, and list them."""
    return write_sample(
        open_folder(spark, data_dir), store or scratch_path(spark, "sample")
    )


def person_public_release(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write person records without IDs, generalizing quasi-identifiers for k-anonymity (k=5)."""
    persons = open_folder(spark, data_dir).persons
    return write_release(persons, store or scratch_path(spark, "release"))
