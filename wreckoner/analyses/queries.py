"""Query entry points that run the analyses on a folder of Parquet crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.analyses import diagnostics, own_vehicle, standard
from wreckoner.analyses.yearly import run_analyses_by_year
from wreckoner.sources.catalog import open_folder


def crashes_with_male_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes in which more than two males were killed."""
    return standard.CrashesWithMaleDeaths().answer(open_folder(spark, data_dir))


def two_wheeler_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-wheelers involved in crashes."""
    return standard.TwoWheelerCount().answer(open_folder(spark, data_dir))


def top_makes_no_airbag_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five car makes in crashes where a driver died with no airbag deployed."""
    return standard.TopMakesNoAirbagDeaths().answer(open_folder(spark, data_dir))


def licensed_hit_and_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hit-and-run vehicles in crashes that involve a licensed driver."""
    return standard.LicensedHitAndRunCount().answer(open_folder(spark, data_dir))


def top_state_without_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence state with the most people in crashes that involve no females."""
    return standard.TopStateWithoutFemales().answer(open_folder(spark, data_dir))


def injury_makes_rank_3_to_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third to fifth most common makes in crashes with an injury or death."""
    return standard.InjuryMakes().answer(open_folder(spark, data_dir))


def top_ethnicity_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common ethnicity among people in crashes involving each body style."""
    return standard.TopEthnicityPerBodyStyle().answer(open_folder(spark, data_dir))


def top_alcohol_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ZIP codes for positive alcohol tests in crashes involving a car."""
    return standard.TopAlcoholZipCodes().answer(open_folder(spark, data_dir))


def severe_insured_no_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes with a severely damaged, insured vehicle and no property damage record."""
    return standard.SevereInsuredNoPropertyDamage().answer(open_folder(spark, data_dir))


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five makes in speeding crashes with a licensed person and a common vehicle."""
    return standard.TopSpeedingMakes().answer(open_folder(spark, data_dir))


def crash_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten standard analyses for each crash year."""
    return run_analyses_by_year(open_folder(spark, data_dir))


def crash_predicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each of the eleven predicates shared by the analyses."""
    return diagnostics.count_predicate_matches(open_folder(spark, data_dir))


def units_in_common_states_and_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows whose plate state and colour are both among the most common for cars."""
    return diagnostics.filter_common_vehicles(open_folder(spark, data_dir).units)


def speeding_condition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crashes that pass or fail each of the speeding ranking's three conditions."""
    return diagnostics.compute_speeding_condition_overlap(open_folder(spark, data_dir))


def null_drop_loss_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicle rows dropped for nulls per make and report the column responsible."""
    return diagnostics.compute_null_drop_loss(open_folder(spark, data_dir).units)


def person_unit_pairs_by_crash_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out from joining people to vehicles on crash ID alone, by crash size."""
    tables = open_folder(spark, data_dir)
    return diagnostics.compute_join_fanout(tables.persons, tables.units)


def own_car_no_airbag_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five makes by number of cars whose own driver died with no airbag deployed."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.rank_makes_by_no_airbag_deaths(tables.persons, tables.units)


def own_driver_hit_and_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit-and-run vehicles whose own driver was licensed, with their charge counts."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.find_licensed_hit_and_runs(
        tables.persons, tables.units, tables.charges
    )


def states_by_crashes_without_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank licence states by crashes that involve no females, counting crashes, not people."""
    return own_vehicle.rank_states_by_crashes_without_gender(
        open_folder(spark, data_dir).persons
    )


def makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank makes by number of occupants injured or killed."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.rank_makes_by_casualties(tables.persons, tables.units)


def occupant_ethnicity_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common occupant ethnicity for each body style."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.get_top_occupant_ethnicities(tables.persons, tables.units)


def alcohol_factor_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five driver ZIP codes by car crashes with alcohol as a contributing factor."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.rank_alcohol_factor_zips(tables.persons, tables.units)


def crashes_with_wrecked_insured_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes with a severely damaged, insured car and no actual property damage."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.find_severe_insured_car_crashes(tables.units, tables.damages)


def speeding_driver_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five car makes most often driven by licensed drivers charged with speeding."""
    tables = open_folder(spark, data_dir)
    return own_vehicle.speeding_driver_makes(
        tables.persons, tables.units, tables.charges
    )
