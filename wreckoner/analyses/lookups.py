"""Short lookup queries over a directory of crash tables.

Each query isolates one operation used by the standard analyses (a filter, join, aggregation or
ranking), so that it can be inspected on its own or copied into a new analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.analyses.base import to_labeled_counts
from wreckoner.functions import predicates as P
from wreckoner.operators.matching import (
    join_counted_rows,
    fold,
    semi_join_all,
    anti_join,
)
from wreckoner.operators.ranking import (
    filter_to_top_values,
    top_per_group_with_ties,
    top,
    top_by_count,
)
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.sources.catalog import open_folder


def _count_by_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Count rows grouped by the ``labels`` columns, given as ``alias=column``."""
    group_cols = (F.col(column).alias(name) for name, column in labels.items())
    return rows.groupBy(*group_cols).agg(F.count("*").alias("n_rows"))


def _sum_by_label(counts_df: DataFrame, label: str, measure: str) -> DataFrame:
    return fold(counts_df.select("label", "n")).toDF(label, measure)


def vehicle_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle row's make and age in the crash year. Implausible ages are null."""
    units = open_folder(spark, data_dir).units
    age = F.year("crash_ts").cast("bigint") - F.col("veh_mod_year")
    return (
        units.select(
            *UNIT_KEY, F.col("veh_make_id").alias("make"), "veh_mod_year", "crash_ts"
        )
        .withColumn("vehicle_age", F.when(age.between(-1, 100), age.cast("int")))
        .drop("veh_mod_year", "crash_ts")
    )


def drivers_killed_without_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person rows of drivers who were killed and whose airbag did not deploy."""
    killed_df = open_folder(spark, data_dir).persons.where(P.died_without_airbag())
    return killed_df.selectExpr(*PERSON_KEY, "prsn_rest_id AS restraint")


def young_people_with_deaths(
    spark: SparkSession, data_dir: str, youngest: int = 16, oldest: int = 24
) -> DataFrame:
    """Count person rows with a recorded death by age, from ``youngest`` to ``oldest`` inclusive."""
    persons = open_folder(spark, data_dir).persons
    young_deaths_df = persons.where(
        F.col("prsn_age").between(youngest, oldest) & (F.col("death_cnt") > 0)
    )
    return _count_by_labels(young_deaths_df, age="prsn_age")


def cars_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows for each body style classified as a car."""
    cars_df = open_folder(spark, data_dir).units.where(P.is_car())
    return _count_by_labels(cars_df, body_style="veh_body_styl_id")


def severities_counted_as_hurt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows for each severity that classifies a crash as an injury crash."""
    injured_df = open_folder(spark, data_dir).persons.where(P.is_hurt())
    return _count_by_labels(injured_df, severity="prsn_injry_sev_id")


def covers_mentioning_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows for each coverage type that contains INSURANCE."""
    covered_df = open_folder(spark, data_dir).units.where(P.mentions_insurance())
    return _count_by_labels(covered_df, cover="fin_resp_type_id")


def covers_counted_as_insured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows for each coverage type that ends in INSURANCE."""
    insured_df = open_folder(spark, data_dir).units.where(P.is_insured())
    return _count_by_labels(insured_df, cover="fin_resp_type_id")


def complete_units_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows with no nulls in any column, by make."""
    return _count_by_labels(
        open_folder(spark, data_dir).units.dropna(), make="veh_make_id"
    )


def person_pairs_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicle-person row pairs that share a crash id, by body style."""
    tables = open_folder(spark, data_dir)
    vehicles_df = to_labeled_counts(tables.units, "veh_body_styl_id")
    pairs_df = join_counted_rows(
        vehicles_df, to_labeled_counts(tables.persons), ["crash_id"]
    )
    return _sum_by_label(pairs_df, "body_style", "n_pairs")


def units_in_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows in fatal crashes, by body style."""
    tables = open_folder(spark, data_dir)
    vehicles_df = fold(to_labeled_counts(tables.units, "veh_body_styl_id"))
    fatal_crash_units_df = semi_join_all(
        vehicles_df, ["crash_id"], tables.persons.where(P.is_killed())
    )
    return _sum_by_label(fatal_crash_units_df, "body_style", "n_units")


def crashes_without_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crashes that have no charges, with their vehicle row counts.

    Rows with a null crash id never match a charge and are reported as one crash.
    """
    tables = open_folder(spark, data_dir)
    crashes_df = _count_by_labels(tables.units, crash_id="crash_id")
    return anti_join(crashes_df, ["crash_id"], tables.charges)


def roles_in_sober_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows in crashes with no positive alcohol test, by person type."""
    persons = open_folder(spark, data_dir).persons
    person_types_df = fold(to_labeled_counts(persons, "prsn_type_id"))
    no_alcohol_df = anti_join(
        person_types_df, ["crash_id"], persons.where(P.is_alcohol_positive())
    )
    return _sum_by_label(no_alcohol_df, "person_type", "n_persons")


def makes_in_common_colors(
    spark: SparkSession, data_dir: str, n_colors: int = 10
) -> DataFrame:
    """Count vehicle rows whose color is among the ``n_colors`` most frequent, by make.

    Null can rank among the top colors, but never matches a row.
    """
    units = open_folder(spark, data_dir).units
    top_colors_df = top_by_count(units, "veh_color_id", "n_rows", n_colors)
    return _count_by_labels(
        filter_to_top_values(units, top_colors_df, ["veh_color_id"]), make="veh_make_id"
    )


def drunk_speeding_hit_and_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crashes with a positive alcohol test, a speeding charge and a hit-and-run."""
    tables = open_folder(spark, data_dir)
    alcohol_crashes_df = (
        tables.persons.where(P.is_alcohol_positive()).select("crash_id").distinct()
    )
    hit_and_run_df = tables.units.where(P.is_hit_and_run())
    speeding_df = tables.charges.where(P.is_speeding())
    return semi_join_all(alcohol_crashes_df, ["crash_id"], hit_and_run_df, speeding_df)


def crashes_with_several_deaths(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """Return the crashes whose total recorded deaths exceed ``more_than``."""
    persons = open_folder(spark, data_dir).persons
    deaths_df = persons.groupBy("crash_id").agg(F.sum("death_cnt").alias("n_deaths"))
    return deaths_df.where(F.col("n_deaths") > more_than)


def recorded_colors_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows with a non-null color, by make."""
    units_by_make = open_folder(spark, data_dir).units.groupBy(
        F.col("veh_make_id").alias("make")
    )
    return units_by_make.agg(F.count("veh_color_id").alias("n_colored"))


def airbag_states_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows by injury severity and airbag status."""
    persons = open_folder(spark, data_dir).persons
    return _count_by_labels(
        persons, severity="prsn_injry_sev_id", airbag="prsn_airbag_id"
    )


def unit_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total vehicle row count and the non-null counts for crash id and color."""
    return open_folder(spark, data_dir).units.selectExpr(
        "count(*) AS n_rows",
        "count(crash_id) AS n_identified",
        "count(veh_color_id) AS n_colored",
    )


def crashes_with_damage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct crash ids that have a property damage record."""
    return open_folder(spark, data_dir).damages.select("crash_id").distinct()


def color_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct color values, including null."""
    colors_df = open_folder(spark, data_dir).units.select("veh_color_id").distinct()
    return colors_df.selectExpr("count(*) AS n_colors")


def runner_up_plate_states(
    spark: SparkSession, data_dir: str, first: int = 3, last: int = 5
) -> DataFrame:
    """Return the plate states ranked ``first`` to ``last`` by frequency, with their ranks.

    Null is ranked like any other state.
    """
    state_counts_df = _count_by_labels(
        open_folder(spark, data_dir).units, plate_state="veh_lic_state_id"
    )
    return top(state_counts_df, "plate_state", "n_rows", last, first)


def top_color_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent color for each make, including ties."""
    units = open_folder(spark, data_dir).units
    return top_per_group_with_ties(
        _count_by_labels(units, make="veh_make_id", color="veh_color_id"),
        ["make"],
        "n_rows",
    )


def largest_crashes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` crash ids with the most vehicle rows, to help detect catch-all ids.

    Rows with a null crash id are ranked as one crash.
    """
    return top_by_count(open_folder(spark, data_dir).units, "crash_id", "n_rows", k)


def commonest_contributing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently recorded contributing factor."""
    factors_df = open_folder(spark, data_dir).units.selectExpr(
        "contrib_factr_id AS factor"
    )
    return top_by_count(factors_df, "factor", "n_rows", 1)


def speeding_charge_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeding charge rows by uppercased charge text."""
    speeding_df = open_folder(spark, data_dir).charges.where(P.is_speeding())
    return speeding_df.groupBy(F.upper("charge").alias("wording")).agg(
        F.count("*").alias("n_rows")
    )
