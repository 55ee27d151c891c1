"""Strict, vehicle-level variants of the report's analyses.

The standard analyses join on the crash ID. These join each person and charge to their own vehicle
and count distinct vehicles, people or crashes, so duplicate rows do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.aggregates import any_row
from wreckoner.functions.fields import damage_level, five_digit_zip
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import semi_join_all, anti_join
from wreckoner.operators.ranking import (
    filter_to_top_values,
    top_per_group_with_ties,
    top_by_count,
)
from wreckoner.operators.sequences import with_row_number, with_rank
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize, temporary_folder

# Values of damaged_property that mean nothing was damaged.
NO_DAMAGE_VALUES = ("", "NA", "NONE", "NO DAMAGE")


def get_unit_labels(units: DataFrame, **labels: str) -> DataFrame:
    """Select the distinct labels per non-null unit key. Pass labels as ``alias=column``."""
    aliased_columns = (f"{column} AS {alias}" for alias, column in labels.items())
    return (
        units.dropna(subset=UNIT_KEY).selectExpr(*UNIT_KEY, *aliased_columns).distinct()
    )


def rank_makes_by_no_airbag_deaths(
    persons: DataFrame, units: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` makes by number of cars whose driver died with no airbag deployed."""
    cars = get_unit_labels(units.where(P.is_car()), make="veh_make_id")
    cars_with_deaths = semi_join_all(
        cars, UNIT_KEY, persons.where(P.died_without_airbag())
    )
    return top_by_count(cars_with_deaths, "make", "n_cars", k)


def find_licensed_hit_and_runs(
    persons: DataFrame, units: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return hit-and-run vehicles whose driver was licensed, with their distinct charge counts."""
    hit_and_runs = units.where(P.is_hit_and_run()).groupBy(*UNIT_KEY)
    hit_and_runs = hit_and_runs.agg(F.min("veh_make_id").alias("make"))
    licensed = persons.where(P.is_any_driver() & P.is_licensed())
    charge_counts = charges.groupBy(*UNIT_KEY).agg(
        F.count_distinct("charge").alias("n_charges")
    )
    return (
        semi_join_all(hit_and_runs, UNIT_KEY, licensed)
        .join(charge_counts, UNIT_KEY, "left")
        .fillna(0, "n_charges")
    )


def rank_states_by_crashes_without_gender(
    persons: DataFrame, gender: str = "FEMALE"
) -> DataFrame:
    """Rank licence states by number of crashes that involve no person of the given gender.

    A crash counts towards every known state on its rows. Tied states share a rank.
    """
    crash_states = (
        persons.where("crash_id IS NOT NULL")
        .groupBy("crash_id", F.col("drvr_lic_state_id").alias("state"))
        .agg(any_row(P.has_gender(gender)).alias("involved"))
    )
    # The aggregation leaves one row per crash and state, so window partitions stay small.
    involved_in_crash = F.bool_or("involved").over(Window.partitionBy("crash_id"))
    state_counts = (
        crash_states.withColumn("involved", involved_in_crash)
        .where(P.is_known("state"))
        .groupBy("state")
        .agg(
            F.expr("count(*) AS n_crashes"),
            F.expr("count_if(NOT involved) AS n_without_females"),
        )
        .withColumn("share", F.expr("n_without_females / n_crashes"))
    )
    return with_rank(state_counts, "state", "n_without_females", "state_rank")


def rank_makes_by_casualties(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Rank all known makes by number of occupants injured or killed."""
    casualties = (
        persons.dropna(subset=PERSON_KEY)
        .where(P.is_casualty())
        .groupBy(*PERSON_KEY)
        .agg(F.bool_or(P.is_killed()).alias("killed"))
        .groupBy(*UNIT_KEY)
        .agg(F.expr("count(*) AS n_casualties"), F.expr("count_if(killed) AS n_killed"))
    )
    make_totals = (
        get_unit_labels(units.where(P.is_known("veh_make_id")), make="veh_make_id")
        .join(casualties, UNIT_KEY)
        .groupBy("make")
        .agg(
            F.expr("sum(n_casualties) AS n_casualties"),
            F.expr("sum(n_killed) AS n_killed"),
        )
    )
    return with_row_number(make_totals, "make", "n_casualties")


def get_top_occupant_ethnicities(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Return the most common known occupant ethnicity for each body style, with its share."""
    occupants = (
        persons.dropna(subset=PERSON_KEY)
        .where(P.is_known("prsn_ethnicity_id"))
        .groupBy(*UNIT_KEY, F.col("prsn_ethnicity_id").alias("ethnicity"))
        .agg(F.count_distinct("prsn_nbr").alias("n_persons"))
    )
    ethnicity_counts = (
        get_unit_labels(
            units.where(P.is_known("veh_body_styl_id")), body_style="veh_body_styl_id"
        )
        .join(occupants, UNIT_KEY)
        .groupBy("body_style", "ethnicity")
        .agg(F.sum("n_persons").alias("n_persons"))
        .withColumn(
            "share", F.expr("n_persons / sum(n_persons) OVER (PARTITION BY body_style)")
        )
    )
    return top_per_group_with_ties(ethnicity_counts, ["body_style"], "n_persons")


def rank_alcohol_factor_zips(
    persons: DataFrame, units: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` five-digit driver ZIP codes by car crashes with alcohol as a factor."""
    alcohol_cars = units.where(
        P.is_car() & F.col("contrib_factr_id").contains("ALCOHOL")
    )
    driver_zips = persons.where(P.is_any_driver()).select(
        *UNIT_KEY, five_digit_zip().alias("zip")
    )
    crash_zips = semi_join_all(
        driver_zips.dropna().distinct(), UNIT_KEY, alcohol_cars
    ).select("crash_id", "zip")
    return top_by_count(crash_zips.distinct(), "zip", "n_crashes", k)


def find_severe_insured_car_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Return crashes with an insured car above damage level four and no actual property damage."""
    ratings = (F.col("veh_dmag_scl_1_id"), F.col("veh_dmag_scl_2_id"))
    severe_levels = (
        F.when(r.isin(*P.SEVERE_DAMAGE_RATINGS), damage_level(r)) for r in ratings
    )
    severe_crashes = (
        units.where(P.is_car() & P.mentions_insurance())
        .select("crash_id", "unit_nbr", F.greatest(*severe_levels).alias("damage"))
        .dropna(subset=["crash_id", "damage"])
        .groupBy("crash_id")
        .agg(
            F.expr("count(DISTINCT unit_nbr) AS n_cars"),
            F.expr("max(damage) AS worst_damage"),
        )
    )
    property_damage = damages.where(
        ~F.upper(F.trim("damaged_property")).isin(*NO_DAMAGE_VALUES)
    )
    return anti_join(severe_crashes, ["crash_id"], property_damage)


def speeding_driver_makes(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colors: int = 10,
) -> DataFrame:
    """Return the ``k`` car makes most often driven by licensed drivers charged with speeding.

    A car must have one of the ``n_colors`` most common colours and a plate from one of the
    ``n_states`` states with the most charged cars.
    """
    licensed = persons.where(P.is_driver() & P.is_licensed())
    row_flags = union_by_name(
        [
            charges.select(
                *UNIT_KEY, F.lit(True).alias("charged"), P.is_speeding().alias("sped")
            ),
            licensed.selectExpr(*UNIT_KEY, "true AS licensed"),
        ]
    )
    unit_flags = row_flags.groupBy(*UNIT_KEY).agg(
        F.expr("bool_or(charged) AS charged"),
        F.expr("bool_or(sped) AND bool_or(licensed) AS licensed_speeder"),
    )
    cars = get_unit_labels(
        units.where(P.is_car()),
        make="veh_make_id",
        state="veh_lic_state_id",
        color="veh_color_id",
    )

    def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
        values = df.select(*UNIT_KEY, column).dropna().distinct()
        return top_by_count(values, column, "n_cars", limit)

    with temporary_folder(units.sparkSession, "speeders") as folder:
        cars = materialize(cars.join(unit_flags, UNIT_KEY, "left"), folder)
        speeders = cars.where("licensed_speeder")
        speeders = filter_to_top_values(
            speeders,
            get_top_values(cars.where("charged"), "state", n_states),
            ["state"],
        )
        speeders = filter_to_top_values(
            speeders, get_top_values(cars, "color", n_colors), ["color"]
        )
        return materialize(get_top_values(speeders, "make", k))
