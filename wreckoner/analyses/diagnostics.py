"""Diagnostic queries that help explain the results of the standard analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.standard import TopSpeedingMakes
from wreckoner.functions import predicates as P
from wreckoner.functions.aggregates import any_row, total
from wreckoner.functions.sql import quoted, text_literal
from wreckoner.operators.frames import union_by_name
from wreckoner.schema import CHARGES, PERSONS, UNIT_KEY, UNITS, Table
from wreckoner.sources.catalog import Catalog

SHARED_PREDICATES = {
    UNITS: (
        P.is_car,
        P.is_two_wheeler,
        P.is_hit_and_run,
        P.is_insured,
        P.is_badly_damaged,
    ),
    PERSONS: (
        P.is_any_driver,
        P.is_licensed,
        P.is_killed,
        P.is_hurt,
        P.is_alcohol_positive,
    ),
    CHARGES: (P.is_speeding,),
}


def count_predicate_matches(tables: Catalog) -> DataFrame:
    """Count the rows matching each shared predicate, scanning each table once."""

    def count_matches(table: Table) -> DataFrame:
        count_exprs = [
            F.count_if(predicate()).alias(predicate.__name__)
            for predicate in SHARED_PREDICATES[table]
        ]
        counts_df = tables[table].select(F.count("*").alias("n_rows"), *count_exprs)
        return counts_df.unpivot("n_rows", None, "predicate", "n_matches").selectExpr(
            "predicate", f"'{table.name}' AS source", "n_rows", "n_matches"
        )

    return union_by_name(count_matches(table) for table in SHARED_PREDICATES)


def _with_state_and_color_ranks(
    units: DataFrame, ranking: TopSpeedingMakes, how: str
) -> DataFrame:
    """Join vehicles to the ranks of the most frequent plate states and colors among cars."""
    fleet_df = ranking.fleet.rows(Catalog.of(units=units))
    top_states_df = ranking.common_states(fleet_df).selectExpr(
        "label AS plate_state", "position AS state_position"
    )
    top_colors_df = ranking.common_colors(fleet_df).selectExpr(
        "sublabel AS color", "position AS color_position"
    )
    return (
        units.selectExpr(
            *UNIT_KEY, "veh_lic_state_id AS plate_state", "veh_color_id AS color"
        )
        .join(F.broadcast(top_states_df), "plate_state", how)
        .join(F.broadcast(top_colors_df), "color", how)
        .select(*UNIT_KEY, "plate_state", "color", "state_position", "color_position")
    )


def filter_common_vehicles(
    units: DataFrame, ranking: TopSpeedingMakes = TopSpeedingMakes()
) -> DataFrame:
    """Return the vehicle rows that pass the speeding ranking's plate state and color filters."""
    return _with_state_and_color_ranks(units, ranking, "inner")


def compute_speeding_condition_overlap(
    tables: Catalog, ranking: TopSpeedingMakes = TopSpeedingMakes()
) -> DataFrame:
    """Count crashes and vehicle rows per combination of the speeding ranking's three conditions."""
    conditions = ["common_vehicle", "speeding", "licensed"]
    flags_df = union_by_name(
        [
            _with_state_and_color_ranks(tables.units, ranking, "left").selectExpr(
                "crash_id",
                "state_position IS NOT NULL AND color_position IS NOT NULL AS common_vehicle",
                "1 AS n_units",
            ),
            tables.charges.select("crash_id", P.is_speeding().alias("speeding")),
            tables.persons.select("crash_id", P.is_licensed().alias("licensed")),
        ]
    )
    return (
        flags_df.where("crash_id IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            *(any_row(name).alias(name) for name in conditions),
            total("n_units").alias("n_units"),
        )
        .groupBy(*conditions)
        .agg(F.expr("count(*) AS n_crashes"), F.expr("sum(n_units) AS n_units"))
    )


def compute_null_drop_loss(units: DataFrame) -> DataFrame:
    """Return, per make, the share of rows lost to ``dropna`` and the column with the most nulls."""
    columns = units.columns
    null_counts = [f"count_if({quoted(name)} IS NULL)" for name in columns]
    null_count_structs = ", ".join(
        f"struct(-{count} AS shortfall, {text_literal(name.lower())} AS name)"
        for name, count in zip(columns, null_counts)
    )
    make_stats_df = units.groupBy(F.col("veh_make_id").alias("make")).agg(
        F.expr("count(*) AS n_rows"),
        F.count_if(P.is_complete(units)).alias("n_complete"),
        F.expr(f"array_min(array({null_count_structs})) AS worst"),
    )
    return make_stats_df.selectExpr(
        "make",
        "n_rows",
        "n_complete",
        "(n_rows - n_complete) / n_rows AS lost_share",
        "if(worst.shortfall < 0, worst.name, NULL) AS worst_column",
    )


def compute_join_fanout(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count the person-vehicle pairs from joining on crash id versus unit key, by crash size.

    Row counts are multiplied instead of running the join, so the cost stays linear in the number of
    rows even for a very large crash.
    """
    tagged_df = union_by_name(
        [
            persons.selectExpr(*UNIT_KEY, "1 AS person", "0 AS unit"),
            units.selectExpr(*UNIT_KEY, "0 AS person", "1 AS unit"),
        ]
    )
    return (
        tagged_df.where("crash_id IS NOT NULL")
        .groupBy(*UNIT_KEY)
        .agg(F.expr("sum(person) AS persons"), F.expr("sum(unit) AS units"))
        .groupBy("crash_id")
        .agg(
            F.expr("sum(persons) AS n_person_rows"),
            F.expr("sum(units) AS n_unit_rows"),
            F.expr("sum(if(unit_nbr IS NULL, 0, persons * units)) AS n_own_pairs"),
        )
        .groupBy("n_person_rows", "n_unit_rows")
        .agg(
            F.expr("count(*) AS n_crashes"),
            F.expr("sum(n_person_rows * n_unit_rows) AS n_pairs"),
            F.expr("sum(n_own_pairs) AS n_own_pairs"),
        )
    )
