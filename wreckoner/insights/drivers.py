"""Driver statistics: fault ratio by age and offences by licence condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.aggregates import any_row
from wreckoner.functions.fields import age_band, plausible_age
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import groups_of_two
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.catalog import Catalog
from wreckoner.warehouse.licenses import license_conditions


def compute_fault_ratio_by_age(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the ratio of at-fault to not-at-fault drivers per ten-year age band.

    Uses only two-unit crashes with exactly one unit at fault. Their not-at-fault drivers are a
    representative sample of drivers on the road, so the ratio measures risk without mileage data
    (quasi-induced exposure).
    """
    at_fault = P.is_known("contrib_factr_id") & (F.col("contrib_factr_id") != "NONE")
    combined = union_by_name(
        [
            units.select(
                *UNIT_KEY, F.lit(True).alias("listed"), at_fault.alias("at_fault")
            ),
            persons.where(P.is_any_driver()).select(
                *UNIT_KEY, plausible_age().alias("age")
            ),
        ]
    )
    per_unit = (
        combined.dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            F.expr("bool_or(listed) AS listed"),
            any_row("at_fault").alias("at_fault"),
            F.expr("max(age) AS age"),
        )
        .where("listed")
    )
    return (
        groups_of_two(per_unit, "crash_id", ["at_fault", "age"])
        .where("a.at_fault <> b.at_fault")
        .selectExpr("inline(array(a, b))")
        .where("age IS NOT NULL")
        .groupBy(age_band(F.col("age")).alias("age_band"))
        .agg(
            F.expr("count_if(at_fault) AS n_at_fault"),
            F.expr("count_if(!at_fault) n_blameless"),
        )
        .withColumn("fault_ratio", F.try_divide("n_at_fault", "n_blameless"))
    )


def count_outcomes_by_license_condition(tables: Catalog) -> DataFrame:
    """Count total, alcohol, speeding and hit-and-run drivers per restriction and endorsement."""
    offenders = {
        "alcohol": tables.persons.where(P.is_alcohol_positive()),
        "speeding": tables.charges.where(P.is_speeding()),
        "hit_and_run": tables.units.where(P.is_hit_and_run()),
    }
    offence_flags = (
        union_by_name(
            df.selectExpr(*UNIT_KEY, f"true AS {name}")
            for name, df in offenders.items()
        )
        .groupBy(*UNIT_KEY)
        .agg(*(F.expr(f"bool_or({name}) AS {name}") for name in offenders))
    )
    return (
        license_conditions(tables)
        .distinct()
        .join(offence_flags, UNIT_KEY, "left")
        .groupBy("kind", "label")
        .agg(
            F.expr("count(*) AS n_drivers"),
            *(F.expr(f"count_if({name}) AS n_{name}") for name in offenders),
        )
    )
