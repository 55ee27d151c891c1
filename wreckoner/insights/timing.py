"""Crash statistics by month, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.times import month_start
from wreckoner.operators.frames import union_by_name
from wreckoner.sources.scratch import materialize


def compute_monthly_trend(persons: DataFrame) -> DataFrame:
    """Count monthly crashes and fatal crashes, with 12-month totals and year-over-year change.

    Each crash is assigned to the month of its earliest timestamp. Gaps between the first and last
    month are filled with zero counts.
    """
    monthly_counts = materialize(
        persons.where("crash_id IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"), F.bool_or(P.is_killed()).alias("fatal")
        )
        .where("crash_ts IS NOT NULL")
        .groupBy(month_start("crash_ts").alias("month"))
        .agg(F.expr("count(*) AS n_crashes"), F.expr("count_if(fatal) AS n_fatal"))
    )
    # Each month contributes to its own aggregates and to those of the next 12 months.
    rolling_counts = (
        monthly_counts.selectExpr("*", "explode(sequence(0, 12)) AS age")
        .groupBy(F.expr("add_months(month, age) AS crash_month"))
        .agg(
            F.expr("sum(n_crashes) FILTER (WHERE age = 0) AS n_crashes"),
            F.expr("sum(n_fatal) FILTER (WHERE age = 0) AS n_fatal"),
            F.expr("sum(n_fatal) FILTER (WHERE age < 12) AS n_fatal_12m"),
            F.expr("sum(n_crashes) FILTER (WHERE age = 12) AS year_before"),
        )
    )
    month_spine_sql = (
        "explode(sequence(min(month), max(month), INTERVAL 1 MONTH)) AS crash_month"
    )
    return (
        monthly_counts.selectExpr(month_spine_sql)
        .join(rolling_counts, "crash_month", "left")
        .fillna(0)
        .withColumn(
            "yearly_change", F.expr("try_divide(n_crashes - year_before, year_before)")
        )
        .drop("year_before")
    )


def compute_risk_by_weekday_hour(
    persons: DataFrame, units: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count total, alcohol, speeding and hit-and-run crashes by weekday (Monday is 1) and hour."""
    risks = ("alcohol", "speeding", "hit_and_run")
    risk_flags = union_by_name(
        [
            persons.select(
                "crash_id", "crash_ts", P.is_alcohol_positive().alias("alcohol")
            ),
            charges.where(P.is_speeding()).selectExpr("crash_id", "true AS speeding"),
            units.select(
                "crash_id", "crash_ts", P.is_hit_and_run().alias("hit_and_run")
            ),
        ]
    )
    return (
        risk_flags.where("crash_id IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            F.expr("min(crash_ts) AS time"),
            *(F.expr(f"bool_or({r}) AS {r}") for r in risks),
        )
        .where("time IS NOT NULL")
        .groupBy(
            F.expr("weekday(time) + 1 AS weekday"), F.expr("hour(time) AS hour_of_day")
        )
        .agg(
            F.expr("count(*) AS n_crashes"),
            *(F.expr(f"count_if({r}) AS n_{r}") for r in risks),
        )
    )
