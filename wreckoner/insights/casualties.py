"""Casualty statistics by person and vehicle attributes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.own_vehicle import get_unit_labels
from wreckoner.functions import predicates as P
from wreckoner.functions.aggregates import wilson_interval
from wreckoner.operators.skew import HotKeys, with_group_aggregates
from wreckoner.schema import UNIT_KEY

_CUBE_DIMENSIONS = {
    "person_type": "prsn_type_id",
    "gender": "prsn_gndr_id",
    "severity": "prsn_injry_sev_id",
}
_SMALL_CRASH_ROWS = 8


def build_casualty_cube(persons: DataFrame) -> DataFrame:
    """Count rows, deaths and distinct crashes by role, gender and severity, with all subtotals.

    ``grouping_level`` distinguishes subtotals from null labels. It is a bitmask of the rolled-up
    dimensions: 4 for role, 2 for gender and 1 for severity.
    """
    dims = list(_CUBE_DIMENSIONS)
    fields = ", ".join(f"{column} AS {dim}" for dim, column in _CUBE_DIMENSIONS.items())
    deduped = _deduplicate_crash_profiles(
        persons.selectExpr("crash_id", f"struct({fields}, death_cnt) person")
    )
    grouping_sets = [
        [*subset, "crash_id"]
        for size in range(4)
        for subset in combinations(dims, size)
    ]
    per_crash = deduped.groupingSets(grouping_sets, "crash_id", *dims).agg(
        F.expr("int(grouping_id()) AS grouping_level"),
        F.expr("sum(alike) AS n_rows"),
        F.expr("sum(alike * nvl(death_cnt, 0)) AS n_deaths"),
        F.expr("max(nvl2(crash_id, alike, 0)) AS n_crashes"),
    )
    sums = (
        F.expr(f"sum({name}) AS {name}") for name in ("n_rows", "n_deaths", "n_crashes")
    )
    return per_crash.groupBy("grouping_level", *dims).agg(*sums)


def _deduplicate_crash_profiles(df: DataFrame) -> DataFrame:
    """Deduplicate crashes with identical person rows, storing the crash count in ``alike``.

    Counting distinct crashes for every subtotal shuffles eight copies of each row. Most crashes are
    small and share a profile, so deduplicating first greatly reduces that shuffle. Larger crashes
    are never collected into an array and pass through with a weight of 1.
    """
    with_size = with_group_aggregates(
        df, HotKeys.find(df, ["crash_id"]), size=F.count("*")
    )
    is_small = F.expr(f"size <= if(crash_id IS NULL, 0, {_SMALL_CRASH_ROWS})")
    profiles = (
        with_size.where(is_small)
        .groupBy("crash_id")
        .agg(F.expr("sort_array(collect_list(person)) AS people"))
        .groupBy("people")
        .agg(F.expr("min(crash_id) AS crash_id"), F.expr("count(*) AS alike"))
    )
    deduped = profiles.selectExpr("crash_id", "alike", "inline(people)")
    return deduped.union(
        with_size.where(~is_small).selectExpr("crash_id", "1", "person.*")
    )


def compute_driver_death_rates(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Compute drivers' death rates by their vehicle's make and airbag status, with 95% Wilson CIs."""
    drivers = (
        persons.where(P.is_driver())
        .groupBy(*UNIT_KEY, F.col("prsn_airbag_id").alias("airbag"))
        .agg(F.bool_or(P.is_killed()).alias("killed"))
    )
    low, high = wilson_interval(F.col("n_killed"), F.col("n_drivers"))
    return (
        get_unit_labels(units, make="veh_make_id")
        .join(drivers, UNIT_KEY)
        .groupBy("make", "airbag")
        .agg(F.expr("count(*) AS n_drivers"), F.expr("count_if(killed) AS n_killed"))
        .withColumns(
            {
                "death_rate": F.expr("n_killed / n_drivers"),
                "rate_low": low,
                "rate_high": high,
            }
        )
    )
