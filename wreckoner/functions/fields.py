"""Expressions that parse and validate raw crash report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckoner.functions.predicates import SEVERITY_SCALE
from wreckoner.functions.text import matches

MAX_AGE = 110


def has_valid_vin() -> Column:
    """Check that the raw VIN is exactly 17 upper-case letters or digits."""
    return matches("vin", "[A-Z0-9]{17}")


def five_digit_zip() -> Column:
    """Extract the ZIP code's five-digit prefix, or null if it has none."""
    return F.regexp_substr("drvr_zip", F.lit(r"\A[0-9]{5}"))


def plausible_age() -> Column:
    """Return the age in years, or null if out of range, as with the sentinels -1 and 999."""
    age = F.col("prsn_age")
    return F.when(age.between(0, MAX_AGE), age)


def age_band(age: Column, width: int = 10) -> Column:
    """Return the lower bound of the ``width``-year band containing a valid age."""
    return age - age % width


def injury_severity_level() -> Column:
    """Map the injury severity to its level from 1 to 5, or null if it is not on the scale."""
    position = F.array_position(F.lit(list(SEVERITY_SCALE)), F.col("prsn_injry_sev_id"))
    return F.nullifzero(position)


def damage_level(rating: Column) -> Column:
    """Parse a normalized damage rating: 0 for NO DAMAGE, n for DAMAGED n, otherwise null."""
    has_level = rating.rlike(r"\ADAMAGED [1-7]( |\z)")
    level = rating.substr(len("DAMAGED ") + 1, 1).cast("int")
    return F.when(rating == "NO DAMAGE", 0).when(has_level, level)
