"""Aggregate and statistical expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_row(condition: Column | str) -> Column:
    """Return whether any row in the group meets the condition. Never null."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def total(value: Column | str) -> Column:
    """Sum over the group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a rate, which suits small samples and rare events."""
    rate = successes / trials
    correction = z * z / trials
    centre = rate + correction / 2
    margin = z * F.sqrt((rate * (1 - rate) + correction / 4) / trials)
    lower_bound = F.when(successes == 0, 0.0).otherwise(
        (centre - margin) / (1 + correction)
    )
    return lower_bound, (centre + margin) / (1 + correction)


def binomial_z_score(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the z-score of ``successes`` given the expected ``rate``. Null if that is 0 or 1."""
    expected = trials * rate
    return F.try_divide(successes - expected, F.sqrt(expected * (1 - rate)))
