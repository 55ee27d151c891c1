"""Blood alcohol quantiles and ZIP code hotspots for positive alcohol tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.aggregates import binomial_z_score
from wreckoner.functions.fields import age_band, five_digit_zip, plausible_age
from wreckoner.functions.text import matches
from wreckoner.schema import PERSON_KEY


def compute_blood_alcohol_quantiles(
    persons: DataFrame, bac_limit: float = 0.08
) -> DataFrame:
    """Compute the exact median and 90th percentile of positive readings by age band and gender.

    Readings have at most three decimal places, so each group is pre-aggregated into a histogram of
    at most 1,000 values, and the quantiles are computed from that.
    """
    is_valid_positive = P.is_alcohol_positive() & matches(
        "prsn_bac_test_rslt", r"0\.[0-9]{1,3}"
    )
    histogram = persons.where(is_valid_positive).groupBy(
        age_band(plausible_age()).alias("age_band"),
        F.expr("prsn_gndr_id AS gender"),
        F.expr("double(prsn_bac_test_rslt) AS reading"),
    )
    return (
        histogram.agg(F.expr("count(*) AS n"))
        .groupBy("age_band", "gender")
        .agg(
            F.expr("sum(n) AS n_readings"),
            F.expr(f"sum(if(reading >= {bac_limit}D, n, 0)) AS n_over_limit"),
            F.expr("percentile(reading, 0.5, n) AS p50"),
            F.expr("percentile(reading, 0.9, n) AS p90"),
        )
    )


def find_zip_hotspots(
    persons: DataFrame, min_tested: int = 20, min_z: float = 3.0
) -> DataFrame:
    """Score each five-digit ZIP code's positive test rate against the overall rate.

    A hotspot has at least ``min_tested`` tested people and a z-score of at least ``min_z``.
    """
    zip_counts = (
        persons.where(P.is_alcohol_tested())
        .select(
            *PERSON_KEY,
            five_digit_zip().alias("zip"),
            P.is_alcohol_positive().alias("drunk"),
        )
        .dropna()
        .groupBy("zip", *PERSON_KEY)
        .agg(F.expr("bool_or(drunk) AS drunk"))
        .groupBy("zip")
        .agg(F.expr("count(*) AS n_tested"), F.expr("count_if(drunk) AS n_positive"))
    )
    overall_rate = zip_counts.selectExpr("sum(n_positive) / sum(n_tested)").scalar()
    z_score = binomial_z_score(F.col("n_positive"), F.col("n_tested"), F.col("rate"))
    is_hotspot = F.expr(f"n_tested >= {min_tested} AND (z_score >= {min_z}) IS TRUE")
    scored = zip_counts.withColumn("rate", overall_rate).withColumn("z_score", z_score)
    return scored.withColumn("hotspot", is_hotspot).drop("rate")
