"""Estimate driver fatality odds ratios for gender, age, restraint, alcohol and motorcycle use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.fields import plausible_age
from wreckoner.models.fitting import LocalDerivatives, logistic, maximize
from wreckoner.operators.frames import small_frame


def fatality_odds_ratios(persons: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression of driver fatality on all terms and return their odds ratios.

    Age is measured in decades, centered at 40. A ridge penalty on all terms but the intercept keeps
    the coefficient finite for a term with no deaths. The result is empty unless the data contains
    both fatalities and survivors.

    The terms take at most 111 x 16 combinations of values. One Spark pass counts rows and deaths
    for each combination, and those counts are sufficient statistics for an exact fit.
    """
    flags = {
        "male": P.has_gender("MALE"),
        "unrestrained": F.col("prsn_rest_id") == "NONE",
        "alcohol": P.is_alcohol_positive(),
        "motorcycle": ~P.is_driver(),
    }
    terms = {
        "intercept": F.lit(1.0),
        "age": (F.col("prsn_age") - 40) / 10,
        **{name: F.when(flag, 1.0).otherwise(0.0) for name, flag in flags.items()},
    }
    is_eligible = (
        P.is_any_driver()
        & plausible_age().isNotNull()
        & P.is_known("prsn_injry_sev_id")
    )
    counts_df = (
        persons.where(is_eligible)
        .groupBy(*(term.alias(name) for name, term in terms.items()))
        .agg(F.count("*"), F.count_if(P.is_killed()))
    )
    counts = np.array(sorted(counts_df.collect()), dtype=float).reshape(
        -1, len(terms) + 2
    )
    features = counts[:, :-2]
    drivers = counts[:, -2]
    deaths = counts[:, -1]

    rows = []
    if 0 < deaths.sum() < drivers.sum():
        ridge = np.array([0.0 if name == "intercept" else penalty for name in terms])

        def compute_derivatives(beta: np.ndarray) -> LocalDerivatives:
            p_death = logistic(features @ beta)
            p_survival = logistic(-features @ beta)
            gradient = (
                features.T @ (deaths * p_survival - (drivers - deaths) * p_death)
                - ridge * beta
            )
            neg_hessian = (
                features.T * drivers * p_death * p_survival
            ) @ features + np.diag(ridge)
            return LocalDerivatives(gradient, neg_hessian.diagonal(), neg_hessian.dot)

        coefs = maximize(compute_derivatives, len(terms))
        rows = [
            (name, ratio, int(drivers.sum()))
            for name, ratio in zip(terms, np.exp(coefs))
        ]
    return small_frame(
        persons.sparkSession, rows, "term string, odds_ratio double, n_rows bigint"
    )
