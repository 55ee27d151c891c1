"""Bradley-Terry ratings of driver protection by vehicle make, adjusted for the opposing makes.

Strengths stay in a DataFrame, so the fit scales to any number of make spellings. Makes are split
into blocks of bounded size, ordered by comparison count. In each iteration, a task fits one block
to its within-block comparisons, while Spark aggregates cross-block comparisons into two sums per
make. Those sums give a lower bound on the likelihood that is separable by make (Hunter, "MM
algorithms for generalized Bradley-Terry models", 2004), so all blocks can be updated in parallel
and every iteration improves the fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.fields import injury_severity_level
from wreckoner.models.fitting import LocalDerivatives, logistic, maximize
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import groups_of_two
from wreckoner.operators.sequences import with_row_number
from wreckoner.operators.skew import lookup_join
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.scratch import materialize, temporary_folder
from wreckoner.sources.shipping import ship_library

# A task holds at most MAKES_PER_BLOCK ** 2 rows of the win table.
MAKES_PER_BLOCK = 1024

# The fit has converged when no log-strength changes by more than this in an iteration.
_TOLERANCE = 1e-8
_MAX_SWEEPS = 1000

_MAKE_ROW_BYTES = "64 + octet_length({})"
_FIT_DDL = "make string, block bigint, theta double, moved double"


def count_pairwise_wins(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count how often (``n``) a ``winner`` make's driver was less injured than a ``loser``'s.

    Only crashes with exactly two units, different makes and different driver injury levels count.
    """
    unit_records = union_by_name(
        [
            units.selectExpr(*UNIT_KEY, "true AS listed", "veh_make_id AS make"),
            persons.where(P.is_driver()).select(
                *UNIT_KEY, injury_severity_level().alias("harm")
            ),
        ]
    )
    unit_outcomes = (
        unit_records.dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            F.expr("bool_or(listed) listed"),
            F.expr("min(make) make"),
            F.expr("max(harm) harm"),
        )
        .where("listed")
    )
    return (
        groups_of_two(unit_outcomes, "crash_id", ["harm", "make"])
        .where("a.harm < b.harm AND a.make <> b.make")
        .groupBy(F.expr("a.make AS winner"), F.expr("b.make AS loser"))
        .agg(F.count("*").alias("n"))
    )


def strengths(wins: DataFrame, block_makes: int = MAKES_PER_BLOCK) -> DataFrame:
    """Return each make's wins, losses and Bradley-Terry strength, scaled to a geometric mean of 1.

    Make a beats make b with probability s_a / (s_a + s_b). For regularization, every make gets one
    extra win and loss against an opponent of strength 1, which keeps estimates finite for makes
    with no wins or no losses. Raises ``ArithmeticError`` if the fit does not converge.
    """
    ship_library(wins.sparkSession)
    with temporary_folder(wins.sparkSession, "strengths") as temp_dir:
        wins = materialize(wins, temp_dir)
        outcomes = wins.selectExpr(
            "stack(2, winner, n, 0L, loser, 0L, n) AS (make, won, lost)"
        )
        totals = outcomes.groupBy("make").agg(
            F.expr("sum(won) AS n_wins"),
            F.expr("sum(lost) AS n_losses"),
            F.expr("sum(won + lost) AS n_contests"),
        )
        totals = materialize(with_row_number(totals, "make", "n_contests"), temp_dir)
        initial_fit = totals.selectExpr(
            "make", f"(position - 1) DIV {block_makes} block", "0D theta"
        )
        fit = _fit_until_converged(wins, initial_fit, temp_dir)
        strength = F.exp(F.col("theta") - fit.agg(F.avg("theta")).scalar()).alias(
            "strength"
        )
        return materialize(
            totals.join(fit, "make").select("make", "n_wins", "n_losses", strength)
        )


def _fit_until_converged(wins: DataFrame, fit: DataFrame, temp_dir: str) -> DataFrame:
    """Iterate until the log-strengths ``theta`` converge, collecting two scalars per iteration."""
    # Only the regularization determines the offset shared by all blocks, so block updates alone
    # would converge slowly. Apply a separate Newton step to the offset.
    offset_step_sql = (
        "try_divide(-2 * sum(tanh(theta / 2)), sum(pow(cosh(theta / 2), -2)))"
    )
    for _ in range(_MAX_SWEEPS):
        fit = materialize(_refit_blocks(wins, fit), temp_dir)
        max_delta, shift = fit.selectExpr(
            "nvl(max(moved), 0)", f"nvl({offset_step_sql}, 0)"
        ).first()
        if max(max_delta, abs(shift)) < _TOLERANCE:
            return fit
        fit = fit.withColumn("theta", F.col("theta") + shift / max(1.0, abs(shift)))
    raise ArithmeticError(f"the strengths did not settle in {_MAX_SWEEPS} sweeps")


def _refit_blocks(wins: DataFrame, fit: DataFrame) -> DataFrame:
    """Refit each block from its within-block comparisons and its makes' cross-block totals."""
    fit = fit.select("make", "block", "theta")
    for side in ("winner", "loser"):
        lookup_df = fit.toDF(side, f"{side}_block", f"{side}_theta")
        wins = lookup_join(wins, lookup_df, [side], _MAKE_ROW_BYTES.format(side))

    within_block = wins.where("winner_block = loser_block").select(
        "winner_block", "winner", "loser", "n"
    )
    cross_block = wins.where("winner_block <> loser_block").selectExpr("""stack(2,
            winner, n, n / (1 + exp(loser_theta - winner_theta)),
            loser, 0L, n / (1 + exp(winner_theta - loser_theta))
        ) AS (make, won, expected)""")
    makes = (
        union_by_name([fit, cross_block])
        .groupBy("make")
        .agg(
            *(F.expr(f"max({name}) AS {name}") for name in ("block", "theta")),
            *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ("won", "expected")),
        )
    )
    blocks = makes.groupBy("block").cogroup(within_block.groupBy("winner_block"))
    return blocks.applyInArrow(_fit_block, _FIT_DDL)


def _fit_block(makes: pa.Table, within: pa.Table) -> pa.Table:
    """Fit one block, given each make's observed (``won``) and ``expected`` cross-block wins."""
    initial_theta, won, expected = (
        makes[name].to_numpy() for name in ("theta", "won", "expected")
    )
    names = makes["make"].combine_chunks()
    n = within["n"].to_numpy()
    winner, loser = (
        pc.index_in(within[side], names).to_numpy() for side in ("winner", "loser")
    )

    def sum_by_make(weights: np.ndarray, loser_sign: int) -> np.ndarray:
        winner_sums, loser_sums = (
            np.bincount(side, weights, len(names)) for side in (winner, loser)
        )
        return winner_sums + loser_sign * loser_sums

    def compute_derivatives(delta: np.ndarray) -> LocalDerivatives:
        theta = initial_theta + delta
        cross_expected = expected * np.exp(delta)
        log_odds = theta[winner] - theta[loser]
        residual = n * logistic(-log_odds)
        pair_curvature = residual * logistic(log_odds)
        diag_curvature = cross_expected + 2 * logistic(theta) * logistic(-theta)
        return LocalDerivatives(
            sum_by_make(residual, -1) + (won - cross_expected) - np.tanh(theta / 2),
            sum_by_make(pair_curvature, 1) + diag_curvature,
            lambda step: sum_by_make(pair_curvature * (step[winner] - step[loser]), -1)
            + diag_curvature * step,
        )

    delta = maximize(compute_derivatives, len(names))
    return pa.table(
        {
            "make": names,
            "block": makes["block"],
            "theta": initial_theta + delta,
            "moved": abs(delta),
        }
    )
