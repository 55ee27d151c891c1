"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 preserves the input distribution and 0 makes it uniform. The exponent is found by bisection.

A source's token quota is its weight times the budget. Its documents are hashed into blocks, and
each epoch visits the blocks in a new permutation. Full epochs include every block. The final,
partial epoch takes blocks in order until the quota is reached, truncating the last block at a
document boundary. Planning uses only token counts, so it never shuffles the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckoner.operators.sequences import OrderedScan
from wreckoner.operators.skew import HotKeys, lookup_join
from wreckoner.sources.scratch import materialize, temporary_folder

# Each Spark job evaluates every midpoint reachable in this many bisection steps.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_STEPS = 24

# Tolerance, so that floating-point summation order does not decide whether a constraint is met.
_EPSILON = 1e-9

_PLAN_ROW_BYTES = "128 + octet_length(source_key)"


@dataclass(frozen=True)
class TemperatureMix:
    """Mix sources as uniformly as the constraints allow, never with more skew than the input.

    ``target_entropy`` is the desired entropy, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps the passes over a source, and takes precedence if the two conflict.
    ``budget`` is the number of output tokens, as a multiple of the input token count.
    ``tokens_column`` names a token count column; if unset, whitespace-separated words are counted.

    A null source is treated as a separate source. A null text or count means zero tokens, and a
    source with no tokens gets no weight. Rows with the same id and text all count towards the
    quota, and are included or excluded together.
    """

    target_entropy: float | None = None
    max_epochs: float | None = 4.0
    budget: float = 1.0
    block_tokens: int = 2**20
    tokens_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget <= 0 or self.block_tokens <= 0:
            raise ValueError("budget and block_tokens must be positive")
        if self.max_epochs is not None and self.max_epochs < self.budget:
            raise ValueError("no mix can fill a budget larger than max_epochs")
        if self.target_entropy is not None and not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sample, adding ``n_tokens``, ``weight``, ``epoch`` and ``position``.

        No source exceeds its quota or falls short by more than one document and its duplicates.
        ``position`` runs from 0 to 1 across each source's epochs and is constant within a block,
        so sorting by it interleaves the sources' blocks evenly.
        """
        samples = self._uses(docs)
        added_cols = ["n_tokens", "weight", "epoch", "position"]
        input_cols = [
            samples.row[name].alias(name) for name in docs.drop(*added_cols).columns
        ]
        return samples.select(*input_cols, *added_cols)

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each input row unchanged, once for every time it is sampled."""
        return self._uses(docs).select("row.*")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``source_tokens``, ``exponent``, ``weight`` and ``quota`` for each ``source``.

        The remaining columns define the cutoff in the final epoch.
        """
        with temporary_folder(docs.sparkSession, "mix") as scratch_dir:
            token_counts = materialize(
                self._sized(docs).drop("row"), scratch_dir
            ).where("n_tokens > 0")
            totals = token_counts.groupBy("source_key").agg(
                F.sum("n_tokens").alias("source_tokens")
            )
            quotas = materialize(
                self._quotas(materialize(totals, scratch_dir)), scratch_dir
            )

            doc_blocks = lookup_join(
                token_counts, quotas, ["source_key"], _PLAN_ROW_BYTES
            )
            doc_blocks = doc_blocks.withColumn("turn", self._turn("whole_epochs"))
            cutoff_blocks = materialize(
                _find_cutoff_blocks(doc_blocks, scratch_dir), scratch_dir
            )
            plan = quotas.join(
                _find_quota_cutoffs(doc_blocks, cutoff_blocks), "source_key", "left"
            )
            source = F.expr(
                "if(source_key = '', NULL, substring(source_key, 2)) AS source"
            )
            return materialize(plan.select(source, "*"))

    def _uses(self, docs: DataFrame) -> DataFrame:
        docs_with_plan = lookup_join(
            self._sized(docs), self.plan(docs), ["source_key"], _PLAN_ROW_BYTES
        )
        in_last_epoch = (
            "turn < last_turn OR (turn = last_turn AND doc_key < first_left_out)"
        )
        n_copies = F.expr(f"int(whole_epochs + if({in_last_epoch}, 1, 0))")
        samples = docs_with_plan.withColumn("turn", self._turn("whole_epochs")).select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), n_copies)).alias("epoch", "filler"),
        )
        # The final epoch stops at the cutoff block, so that block's sort key marks the source's end.
        n_epochs = F.col("whole_epochs") + F.coalesce(
            _hash_to_unit_interval(F.col("last_turn")), F.lit(0)
        )
        position = F.try_divide(
            F.col("epoch") + _hash_to_unit_interval(self._turn("epoch")), n_epochs
        )
        return samples.withColumn("position", position)

    def _sized(self, docs: DataFrame) -> DataFrame:
        word_count = F.regexp_count("text", F.lit(r"\S+"))
        token_count = F.col(self.tokens_column) if self.tokens_column else word_count
        return docs.select(
            F.struct("*").alias("row"),
            F.expr("coalesce('=' || string(source), '') AS source_key"),
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("doc_key"),
            F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
        )

    def _turn(self, epoch_col: str) -> Column:
        """Return the pseudorandom 64-bit sort key that orders a row's block within an epoch."""
        block_id = F.pmod("doc_key", "n_blocks")
        return F.xxhash64(
            F.lit(self.seed), "source_key", F.col(epoch_col).cast("long"), block_id
        )

    def _quotas(self, totals: DataFrame) -> DataFrame:
        n_sources, n_tokens = totals.selectExpr(
            "count(*)", "nvl(sum(source_tokens), 1)"
        ).first()
        shares = totals.withColumn("share", F.col("source_tokens") / n_tokens)
        exponent = self._exponent(shares, n_sources) if n_sources > 1 else 1.0
        raw_weight = F.pow("share", exponent)
        weight = raw_weight / (shares.agg(F.sum(raw_weight)).first()[0] or 1.0)

        quota = F.round(weight * self.budget * n_tokens).cast("long")
        if self.max_epochs is not None:
            quota = F.least(quota, F.floor(F.col("source_tokens") * self.max_epochs))
        quota_cols = {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
        return shares.withColumns(quota_cols).selectExpr(
            "*",
            "quota DIV source_tokens AS whole_epochs",
            "quota % source_tokens AS remainder",
            f"ceil(source_tokens / {self.block_tokens}) AS n_blocks",
        )

    def _exponent(self, shares: DataFrame, n_sources: int) -> float:
        """Find the smallest feasible exponent. Entropy and repetition both decrease as it grows."""
        exceeds_limits = F.lit(False)
        if self.target_entropy is not None:
            exceeds_limits |= (
                F.col("entropy") > self.target_entropy * math.log(n_sources) + _EPSILON
            )
        if self.max_epochs is not None:
            exceeds_limits |= (
                F.col("repetition") * self.budget > self.max_epochs + _EPSILON
            )

        low, width, n_points = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
        for _ in range(_BISECTION_STEPS // _BISECTION_STEPS_PER_JOB):
            width /= n_points
            points = F.lit([low + width * step for step in range(n_points)])
            candidates = shares.select("share", F.explode(points).alias("exponent"))
            metrics = (
                candidates.withColumn("raised", F.pow("share", "exponent"))
                .groupBy("exponent")
                .agg(
                    F.expr(
                        "ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"
                    ),
                    F.expr("max(raised / share) / sum(raised) AS repetition"),
                )
            )
            max_infeasible = (
                metrics.where(exceeds_limits).agg(F.max("exponent")).first()[0]
            )
            if max_infeasible is None:
                return low
            low = max_infeasible
        return low + width


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return hash_col / 2.0**64 + 0.5


def _find_cutoff_blocks(doc_blocks: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the block that exhausts each source's quota, and the tokens remaining for it."""
    blocks = doc_blocks.groupBy("source_key", "remainder", "turn").agg(
        F.sum("n_tokens").alias("size")
    )
    blocks = materialize(blocks.where("remainder > 0"), scratch_dir)
    scan = OrderedScan(["turn"], totals={"so_far": "size"})
    running_totals = scan.over_groups(blocks, HotKeys.find(blocks, ["source_key"]))
    cutoff_blocks = running_totals.where(
        "so_far - size <= remainder AND remainder < so_far"
    )
    return cutoff_blocks.selectExpr(
        "source_key", "turn", "remainder - (so_far - size) AS room"
    )


def _find_quota_cutoffs(doc_blocks: DataFrame, cutoff_blocks: DataFrame) -> DataFrame:
    """Return each source's cutoff block and the first document in it that exceeds the quota."""
    cutoff_rows = lookup_join(
        doc_blocks, cutoff_blocks, ["source_key", "turn"], _PLAN_ROW_BYTES
    )
    by_doc = cutoff_rows.groupBy("source_key", "turn", "room", "doc_key")
    doc_sizes = by_doc.agg(F.sum("n_tokens").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("doc_key")
    )
    over_quota = doc_sizes.withColumn("so_far", running_total).where("so_far > room")
    return over_quota.groupBy("source_key").agg(
        F.min("turn").alias("last_turn"), F.min("doc_key").alias("first_left_out")
    )
