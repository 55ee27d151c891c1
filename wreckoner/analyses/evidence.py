"""Per-crash contributions to the report, used for audit trails and ranking stability estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.base import LABEL_COLUMNS, Analysis, Ranking
from wreckoner.analyses.standard import STANDARD_ANALYSES
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import repartition_by_key
from wreckoner.operators.sizing import estimate_task_count
from wreckoner.operators.skew import HotKeys, lookup_join
from wreckoner.session import run_concurrently
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.parquet_files import overwrite_table
from wreckoner.sources.scratch import materialize, temporary_folder

RANKINGS = tuple(
    analysis for analysis in STANDARD_ANALYSES if isinstance(analysis, Ranking)
)

# Above this mean, Poisson sampling uses a normal approximation.
_MAX_EXACT_POISSON_MEAN = 20

# Estimated bytes per labeled count row, including the label pairs it forms within its crash.
_ROW_BYTES = "256"


def compute_contributions(
    tables: Catalog, analyses: Sequence[Analysis], scratch_dir: str | None = None
) -> DataFrame:
    """Compute each crash's ``contribution`` to every analysis count, before filtering by rank.

    Each task processes a bounded subset of the crashes for one analysis. A union would share tasks
    between analyses, so each is materialized separately, under ``scratch_dir`` if given.
    """
    input_tables = list(
        dict.fromkeys(table for analysis in analyses for table in analysis.reads)
    )
    spark = tables[input_tables[0]].sparkSession
    hot_keys = run_concurrently(
        spark, lambda table: HotKeys.find(tables[table], ["crash_id"]), input_tables
    )
    task_counts = run_concurrently(
        spark,
        lambda table: estimate_task_count(tables[table], _ROW_BYTES),
        input_tables,
    )
    hot_keys_by_table = dict(zip(input_tables, hot_keys))
    tasks_by_table = dict(zip(input_tables, task_counts))

    def aggregate_by_crash(analysis: Analysis) -> DataFrame:
        selected = analysis.select(tables)
        n_tasks = max(tasks_by_table[table] for table in analysis.reads)
        for name, selection in analysis.selections(tables).items():
            if name not in analysis.overall:
                selected[name] = repartition_by_key(
                    selected[name], hot_keys_by_table[selection.table], n_tasks
                )
        combined_df = analysis.combine(["crash_id"], **selected)
        contribution = F.expr(f"sum({analysis.score}) AS contribution")
        null_labels = {
            n: F.lit(None).cast("string") for n in LABEL_COLUMNS[len(analysis.labels) :]
        }
        per_crash_df = combined_df.groupBy("crash_id", *analysis.label_columns).agg(
            contribution
        )
        return per_crash_df.withColumns(
            {"analysis": F.lit(analysis.name), **null_labels}
        )

    return union_by_name(
        run_concurrently(
            spark, lambda a: materialize(aggregate_by_crash(a), scratch_dir), analyses
        )
    )


def write_audit_trail(
    tables: Catalog, path: str, analyses: Sequence[Analysis] = STANDARD_ANALYSES
) -> DataFrame:
    """Write the per-crash contributions that sum to each result row's ``n``.

    Rows with a null crash id form one group. Overwrites any existing table at ``path``.
    """
    join_key = F.struct("analysis", *LABEL_COLUMNS).alias("answer_row")
    with temporary_folder(
        tables[analyses[0].reads[0]].sparkSession, "evidence"
    ) as scratch_dir:
        contributions_df = compute_contributions(tables, analyses, scratch_dir)
        counts_df = contributions_df.groupBy("analysis", *LABEL_COLUMNS).agg(
            F.sum("contribution").alias("n")
        )
        counts_df = materialize(counts_df, scratch_dir)
        results_df = union_by_name(
            a.report_rows(_filter_by_analysis(counts_df, a)) for a in analyses
        )
        audit_df = lookup_join(
            contributions_df.where("contribution > 0").select(
                join_key, "crash_id", "contribution"
            ),
            materialize(results_df.select(join_key, "n"), scratch_dir),
            ["answer_row"],
            row_bytes="64 + length(string(answer_row))",
        )
        return overwrite_table(
            audit_df.select("answer_row.*", "crash_id", "contribution", "n"), path
        )


def bootstrap_ranking_stability(
    tables: Catalog,
    rankings: Sequence[Ranking] = RANKINGS,
    n_resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Estimate ranking stability with a Poisson bootstrap.

    Returns each label's count ``n``, its ``std_error``, and the probability ``p_listed`` that it
    falls within the reported ranks.

    Each resample gives every crash a Poisson(1) weight. Crashes with identical contributions to the
    same labels are interchangeable, so one weight is sampled per group, with the group size as its
    mean. Resampling therefore scales with the number of distinct contribution profiles rather than
    the number of crashes. Weights are derived from group hashes, so results are deterministic.
    """
    spark = tables[rankings[0].reads[0]].sparkSession
    with temporary_folder(spark, "stability") as scratch_dir:
        contributions_df = compute_contributions(tables, rankings, scratch_dir).where(
            "contribution > 0"
        )
        profile = F.sort_array(F.collect_list(F.struct("label", "contribution"))).alias(
            "profile"
        )
        partitioned_df = contributions_df.repartition(
            estimate_task_count(contributions_df, _ROW_BYTES), "analysis", "crash_id"
        )
        profile_groups = (
            partitioned_df.groupBy("analysis", "crash_id")
            .agg(profile)
            .groupBy("analysis", "profile")
        )
        # Repartition before the explode, since Spark cannot account for its fan-out when sizing tasks.
        profile_groups = profile_groups.count().repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        weighted_df = (
            profile_groups.withColumn(
                "name", F.xxhash64(F.lit(seed), "analysis", "profile")
            )
            .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
            .withColumn("weight", _sample_poisson("count", "name", "resample"))
            .select("analysis", "resample", "weight", F.inline("profile"))
        )
        resample_counts = weighted_df.groupBy("analysis", "resample", "label")
        resample_counts = resample_counts.agg(
            F.expr("sum(weight * contribution) AS n")
        ).where("n > 0")
        resample_counts = materialize(resample_counts, scratch_dir)

        ranked_df = union_by_name(
            r.cut(_filter_by_analysis(resample_counts, r), ["analysis", "resample"])
            for r in rankings
        )
        label_stats_df = contributions_df.groupBy("analysis", "label").agg(
            F.expr("sum(contribution) AS n"),
            F.expr(
                "sqrt(sum(cast(contribution AS decimal(18)) * contribution)) AS std_error"
            ),
        )
        combined_df = union_by_name(
            [label_stats_df, ranked_df.select("analysis", "label", "resample")]
        )
        return materialize(
            combined_df.groupBy("analysis", "label").agg(
                F.max("n").alias("n"),
                F.max("std_error").alias("std_error"),
                (F.count("resample") / n_resamples).alias("p_listed"),
            )
        )


def _filter_by_analysis(df: DataFrame, analysis: Analysis) -> DataFrame:
    return df.where(F.col("analysis") == analysis.name)


def _sample_poisson(mean: str, *seed_cols: str) -> Column:
    """Sample a Poisson value deterministically from ``seed_cols``. The mean must be an integer."""

    def build_uniform_sql(salt: int) -> str:
        return f"(shiftrightunsigned(xxhash64({', '.join(seed_cols)}, {salt}), 12) + 0.5D) / {2**52}"

    def build_cdf_sql(rate: int) -> str:
        pmf = (math.exp(-rate) * rate**n / math.factorial(n) for n in count())
        cdf = takewhile(lambda p: p < 1 - 1e-7, accumulate(pmf))
        return f"array({', '.join(f'{p!r}D' for p in cdf)})"

    cdf_tables = ", ".join(
        build_cdf_sql(rate) for rate in range(1, _MAX_EXACT_POISSON_MEAN + 1)
    )
    exact = f"size(filter(array({cdf_tables})[int({mean}) - 1], step -> step < {build_uniform_sql(0)}))"
    normal = f"sqrt(-2 * ln({build_uniform_sql(0)})) * cos(2 * pi() * {build_uniform_sql(1)})"
    approximate = f"greatest(round({mean} + sqrt({mean}) * {normal} + (pow({normal}, 2) - 1) / 6), 0)"
    return F.expr(
        f"bigint(if({mean} <= {_MAX_EXACT_POISSON_MEAN}, {exact}, {approximate}))"
    )
