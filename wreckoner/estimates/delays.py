"""Reporting delay estimates, used to judge when a month's results are complete enough to trust."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.estimates.lanes import group_by_salted_keys
from wreckoner.functions.times import month_start, seconds_between
from wreckoner.operators.frames import union_by_name
from wreckoner.schema import PERSONS, UNITS
from wreckoner.sources.catalog import Catalog

# KLL quantile sketch size. Gives a rank error below 0.05% of a group's rows
# with 99% confidence.
SKETCH_SIZE = 8192


def estimate_reporting_delays(tables: Catalog) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in seconds from crash to receipt, by table and month.

    Each quantile is an observed value. Negative delays caused by mistyped crash times are kept.
    """
    delay = F.floor(seconds_between(F.col("crash_ts"), F.col("received_ts"))).cast(
        "bigint"
    )
    timestamps = union_by_name(
        tables[table].selectExpr(f"'{table.name}' AS source", "crash_ts", "received_ts")
        for table in (PERSONS, UNITS)
    ).where("crash_ts IS NOT NULL")
    probabilities = "array(0.5D, 0.9D, 0.99D)"
    return (
        group_by_salted_keys(
            timestamps, "source", month_start("crash_ts").alias("crash_month")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint(delay, SKETCH_SIZE).alias("kll"),
        )
        .groupBy("source", "crash_month")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(
                f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(kll), {probabilities}) AS q"
            ),
        )
        .selectExpr(
            "source",
            "crash_month",
            "n_rows",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
