"""Task count estimation based on in-memory row size.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. A
task that aggregates or sorts holds its rows uncompressed, so its memory would grow with the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wreckoner.functions.sql import quoted

# Target in-memory bytes per task for a single aggregation or sort.
TASK_BYTES_SETTING = "spark.wreckoner.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20

# Smaller tasks are not worth the overhead, even if a core is idle.
_MIN_TASK_BYTES = 2**20


def estimate_task_count(df: DataFrame, row_bytes: str) -> int:
    """Estimate the number of tasks needed to bound per-task memory and use the available cores.

    ``row_bytes`` is a SQL expression for the in-memory size of a row. It is summed over ``df``.
    """
    spark = df.sparkSession
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(total_bytes / task_bytes))


def row_size_sql(df: DataFrame) -> str:
    """Build SQL estimating a flat row's size in a hash table, including string and binary data."""
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [f"coalesce(octet_length({quoted(name)}), 0)" for name in var_length_cols]
    return " + ".join([f"{96 + 16 * len(df.columns)}L", *lengths])
