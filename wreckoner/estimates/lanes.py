"""Salted, two-stage aggregation for merging sketches from a large number of tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def group_by_salted_keys(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` and a salt derived from the input partition ID.

    Each task builds a sketch per group, so on large inputs even one group has too many for a single
    task to merge. Merging per salt bucket first leaves a few hundred for the final aggregation.
    """
    return df.withColumn("_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )
