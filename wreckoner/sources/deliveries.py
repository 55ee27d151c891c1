"""Parquet tables loaded incrementally, one named delivery at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DeliveryTable:
    """A partitioned table with the delivery name as its last partition column.

    Loading a delivery overwrites only that delivery's partitions. Loads are therefore idempotent:
    rerunning a completed or interrupted load does not duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def add(self, df: DataFrame, delivery: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.withColumn("delivery", F.lit(delivery)).write
        writer = writer.partitionBy(*self.partition_by, "delivery")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``delivery`` partition column."""
        return self.spark.read.schema(f"{self.schema}, delivery string").parquet(
            self.path
        )
