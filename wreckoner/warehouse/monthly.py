"""Raw rows partitioned by crash month to enable partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.schema import Table
from wreckoner.sources.deliveries import DeliveryTable


class MonthlyTable:
    """A table of unmodified rows, partitioned by ``crash_month`` (yyyy-MM or unknown)."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._rows = DeliveryTable(
            spark, path, f"{table.ddl}, crash_month string", ["crash_month"]
        )

    def add(self, df: DataFrame, delivery: str) -> None:
        """Write a delivery. Late rows go to their month's partition without rewriting its files."""
        month = F.expr("coalesce(date_format(date(crash_ts), 'yyyy-MM'), 'unknown')")
        self._rows.add(df.withColumn("crash_month", month), delivery)

    def read(self) -> DataFrame:
        return self._rows.read()

    def month_totals(self, delivery: str) -> DataFrame:
        """Count total rows, rows added by ``delivery`` and distinct crashes for each month."""
        return (
            self.read()
            .groupBy("crash_month")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("delivery") == delivery).alias("n_added"),
                F.count_distinct("crash_id").alias("n_crashes"),
            )
        )
