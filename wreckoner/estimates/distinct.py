"""Approximate distinct counts of crashes and vehicles using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.estimates.lanes import group_by_salted_keys
from wreckoner.functions.fields import has_valid_vin
from wreckoner.functions.times import month_start
from wreckoner.operators.frames import union_by_name
from wreckoner.sources.versioned import VersionedTable

# 2^16 buckets: at most 64 KiB per sketch, for a standard error of 0.4%.
SKETCH_BITS = 16


def estimate_crashes_by_make(units: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct crash and valid VIN counts per make."""
    partial_sketches = group_by_salted_keys(
        units, F.col("veh_make_id").alias("make")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("crash_id", SKETCH_BITS).alias("crashes"),
        F.hll_sketch_agg(F.when(has_valid_vin(), F.col("vin")), SKETCH_BITS).alias(
            "vins"
        ),
    )
    return partial_sketches.groupBy("make").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(crashes)) AS approx_crashes"),
        F.expr("hll_sketch_estimate(hll_union_agg(vins)) AS approx_vehicles"),
    )


class MonthlyVehicleSketches:
    """Persisted VIN sketches, one per crash month and delivery."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "crash_month date, n_rows bigint, vins binary, delivery string"
        self._months = VersionedTable(spark, path, schema)

    def rebuild(self, units: DataFrame) -> None:
        """Overwrite all stored sketches with sketches built from ``units``."""
        self._months.replace(self._merged(self._sketch(units)))

    def add(self, units: DataFrame, delivery: str) -> None:
        """Upsert the sketches for ``delivery``, replacing any from an earlier attempt."""
        other_sketches = self._months.read().where(
            ~F.col("delivery").eqNullSafe(delivery)
        )
        new_sketches = self._merged(self._sketch(units)).withColumn(
            "delivery", F.lit(delivery)
        )
        self._months.replace(union_by_name([other_sketches, new_sketches]))

    @staticmethod
    def _sketch(units: DataFrame) -> DataFrame:
        valid_units = units.where(has_valid_vin()).where("crash_ts IS NOT NULL")
        return group_by_salted_keys(
            valid_units, month_start("crash_ts").alias("crash_month")
        ).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("vin", SKETCH_BITS).alias("vins"),
        )

    @staticmethod
    def _merged(sketches: DataFrame) -> DataFrame:
        by_month = sketches.groupBy("crash_month")
        return by_month.agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("hll_union_agg(vins) AS vins")
        )

    def rolling_counts(self) -> DataFrame:
        """Estimate distinct vehicles for each stored month and the 12-month window ending in it."""
        return (
            self._merged(self._months.read())
            .selectExpr("*", "explode(sequence(0, 11)) AS age")
            .groupBy(F.expr("add_months(crash_month, age) AS crash_month"))
            .agg(
                F.expr("sum(n_rows) FILTER (WHERE age = 0) AS n_rows"),
                F.expr(
                    "sum(hll_sketch_estimate(vins)) FILTER (WHERE age = 0) AS approx_vehicles"
                ),
                F.expr(
                    "hll_sketch_estimate(hll_union_agg(vins)) AS approx_vehicles_12m"
                ),
            )
            .where("n_rows IS NOT NULL")
        )
