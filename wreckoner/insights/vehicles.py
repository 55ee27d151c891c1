"""Vehicle statistics: body style co-occurrence and damage severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.predicates import SEVERE_DAMAGE_RATINGS
from wreckoner.functions.sql import string_array_sql
from wreckoner.schema import UNIT_KEY

# Damage ratings by class, in descending order of severity. Any other rating counts as unrated.
DAMAGE_CLASSES = {
    "severe": SEVERE_DAMAGE_RATINGS,
    "moderate": ("DAMAGED 3", "DAMAGED 4"),
    "light": ("DAMAGED 1 LOWEST", "DAMAGED 2"),
    "undamaged": ("NO DAMAGE",),
}


def count_collision_pairs(units: DataFrame) -> DataFrame:
    """Count co-occurring unit pairs and their crashes for each pair of body styles.

    Units are pre-aggregated to counts per crash and style before the self-join. Pair counts are
    products of those counts, so a crash of any size produces at most one row per pair of styles.
    """
    style_counts = (
        units.dropna(subset=[*UNIT_KEY, "veh_body_styl_id"])
        .groupBy(*UNIT_KEY)
        .agg(F.min("veh_body_styl_id").alias("style"))
        .groupBy("crash_id", "style")
        .count()
    )
    return (
        style_counts.toDF("crash_id", "style_a", "a")
        .join(style_counts.toDF("crash_id", "style_b", "b"), "crash_id")
        .where("style_a < style_b OR (style_a = style_b AND a > 1)")
        .groupBy("style_a", "style_b")
        .agg(
            F.expr("sum(if(style_a = style_b, a * (a - 1) DIV 2, a * b)) AS n_pairs"),
            F.expr("count(*) AS n_crashes"),
        )
    )


def pivot_damage_by_cover(units: DataFrame) -> DataFrame:
    """Count vehicles by cover type and damage class. Each counts once, in its most severe class."""
    classes = [*DAMAGE_CLASSES, "unrated"]
    when_clauses = " ".join(
        f"WHEN arrays_overlap(ratings, {string_array_sql(ratings)}) THEN {rank}"
        for rank, ratings in enumerate(DAMAGE_CLASSES.values())
    )
    return (
        units.dropna(subset=UNIT_KEY)
        .withColumn("ratings", F.array("veh_dmag_scl_1_id", "veh_dmag_scl_2_id"))
        .groupBy(F.col("fin_resp_type_id").alias("cover"), *UNIT_KEY)
        .agg(
            F.expr(f"min(CASE {when_clauses} ELSE {len(DAMAGE_CLASSES)} END) AS worst")
        )
        .groupBy("cover")
        .agg(
            F.expr("count(*) AS n_units"),
            *(
                F.expr(f"count_if(worst = {rank}) AS n_{name}")
                for rank, name in enumerate(classes)
            ),
        )
    )
