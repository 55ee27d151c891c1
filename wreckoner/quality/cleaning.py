"""Normalize labels and free text so that data entry errors do not split groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.fields import damage_level
from wreckoner.functions.text import null_if_placeholder, wording
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.scratch import materialize

_TEXT_LABELS = {
    "body_style": "veh_body_styl_id",
    "make": "veh_make_id",
    "color": "veh_color_id",
    "plate_state": "veh_lic_state_id",
    "cover": "fin_resp_type_id",
}
_CODED_LABELS = {
    "hit_and_run": "veh_hnr_fl",
    "damage_1": "veh_dmag_scl_1_id",
    "damage_2": "veh_dmag_scl_2_id",
}


def clean_unit_labels(units_df: DataFrame) -> DataFrame:
    """Return vehicle rows with normalized labels, a boolean hit-and-run flag and numeric damage.

    Whitespace and case are normalized, and placeholders become null.
    """
    label_cols = {**_TEXT_LABELS, **_CODED_LABELS}
    normalized_df = units_df.select(
        *UNIT_KEY, *(wording(raw).alias(name) for name, raw in label_cols.items())
    )
    return normalized_df.select(
        *UNIT_KEY,
        *(null_if_placeholder(F.col(name)).alias(name) for name in _TEXT_LABELS),
        F.expr(
            "CASE hit_and_run WHEN 'Y' THEN true WHEN 'N' THEN false END AS hit_and_run"
        ),
        damage_level(F.col("damage_1")).alias("damage_1"),
        damage_level(F.col("damage_2")).alias("damage_2"),
    )


def count_text_variants(df: DataFrame, column: str) -> DataFrame:
    """Count rows (``n_rows``) per non-empty normalized value (``wording``) of a text column."""
    counts_df = df.groupBy(wording(column).alias("wording")).agg(
        F.count("*").alias("n_rows")
    )
    return materialize(counts_df).where("wording <> ''")


def filter_frequent_variants(
    variants_df: DataFrame, min_rows: int, support_denominator: int
) -> DataFrame:
    """Keep variants with at least ``min_rows`` rows and ``1 / support_denominator`` of all rows.

    At most ``support_denominator`` variants can qualify, so the result is safe to broadcast.
    """
    total_rows = variants_df.select(F.sum("n_rows")).scalar()
    n_rows = F.col("n_rows")
    return variants_df.where(
        (n_rows >= min_rows) & (n_rows * support_denominator >= total_rows)
    )


def build_spelling_map(
    df: DataFrame,
    column: str,
    max_distance: int = 2,
    min_rows: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Map each text variant to the nearest frequent variant within ``max_distance`` edits.

    Ties are broken by higher frequency, then by code point order. Unmatched variants get nulls.
    Each variant is compared only with candidates of similar length, since the difference in length
    is a lower bound on the Levenshtein distance.
    """
    variants_df = count_text_variants(df, column)
    length_range = (
        f"sequence(len(wording) - {max_distance}, len(wording) + {max_distance})"
    )
    candidates_df = (
        filter_frequent_variants(variants_df, min_rows, support_denominator)
        .selectExpr(
            f"explode({length_range}) AS length", "struct(wording, n_rows) AS candidate"
        )
        .groupBy("length")
        .agg(F.collect_list("candidate").alias("candidates"))
    )
    scores_expr = f"""
        transform(candidates, c -> struct(
            levenshtein(wording, c.wording, {max_distance}) AS distance, -c.n_rows, c.wording
        ))"""
    return (
        variants_df.withColumn("length", F.length("wording"))
        .join(F.broadcast(candidates_df), "length", "left")
        .withColumn(
            "nearest", F.expr(f"array_min(filter({scores_expr}, s -> s.distance >= 0))")
        )
        .selectExpr(
            "wording",
            "n_rows",
            "nearest.wording AS standard_wording",
            "nearest.distance",
        )
    )
