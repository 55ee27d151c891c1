"""Damaged property categories, derived from free-text descriptions.

Descriptions repeat the same objects, mixed with typos, addresses and remarks. Each description is
therefore split into phrases, and the first non-address phrase is taken as its subject. Subjects are
counted across all records, and each seeds a category unless it is similar to a more frequent one.
Phrases are compared by the cosine similarity of their character trigram sets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wreckoner.functions.sql import quoted
from wreckoner.functions.text import trigrams, null_if_placeholder, wording
from wreckoner.operators.frames import small_frame, union_by_name
from wreckoner.operators.sizing import estimate_task_count
from wreckoner.operators.skew import lookup_join
from wreckoner.sources.scratch import materialize, temporary_folder

UNSPECIFIED = "UNSPECIFIED"
UNMATCHED = "OTHER"
UNDAMAGED = "NO DAMAGE"

# Exact matches only: fuzzy matching would classify "CONE" or "STONE" as no damage.
_NO_DAMAGE_PHRASES = (
    "NONE",
    "NOTHING",
    "NIL",
    "NO DAMAGE",
    "NO PROPERTY DAMAGE",
    "NOT DAMAGED",
)

_PHRASE_END = r"""[,;:()\r\n]|\.\s| - |#?[0-9]+(?:ST|ND|RD|TH)?\b["']?|\b(?:AT|NEAR|ON|OUTSIDE)\b"""
_STREET = r"(?:\A| )(?:RD|ST|AVE|DR|LN|BLVD|HWY)\z|. (?:ROAD|STREET|AVENUE|DRIVE|LANE|HIGHWAY)\z"
_LETTER_SPAN_PATTERN = r"\p{L}(?:.*\p{L})?"

# Batch size for category discovery, which processes all subjects in descending frequency order.
SUBJECTS_AT_ONCE = 2000

_CATEGORY_DDL = "category string, n_rows bigint, pieces array<string>"


def discover_categories(
    damages: DataFrame, min_rows: int = 2, same_above: float = 0.6
) -> DataFrame:
    """Return each ``category`` with its exact match count (``n_rows``) and trigrams (``pieces``).

    A subject with at least ``min_rows`` rows becomes a category, unless its cosine similarity to a
    more frequent category exceeds ``same_above``.
    """
    spark = damages.sparkSession
    subjects = _extract_phrases(damages).groupBy(F.get("phrases", 0).alias("phrase"))
    subjects = subjects.agg(F.sum("count").alias("n_rows")).where(
        F.col("n_rows") >= min_rows
    )
    candidates = subjects.where(~F.col("phrase").isin(*_NO_DAMAGE_PHRASES))
    candidates = candidates.withColumn("pieces", trigrams("phrase"))
    category_dfs = []
    with temporary_folder(spark, "categories") as temp_dir:
        while True:
            candidates = materialize(candidates, temp_dir)
            ranked = candidates.orderBy(F.desc("n_rows"), F.length("phrase"), "phrase")
            batch = ranked.limit(SUBJECTS_AT_ONCE).collect()
            category_dfs.append(
                small_frame(
                    spark, _select_category_seeds(batch, same_above), _CATEGORY_DDL
                )
            )
            if len(batch) < SUBJECTS_AT_ONCE:
                return materialize(union_by_name(category_dfs))
            matches = _cosine_similarities(candidates, category_dfs[-1]).where(
                F.col("similarity") > same_above
            )
            candidates = candidates.join(matches, "phrase", "left_anti")


def assign_categories(
    damages: DataFrame, categories: DataFrame, min_similarity: float = 0.45
) -> DataFrame:
    """Add the matching ``category`` and its cosine ``similarity`` to every damage record.

    The first phrase that matches any category is used, and similarity ties go to the more frequent
    category. A record is UNSPECIFIED if it has no description, NO DAMAGE if its subject says that
    nothing was damaged, and OTHER if it matches no category.
    """
    with temporary_folder(damages.sparkSession, "categories") as temp_dir:
        texts = materialize(_extract_phrases(damages), temp_dir)
        phrases = texts.select("text", F.posexplode("phrases").alias("place", "phrase"))
        distinct_phrases = (
            phrases.select("phrase").distinct().withColumn("pieces", trigrams("phrase"))
        )
        matches = _cosine_similarities(
            materialize(distinct_phrases, temp_dir), categories
        )
        matches = matches.where(F.col("similarity") >= min_similarity)
        best_match_expr = F.expr(
            "min(struct(-similarity, -n_rows, category, similarity, n_rows)) AS best"
        )
        best_matches = matches.groupBy("phrase").agg(best_match_expr)
        best_matches = best_matches.select(
            "phrase", "best.category", "best.n_rows", "best.similarity"
        )
        best_matches = materialize(best_matches, temp_dir)
        no_damage = phrases.where(
            (F.col("place") == 0) & F.col("phrase").isin(*_NO_DAMAGE_PHRASES)
        )
        candidates = union_by_name(
            [
                lookup_join(
                    phrases, best_matches, ["phrase"], _row_bytes_sql("phrase")
                ),
                no_damage.selectExpr(
                    "text", "-1 place", f"'{UNDAMAGED}' category", "1D similarity"
                ),
            ]
        )
        best_category_expr = F.expr(
            "min(struct(place, -similarity, -n_rows, category, similarity)) AS best"
        )
        assignments = candidates.groupBy("text").agg(best_category_expr)
        assignments = materialize(
            assignments.selectExpr("text AS _text", "best.category", "best.similarity")
        )

    base_df = damages.drop("category", "similarity")
    keyed_df = base_df.withColumn(
        "_text", null_if_placeholder(wording("damaged_property"))
    )
    return lookup_join(
        keyed_df, assignments, ["_text"], _row_bytes_sql("_text"), "left"
    ).selectExpr(
        *(quoted(name) for name in base_df.columns),
        f"coalesce(category, nvl2(_text, '{UNMATCHED}', '{UNSPECIFIED}')) AS category",
        "similarity",
    )


def _row_bytes_sql(text_col: str) -> str:
    return f"64 + octet_length({text_col}) + octet_length(category)"


def _extract_phrases(damages: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its row ``count`` and ``phrases``, excluding streets."""
    text = null_if_placeholder(wording("damaged_property")).alias("text")
    parts = F.transform(
        F.split("text", _PHRASE_END),
        lambda part: F.regexp_extract(part, _LETTER_SPAN_PATTERN, 0),
    )
    phrases = F.filter(parts, lambda part: (part != "") & ~part.rlike(_STREET))
    return damages.groupBy(text).count().withColumn("phrases", phrases)


def _select_category_seeds(subjects: list[Row], same_above: float) -> list[Row]:
    """Greedily select the subjects that are not similar to any previously selected seed."""
    seeds, seed_ngrams = [], []
    for subject in subjects:
        ngrams = set(subject.pieces)
        if all(
            len(ngrams & s) / math.sqrt(len(ngrams) * len(s)) <= same_above
            for s in seed_ngrams
        ):
            seeds.append(subject)
            seed_ngrams.append(ngrams)
    return seeds


def _cosine_similarities(phrases: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each ``phrase`` to each category that shares a trigram.

    A few kilobytes of phrases can fan out to millions of trigram matches. The join output size is
    therefore estimated first, without generating the matches, and sets the partition count.
    """
    trigram_exprs = ["phrase", "size(pieces) AS n_own", "explode(pieces) AS piece"]
    category_trigrams = categories.selectExpr(
        "category", "n_rows", "size(pieces) AS n_named", "explode(pieces) AS piece"
    )
    trigram_stats = category_trigrams.groupBy("piece").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("sum(32 + octet_length(category)) AS n_bytes"),
    )
    match_stats = lookup_join(
        phrases.selectExpr(*trigram_exprs), trigram_stats, ["piece"], row_bytes="64"
    )
    num_partitions = estimate_task_count(
        match_stats, "n_bytes + n_holders * octet_length(phrase)"
    )
    phrase_trigrams = phrases.repartition(num_partitions, "phrase").selectExpr(
        *trigram_exprs
    )
    # This adds a shuffle only if the category table is too large to broadcast.
    matches = lookup_join(
        phrase_trigrams, category_trigrams, ["piece"], _row_bytes_sql("piece")
    ).repartition(num_partitions, "phrase")
    cosine = F.expr("count(*) / sqrt(max(n_own) * bigint(max(n_named))) AS similarity")
    return matches.groupBy("phrase", "category", "n_rows").agg(cosine)
