"""Keyword and term frequencies in free-text charges and damage records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.sql import string_array_sql
from wreckoner.functions.text import words
from wreckoner.operators.skew import HotKeys, salted_join

OFFENCE_KEYWORDS = (
    "SPEED",
    "INTOX",
    "ALCOHOL",
    "INSURANCE",
    "LICENSE",
    "SCENE",
    "GIVE WAY",
)
NO_KEYWORD = "OTHER"


def count_charge_keywords(
    charges: DataFrame, keywords: Sequence[str] = OFFENCE_KEYWORDS
) -> DataFrame:
    """Count rows, distinct crashes and distinct charge texts per keyword, ignoring case.

    A charge is counted under every keyword it contains, or under OTHER if it contains none.
    Keywords with no matches are returned with zero counts.
    """
    keywords = [keyword.upper() for keyword in keywords]
    counts = (
        charges.selectExpr("crash_id", "upper(charge) AS wording")
        .selectExpr(
            "*",
            f"filter({string_array_sql(keywords)}, k -> contains(wording, k)) AS found",
        )
        .selectExpr(
            "*",
            f"explode(if(size(found) > 0, found, array('{NO_KEYWORD}'))) AS keyword",
        )
        .groupBy("keyword")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT crash_id) AS n_crashes"),
            F.expr("count(DISTINCT wording) AS n_wordings"),
        )
    )
    all_keywords = charges.sparkSession.sql(
        f"SELECT explode({string_array_sql([*keywords, NO_KEYWORD])})"
    )
    return all_keywords.toDF("keyword").join(counts, "keyword", "left").fillna(0)


def summarize_damage_terms(
    damages: DataFrame, persons: DataFrame, min_crashes: int = 2
) -> DataFrame:
    """Compute crash counts and fatal share per damage record term of three or more letters."""
    terms = F.explode(F.array_distinct(words("damaged_property", min_length=3)))
    records = damages.where("crash_id IS NOT NULL")
    crash_terms = records.select("crash_id", terms.alias("term")).distinct()
    fatal_crashes = (
        persons.where(P.is_killed()).selectExpr("crash_id", "true AS fatal").distinct()
    )
    return (
        salted_join(
            crash_terms, fatal_crashes, HotKeys.find(records, ["crash_id"]), "left"
        )
        .groupBy("term")
        .agg(F.expr("count(*) AS n_crashes"), F.expr("count(fatal) AS n_fatal"))
        .where(f"n_crashes >= {min_crashes}")
        .withColumn("fatal_share", F.expr("n_fatal / n_crashes"))
    )
