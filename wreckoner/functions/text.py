"""Normalisation and tokenisation of free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckoner.functions.predicates import PLACEHOLDERS


def matches(column: str, pattern: str) -> Column:
    """True if the whole value matches ``pattern``. Unlike ``$``, rejects a trailing newline."""
    return F.col(column).rlike(rf"\A(?:{pattern})\z")


def wording(column: str) -> Column:
    """Normalise text by uppercasing, trimming and collapsing repeated spaces."""
    text = F.col(column)
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(text, " +", " ")
    ).otherwise(text)
    return F.upper(F.trim(collapsed))


def null_if_placeholder(label: Column) -> Column:
    """Replace empty or placeholder labels with null."""
    return F.when(~label.isin("", *PLACEHOLDERS), label)


def words(text: Column | str, min_length: int = 1) -> Column:
    """Split text into uppercase tokens of at least ``min_length`` Unicode letters, in order."""
    return F.regexp_extract_all(F.upper(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text's words, with a space around each word.

    A single-character typo changes only three trigrams, so misspelled text can still be matched.
    """
    padded = F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))."), 1))
