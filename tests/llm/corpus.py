"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.operators.frames import small_frame

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "th er on an re ing st ly wh ble".split(),
    "bb": "sch ung keit ver ü ei pf tz ge ß".split(),
    "cc": "eau ou é ment que oi ç elle aux è".split(),
}

# Names that collide with the operators' own columns, plus some that need special handling.
CONFLICTING_COLUMN_NAMES = (
    "row score lang_pred languages slot shard n_words n_hit spans contaminated n_tokens weight "
    "epoch position source_key doc_key turn component_id kept text_hash n_shingles offset start "
    "ids license dice content metadata target rank term payload refers_to _salt a.b"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return small_frame(spark, padded_rows, DOCUMENTS_DDL).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("notes")
    )


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
