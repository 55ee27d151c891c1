"""Edge cases that the sample and messy tables lack the size or variety to cover."""

from __future__ import annotations

import random
from collections import Counter

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    write_parquet_tables,
)
from wreckoner.insights.queries import alcohol_zip_hotspots, crash_circumstance_patterns
from wreckoner.quality.cleaning import build_spelling_map
from wreckoner.statements import load_statement


def test_patterns_with_labels_spanning_multiple_bitmap_words(spark, tmp_path):
    styles = [f"STYLE {n}" for n in range(140)] + ["it's", "a\\b", "${env:HOME}"]
    units = [
        {"crash_id": crash_id, "veh_body_styl_id": style, "contrib_factr_id": "FOG"}
        for crash_id in range(720)
        for style in styles[crash_id % 72 :: 72]
    ]
    data_dir = write_parquet_tables(tmp_path, {"units": units})
    result = crash_circumstance_patterns(spark, data_dir).toArrow()
    assert result.num_rows == 2 * (143 + 71) + 1
    assert_matches_sql(result, load_statement("crash_circumstance_patterns"), data_dir)


def test_hotspot_requires_minimum_sample_size(spark, tmp_path):
    results = [("11111", "Positive")] * 20 + [("22222", "Positive")] * 19
    results += [("33333", "Negative")] * 200
    persons = [
        {
            "crash_id": n,
            "unit_nbr": 1,
            "prsn_nbr": 1,
            "drvr_zip": zip_code,
            "prsn_alc_rslt_id": result,
        }
        for n, (zip_code, result) in enumerate(results)
    ]
    zips_df = alcohol_zip_hotspots(
        spark, write_parquet_tables(tmp_path, {"persons": persons})
    )
    assert_rows(zips_df.where("hotspot").select("zip"), [("11111",)])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_spelling_map_handles_multibyte_characters(spark):
    rng = random.Random(1)

    def generate_text() -> str:
        return "".join(rng.choices("AÉ€😀B", k=rng.randrange(1, 8)))

    texts = [generate_text() for _ in range(1500)]
    for _ in range(25):
        texts += [generate_text()] * rng.choice([5, 9])
    counts = Counter(texts)
    canonical_texts = [text for text, n in counts.items() if n >= 5]

    expected = []
    for text, n in counts.items():
        distance, _, nearest = min(
            (edit_distance(text, s), -counts[s], s) for s in canonical_texts
        )
        expected.append(
            (text, n, nearest, distance) if distance <= 2 else (text, n, None, None)
        )
    assert_rows(
        build_spelling_map(create_df(spark, "text string", zip(texts)), "text"),
        expected,
    )
