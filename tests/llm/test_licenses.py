"""Tests for licence detection, using synthetic documents and a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wreckoner.llm.license_templates import Template, standard_templates
from wreckoner.llm.licenses import LicenseMatcher, scan_licenses
from wreckoner.llm.queries import document_licenses, read_table

NOTICES = {
    "Distributed under the MIT licence.": ["MIT"],
    "Released under the terms of the MIT License": ["MIT"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "It is licensed under the GNU Lesser General Public License, version 2.1.": [
        "LGPL-2.1"
    ],
    "Text is available under CC BY‑NC‑SA 3.0": ["CC-BY-NC-SA-3.0"],
    "Licensed under a Creative Commons Attribution 4.0 International License": [
        "CC-BY-4.0"
    ],
    "Licensed under the Acme License.": [],
    "She studied at MIT, where all rights were discussed.": [],
    "Licensed under the Apache License, Version 1.1.": [],
}


def test_detects_license_notices():
    result = LicenseMatcher(standard_templates(), 0.8).judge(pa.array(list(NOTICES)))
    assert dict(zip(NOTICES, result["licenses"])) == NOTICES


def test_detects_embedded_templates_with_minor_edits():
    rng = random.Random(1)
    templates = standard_templates()
    texts = []
    for template in templates:
        words = template.text.upper().split()
        if len(words) > 30:
            words[3] = "changed"
        texts.append(
            f"{generate_text(rng, 50)}\n # "
            + "\n # ".join(words)
            + f"\n{generate_text(rng, 50)}"
        )
    result = LicenseMatcher(templates, 0.8).judge(pa.array(texts))
    assert result["licenses"] == [[template.license] for template in templates]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_causes_no_false_negatives(min_dice):
    rng = random.Random(2)
    for _ in range(30):
        template_words = rng.choices("bcde", k=rng.randint(2, 10))
        texts = [rng.choices("bcdef", k=rng.randint(0, 25)) for _ in range(20)]
        matcher = LicenseMatcher(
            [Template("X", "own", " ".join(template_words))], min_dice
        )
        result = matcher.judge(pa.array([" ".join(words) for words in texts]))
        template_bigrams = Counter(pairwise(template_words))

        def compute_dice(words):
            return (
                2
                * (Counter(pairwise(words)) & template_bigrams).total()
                / (len(words) - 1 + template_bigrams.total())
            )

        for words, matches in zip(texts, result["matches"]):
            passages = (words[a : b + 1] for a, b in combinations(range(len(words)), 2))
            best_score = max(map(compute_dice, passages), default=0)
            assert bool(matches) == (best_score >= min_dice)
            for _, score, start, end in matches:
                assert score == pytest.approx(
                    compute_dice(" ".join(words)[start:end].split())
                )


def test_handles_edge_cases_and_selects_most_restrictive_license(spark):
    multi_license_text = "All rights reserved. Licensed under the MIT License. Art: licensed under CC BY-NC 4.0"
    long_text = generate_text(random.Random(3), 300_000) + " All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, multi_license_text),
        (4, long_text),
        (None, multi_license_text),
        (None, multi_license_text),
    ]
    licenses_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert Counter(
        map(tuple, licenses_df.select("doc_id", "category", "dice").collect())
    ) == {
        (1, None, None): 1,
        (2, None, None): 1,
        (3, "non-commercial", 1.0): 1,
        (4, "proprietary", 1.0): 1,
        (None, "non-commercial", 1.0): 2,
    }
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, multi_license_text)]), templates=[])
        .first()
        .licenses
        == []
    )


def test_detects_licenses_in_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    expected_df = docs.where("text RLIKE '(?i)license|rights reserved'")
    actual_df = document_licenses(spark, data_dir).where("license IS NOT NULL")
    assert (
        collect_by_id(actual_df).keys()
        == collect_by_id(expected_df.select("doc_id")).keys()
    )
