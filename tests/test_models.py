"""Test exact fits against a reference Newton solver and trained models on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.messy_tables import generate_messy_feeds
from tests.support import (
    assert_rows,
    create_catalog,
    create_crash_df,
    create_df,
    collect_rows,
    run_sql,
)
from wreckoner.functions.predicates import DRIVER_ROLES, SEVERITY_SCALE
from wreckoner.models import person_risk, protection, queries
from wreckoner.models.charge_factors import predict_factors
from wreckoner.models.crash_profiles import weighted_k_means
from wreckoner.models.fatality_odds import fatality_odds_ratios
from wreckoner.models.property_categories import assign_categories, discover_categories
from wreckoner.schema import DAMAGES, PERSON_KEY, PERSONS
from wreckoner.sources.catalog import open_folder
from wreckoner.statements import load_statement

FEEDS = generate_messy_feeds(1)
WINS_DDL = "winner string, loser string, n bigint"
EARLY = datetime(2022, 5, 1)
LATE = datetime(2023, 5, 1)


def reference_logistic_regression(features, labels, weights, ridge) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression on row-level data with Newton's method."""
    features = np.array(features, dtype=float)
    beta = np.zeros(len(ridge))
    for _ in range(300):
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (weights * (np.array(labels) - p)) - ridge * beta
        step = np.linalg.solve(
            (features.T * weights * p * (1 - p)) @ features + np.diag(ridge), gradient
        )
        beta += step / max(1, np.abs(step).max())
    return beta


@pytest.mark.parametrize("helmets_always_save", [False, True])
def test_odds_ratios_match_reference(spark, helmets_always_save):
    persons = [dict(row) for row in FEEDS["persons"]]
    for row in persons:
        if helmets_always_save and row.get("prsn_type_id") == DRIVER_ROLES[1]:
            row["prsn_injry_sev_id"] = "NOT INJURED"
    training_rows = [
        row
        for row in persons
        if row.get("prsn_type_id") in DRIVER_ROLES
        and 0 <= row.get("prsn_age", -1) <= 110
        and row.get("prsn_injry_sev_id") not in (None, "NA", "UNKNOWN")
    ]
    terms = {
        "intercept": lambda row: 1,
        "age": lambda row: (row["prsn_age"] - 40) / 10,
        "male": lambda row: row.get("prsn_gndr_id") == "MALE",
        "unrestrained": lambda row: row.get("prsn_rest_id") == "NONE",
        "alcohol": lambda row: row.get("prsn_alc_rslt_id") == "Positive",
        "motorcycle": lambda row: row["prsn_type_id"] != "DRIVER",
    }
    features = [[term(row) for term in terms.values()] for row in training_rows]
    labels = [row["prsn_injry_sev_id"] == "KILLED" for row in training_rows]
    odds = np.exp(
        reference_logistic_regression(
            features, labels, 1, np.array([0.0, 1, 1, 1, 1, 1])
        )
    )

    result = fatality_odds_ratios(create_crash_df(spark, PERSONS, persons))
    assert_rows(
        result,
        [(term, float(ratio), len(training_rows)) for term, ratio in zip(terms, odds)],
        rel=1e-8,
    )


def test_odds_ratios_are_empty_for_single_class_input(spark):
    uninjured = [
        {**row, "prsn_injry_sev_id": "NOT INJURED"} for row in FEEDS["persons"]
    ]
    assert (
        collect_rows(fatality_odds_ratios(create_crash_df(spark, PERSONS, uninjured)))
        == []
    )


def reference_strengths(wins: Counter) -> list[tuple]:
    makes = sorted({make for pair in wins for make in pair})
    one_hot = dict(zip(makes, np.eye(len(makes))))
    features = [one_hot[a] - one_hot[b] for a, b in wins] + [
        s * one_hot[m] for m in makes for s in (1, -1)
    ]
    weights = np.array([*wins.values(), *[1] * (2 * len(makes))])
    theta = reference_logistic_regression(features, 1, weights, np.zeros(len(makes)))

    def count_outcomes(make: str, side: int) -> int:
        return sum(n for pair, n in wins.items() if pair[side] == make)

    strengths = np.exp(theta - theta.mean()).tolist()
    return [
        (make, count_outcomes(make, 0), count_outcomes(make, 1), s)
        for make, s in zip(makes, strengths)
    ]


def generate_win_counts(seed: int) -> Counter:
    rng = random.Random(seed)
    pairs = (rng.sample(range(40), 2) for _ in range(90))
    return Counter({(f"m{a}", f"m{b}"): int(10 ** rng.uniform(0, 6)) for a, b in pairs})


@pytest.mark.parametrize(
    "wins",
    [
        Counter({("a", "b"): 10**9}),
        Counter({(f"m{n:02d}", f"m{n + 1:02d}"): 30 for n in range(12)}),
        Counter(
            {("a", "b"): 10**7, ("b", "a"): 10**6, ("c", "d"): 10**7, ("d", "c"): 5}
        ),
        generate_win_counts(1),
        generate_win_counts(2),
    ],
    ids=["unbeaten", "chain", "two leagues", "random 1", "random 2"],
)
def test_strengths_match_reference(spark, wins):
    wins_df = create_df(spark, WINS_DDL, [(*pair, n) for pair, n in wins.items()])
    assert_rows(protection.strengths(wins_df), reference_strengths(wins), rel=1e-7)


def test_strengths_match_reference_with_multiple_blocks(spark):
    wins = Counter({("a", "b"): 7, ("b", "a"): 2, ("b", "c"): 3})
    wins_df = create_df(spark, WINS_DDL, [(*pair, n) for pair, n in wins.items()])
    result = protection.strengths(wins_df, block_makes=2)
    assert_rows(result, reference_strengths(wins), rel=1e-7)


def test_count_pairwise_wins(spark):
    crashes = {
        1: [("A", "NOT INJURED"), ("B", "KILLED")],
        2: [("B", "SERIOUS INJURY"), ("A", "MINOR INJURY")],
        3: [("A", "KILLED"), ("B", "KILLED")],
        4: [("A", "KILLED"), ("A", "NOT INJURED")],
        5: [("A", "KILLED"), ("B", "NA")],
        6: [("A", "KILLED"), (None, "NOT INJURED")],
        7: [("A", "KILLED"), ("B", "NOT INJURED"), (None, None)],
        None: [("A", "KILLED"), ("B", "NOT INJURED")],
    }
    units, persons = [], []
    for crash_id, parties in crashes.items():
        for unit_nbr, (make, severity) in enumerate(parties):
            key = {"crash_id": crash_id, "unit_nbr": unit_nbr}
            units += [{**key, "veh_make_id": make}] * 2
            persons.append(
                {**key, "prsn_type_id": "DRIVER", "prsn_injry_sev_id": severity}
            )
            persons.append(
                {**key, "prsn_type_id": "PASSENGER", "prsn_injry_sev_id": "KILLED"}
            )
    tables = create_catalog(spark, {"units": units, "persons": persons})
    assert collect_rows(
        protection.count_pairwise_wins(tables.persons, tables.units)
    ) == [("A", "B", 2)]


@pytest.mark.parametrize(
    "query", [queries.serious_injury_risk_model, queries.alcohol_result_imputation]
)
def test_risk_models_beat_base_rate_on_holdout(spark, data_root, query):
    rows = collect_rows(query(spark, str(data_root / "sf0.01")))
    assert len({row[:3] for row in rows}) == len(rows) and all(
        0 < row[4] < 1 for row in rows
    )

    label, p = np.array([row[3:] for row in rows if row[3] is not None]).T

    def log_loss(p) -> float:
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    assert log_loss(p) < 0.7 * log_loss(label.mean())


def test_injury_risk_has_no_target_leakage(spark, tmp_path, as_on_a_cluster):
    rows_by_person = defaultdict(list)
    for row in FEEDS["persons"]:
        if row.get("prsn_injry_sev_id") in SEVERITY_SCALE and {
            *PERSON_KEY,
            "crash_ts",
        } <= set(row):
            rows_by_person[tuple(row[name] for name in PERSON_KEY)].append(row)
    holdout = {
        k: rows
        for k, rows in rows_by_person.items()
        if min(r["crash_ts"] for r in rows).year > 2022
    }
    relabeled_persons = [
        (
            {**row, "prsn_injry_sev_id": "KILLED", "death_cnt": 1}
            if key in holdout
            else row
        )
        for key, rows in rows_by_person.items()
        for row in rows
    ]

    def score_persons(name: str, persons: list[dict]):
        tables = create_catalog(spark, {**FEEDS, "persons": persons})
        return person_risk.serious_injury_risk(
            tables.persons, tables.units, f"{tmp_path}/{name}"
        )

    original_df = score_persons("recorded", FEEDS["persons"])
    severities = {
        key: {row["prsn_injry_sev_id"] for row in rows} for key, rows in holdout.items()
    }
    assert_rows(
        original_df.drop("risk"),
        [(*k, int("KILLED" in s)) for k, s in severities.items()],
    )
    relabeled_df = score_persons("altered", relabeled_persons)
    assert_rows(
        relabeled_df.drop("label"), collect_rows(original_df.drop("label")), rel=1e-6
    )


def test_scores_untested_drivers_without_positive_training_examples(spark):
    results = [
        ("Negative", EARLY),
        ("NA", EARLY),
        ("Positive", LATE),
        ("Negative", None),
    ]
    driver = {"unit_nbr": 1, "prsn_nbr": 1, "prsn_type_id": "DRIVER"}
    persons = [
        {**driver, "crash_id": n, "prsn_alc_rslt_id": result, "crash_ts": crash_ts}
        for n, (result, crash_ts) in enumerate(results)
    ]
    tables = create_catalog(spark, {"persons": persons})
    rows = sorted(
        collect_rows(person_risk.impute_alcohol_results(tables.persons, tables.units))
    )
    assert [(row[0], row[3]) for row in rows] == [(1, None), (2, 1)]
    assert all(0 < row[4] < 0.5 for row in rows)


def test_factor_predictions_beat_majority_class_on_holdout(spark, data_root):
    rows = collect_rows(
        queries.factor_from_charge_text(spark, str(data_root / "sf0.01")).dropna()
    )
    errors = sum(factor != predicted for _, _, factor, predicted in rows)
    assert errors < 0.4 * (len(rows) - max(Counter(row[2] for row in rows).values()))


def test_factor_predictions_depend_only_on_distinct_charges(spark):
    cases = [
        (EARLY, " speed", ["SPEEDING"]),
        (EARLY, "DRINK", ["INTOXICATED"]),
        (EARLY, "DRINK", ["INTOXICATED", "NO LICENSE"]),
        (EARLY, "unknown", ["speeding", "SPEEDING", None]),
        (LATE, "FATIGUE", ["Intoxicated"]),
        (LATE, None, ["123"]),
        (LATE, "DRINK", [None]),
        (None, "DRINK", ["SPEEDING"]),
    ]
    units, charges = [], []
    for n, (crash_ts, factor, texts) in enumerate(cases):
        units.append(
            {
                "crash_id": n,
                "unit_nbr": 1,
                "crash_ts": crash_ts,
                "contrib_factr_id": factor,
            }
        )
        charges += [{"crash_id": n, "unit_nbr": 1, "charge": text} for text in texts]
    tables = create_catalog(spark, {"units": units, "charges": charges})

    assert_rows(
        predict_factors(tables.units, tables.charges),
        [(3, 1, None, "SPEED"), (4, 1, "FATIGUE", "DRINK"), (5, 1, None, "DRINK")],
    )
    untrained_df = predict_factors(
        tables.units, tables.charges, train_before="2000-01-01"
    )
    assert collect_rows(untrained_df.select("predicted_factor")) == [(None,)] * 6
    single_class_df = predict_factors(
        tables.units.where("crash_id > 0"), tables.charges
    )
    assert collect_rows(single_class_df.select("predicted_factor")) == [("DRINK",)] * 3


def assert_clusters_converged(points, weights, clusters, distances, k: int) -> None:
    assert set(clusters) == set(range(min(k, len(points))))
    centroids = [
        np.average(points, 0, weights * (clusters == c)) for c in sorted(set(clusters))
    ]
    centroid_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(points)), clusters])
    assert np.all(distances <= centroid_distances.min(axis=1) + 1e-6)
    baseline_distances = ((points[:, None] - points[:k]) ** 2).sum(axis=2).min(axis=1)
    assert weights @ distances <= weights @ baseline_distances + 1e-9


@pytest.mark.parametrize("size", [1, 5, 8, 9, 60, 128])
def test_weighted_k_means(size):
    rng = np.random.default_rng(size)
    points = np.array(
        [list(f"{n:07b}") for n in rng.permutation(128)[:size]], dtype=float
    )
    weights = np.sort(np.ceil(10 ** rng.uniform(0, 11, size)))[::-1]
    assert_clusters_converged(
        points, weights, *weighted_k_means(points, weights, 8), k=8
    )


def test_crash_profiles(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = queries.crash_profile_clusters(spark, data_dir).toArrow()
    crashes = collect_rows(run_sql(load_statement("crash_summary_table"), data_dir))
    assert_rows(
        result.select(["crash_id", "profile"]),
        [
            (
                crash_id,
                "".join("01"[bit] for bit in (n_units == 1, n_killed > 0, *flags)),
            )
            for crash_id, _, n_units, _, n_killed, *flags in crashes
        ],
    )
    sizes = Counter(row[1:] for row in collect_rows(result))
    groups = sorted(sizes.items(), key=lambda group: (-group[1], group[0]))
    profiles, clusters, distances = zip(*(group for group, _ in groups))
    assert len(set(profiles)) == len(profiles)
    points = np.array(list(map(list, profiles)), float)
    weights = np.array([n for _, n in groups])
    assert_clusters_converged(
        points, weights, np.array(clusters), np.array(distances), k=8
    )


def test_property_categories_tolerate_typos_and_extra_text(spark):
    # Synthetic descriptions, several with deliberate typos.
    expected = [("GUARD RAIL", "GUARD RAIL")] * 5 + [("WIRE FENCE", "WIRE FENCE")] * 4
    expected += [
        ("BRIDGE RAIL", "BRIDGE RAIL"),
        ("GUARD RAIL AT 900 ELM RD", "GUARD RAIL"),
    ] * 3
    expected += [
        ("O'NEILL'S SIGN E\\B", "O'NEILL'S SIGN E\\B"),
        ("NA", "UNSPECIFIED"),
    ] * 2
    expected += [
        (" guard  rail ", "GUARD RAIL"),
        ("GUNIARD RAIL", "GUARD RAIL"),
        ("owner states " * 500 + "\nwire fetce", "WIRE FENCE"),
        ("PUMPKIN", "OTHER"),
        ("123", "OTHER"),
        (" ", "UNSPECIFIED"),
        (None, "UNSPECIFIED"),
    ]
    damages_df = create_crash_df(
        spark, DAMAGES, [{"damaged_property": text} for text, _ in expected]
    )
    result = assign_categories(damages_df, discover_categories(damages_df))
    assert_rows(result.select("damaged_property", "category"), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.fatality_odds_ratios,
        queries.make_protection_strength,
        queries.alcohol_result_imputation,
        queries.factor_from_charge_text,
        queries.crash_profile_clusters,
        queries.damaged_property_categories,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_discovers_categories_from_unique_descriptions(spark, monkeypatch):
    # Synthetic descriptions, each with a unique address.
    labels = ["TRAFFIC CONE", "STONE PLANTER", "TELEPHONE KIOSK"]
    expected = [(f"{labels[n % 3]} AT {n} ELM RD", labels[n % 3]) for n in range(300)]
    expected += [(f"{n} OAK STREET, {labels[0]}", labels[0]) for n in range(9)]
    expected += [("NONE", "NO DAMAGE"), ("no damage", "NO DAMAGE")] * 500
    expected += [("HOUSE PORCH, HEAVY DAMAGE", "OTHER"), ("ZONE", "OTHER")]
    monkeypatch.setattr("wreckoner.models.property_categories.SUBJECTS_AT_ONCE", 2)
    damages_df = create_crash_df(
        spark, DAMAGES, [{"damaged_property": text} for text, _ in expected]
    )
    categories_df = discover_categories(damages_df)
    assert_rows(categories_df.select("category"), [(label,) for label in labels])
    result = assign_categories(damages_df, categories_df)
    assert_rows(result.select("damaged_property", "category"), expected)


@pytest.mark.parametrize(
    "task", [person_risk.serious_injury_task, person_risk.alcohol_task]
)
def test_risk_models_train_until_loss_converges(spark, data_root, task):
    tables = open_folder(spark, str(data_root / "sf0.001"))
    examples = task().examples(tables.persons, tables.units, person_risk.TRAIN_BEFORE)
    initial_loss, *_, previous_loss, final_loss = (
        task().train(examples).stages[-1].summary.objectiveHistory
    )
    assert previous_loss - final_loss <= person_risk.TOLERANCE * initial_loss
