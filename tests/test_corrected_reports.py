"""Test audit trails, corrected tables and releases on synthetic rows with hand-computed results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    create_catalog,
    create_crash_df,
    collect_rows,
    run_sql,
)
from wreckoner.analyses.evidence import bootstrap_ranking_stability, write_audit_trail
from wreckoner.analyses.standard import (
    TopAlcoholZipCodes,
    TopStateWithoutFemales,
    TwoWheelerCount,
)
from wreckoner.linkage.filings import merge_double_filings
from wreckoner.schema import PERSONS, UNITS
from wreckoner.sources.catalog import open_folder
from wreckoner.statements import load_statement
from wreckoner.warehouse.current import deduplicate_records
from wreckoner.warehouse.history import death_toll_by_month, injury_history
from wreckoner.warehouse.release import write_release
from wreckoner.warehouse.sampling import write_sample


def test_audit_trail_reconciles_with_report_and_overwrites_previous(
    spark, messy_dir, tmp_path
):
    audit_df = write_audit_trail(open_folder(spark, messy_dir), str(tmp_path))
    totals_df = audit_df.groupBy("analysis", "label", "sublabel", "n").sum(
        "contribution"
    )
    report_rows = collect_rows(run_sql(load_statement("standard_answers"), messy_dir))
    assert_rows(totals_df, [(*row, row[-1]) for row in report_rows if row[-1]])

    body_styles = [
        (1, "VAN"),
        (1, "VAN"),
        (2, "VAN"),
        (2, "MOTORCYCLE"),
        (None, "MOTORCYCLE"),
    ]
    zip_codes = [(1, "11111"), (2, "11111"), (2, "22222")]
    feeds = {
        "units": [
            {"crash_id": n, "veh_body_styl_id": style} for n, style in body_styles
        ],
        "persons": [
            dict(crash_id=n, drvr_zip=z, prsn_alc_rslt_id="Positive")
            for n, z in zip_codes
        ],
    }
    analyses = [TopAlcoholZipCodes(k=1), TwoWheelerCount()]
    assert_rows(
        write_audit_trail(create_catalog(spark, feeds), str(tmp_path), analyses),
        [
            ("top_alcohol_zip_codes", "11111", None, 1, 2, 3),
            ("top_alcohol_zip_codes", "11111", None, 2, 1, 3),
            ("two_wheeler_count", None, None, 2, 1, 2),
            ("two_wheeler_count", None, None, None, 1, 2),
        ],
    )


def test_ranking_stability_matches_per_crash_poisson_bootstrap(spark):
    crashes = ["A"] * 30 + ["B"] * 26 + ["AB"] * 3 + ["C" * 25 + "D" * 24, "D"]
    persons = [
        dict(crash_id=n, drvr_lic_state_id=s)
        for n, states in enumerate(crashes)
        for s in states
    ]
    result = bootstrap_ranking_stability(
        create_catalog(spark, {"persons": persons}), [TopStateWithoutFemales()]
    )
    _, labels, counts, std_errors, probabilities = zip(*sorted(collect_rows(result)))
    assert (labels, counts) == (tuple("ABCD"), (33, 29, 25, 25))
    assert std_errors == pytest.approx(
        [math.sqrt(33), math.sqrt(29), 25, math.sqrt(577)]
    )

    contributions = np.array(
        [[states.count(label) for label in labels] for states in crashes]
    )
    weights = np.random.default_rng(0).poisson(1, (50_000, len(crashes)))
    assert probabilities == pytest.approx(
        np.bincount((weights @ contributions).argmax(1)) / 50_000, abs=0.06
    )
    assert sum(probabilities) == pytest.approx(1)


def test_merge_keeps_each_vehicle_from_its_first_filing(spark):
    match_fields = {"vin": "A" * 17, "crash_ts": datetime(2022, 1, 1)}
    units = [
        dict(crash_id=crash_id, unit_nbr=1, **match_fields) for crash_id in (5, 5, 7)
    ]
    other_units = [
        (7, 2, "only here"),
        (5, None, "first"),
        (7, None, "again"),
        (9, 1, "apart"),
    ]
    units += [
        dict(crash_id=c, unit_nbr=n, veh_make_id=m)
        for c, n, m in [*other_units, (None, 1, "?")]
    ]
    feeds = {"units": units, "charges": [{"crash_id": n} for n in (5, 7, 9)]}
    merged = merge_double_filings(create_catalog(spark, feeds))
    assert_rows(
        merged.units.select("crash_id", "unit_nbr", "veh_make_id"),
        [(5, 1, None)] * 2
        + [(5, 2, "only here"), (5, None, "first"), (9, 1, "apart"), (None, 1, "?")],
    )
    assert_rows(merged.charges.select("crash_id"), [(5,), (5,), (9,)])


def test_release_uses_lowest_generalization_level_meeting_k_anonymity(spark, tmp_path):
    persons = [("F", 34, "12345-6789")] * 5 + [("F", 30, f"1239{n}") for n in range(5)]
    persons += [("F", 39, f"{n}0000") for n in range(5)]
    persons += [("F", 10 * n, None) for n in range(5, 10)] + [("M", 999, "12345")] * 4
    rows = [
        dict(
            crash_id=n,
            unit_nbr=1,
            prsn_nbr=1,
            prsn_gndr_id=gender,
            prsn_age=age,
            drvr_zip=zip_code,
        )
        for n, (gender, age, zip_code) in enumerate(persons)
    ]
    release = write_release(create_crash_df(spark, PERSONS, rows * 2), str(tmp_path))
    assert Counter(
        collect_rows(release.select("release_level", "gender", "age_band", "zip_area"))
    ) == {
        (0, "F", 30, "12345"): 5,
        (1, "F", 30, "123"): 5,
        (2, "F", 30, None): 5,
        (3, "F", None, None): 5,
        (4, None, None, None): 4,
    }


def test_deduplicate_keeps_one_copy_of_rows_with_incomplete_keys(spark):
    later = {"received_ts": datetime(2023, 1, 1)}
    full_key = {"crash_id": 1, "unit_nbr": 1}
    partial_key = {"crash_id": 1, "vin": "keyless"}
    rows = [
        full_key | {"vin": "old"},
        full_key | later | {"vin": "new"},
        partial_key,
        partial_key | later,
    ]
    deduped_df = deduplicate_records(
        create_crash_df(spark, UNITS, [*rows, {"vin": "other"}]), UNITS
    )
    assert_rows(deduped_df.select("vin"), [("new",), ("keyless",), ("other",)])


def test_death_toll_carries_forward_through_months_without_changes(spark):
    person = {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1}
    rows = [
        person
        | {"prsn_injry_sev_id": severity, "received_ts": datetime(2022, month, 15)}
        for month, severity in [
            (1, "SERIOUS INJURY"),
            (2, "KILLED"),
            (5, "SERIOUS INJURY"),
        ]
    ]
    monthly_counts = [(0, 0, 0), (1, 0, 1), (0, 0, 1), (0, 0, 1), (0, 1, 0)]
    assert_rows(
        death_toll_by_month(injury_history(create_crash_df(spark, PERSONS, rows))),
        [
            (date(2022, month, 1), *counts)
            for month, counts in enumerate(monthly_counts, 1)
        ],
    )


def test_sample_overwrites_previous_sample_but_not_source_tables(
    spark, tmp_path, messy_dir
):
    catalog = create_catalog(spark, {"damages": [{"crash_id": 1}]})
    for _ in range(2):
        assert collect_rows(write_sample(catalog, str(tmp_path), one_in=1)) == [
            (1, 1, 1)
        ]
    with pytest.raises(FileExistsError, match="no earlier sample"):
        write_sample(catalog, messy_dir)
