"""Test the ten standard analyses on handwritten rows, each covering one business rule."""

from __future__ import annotations

import csv
import re

import pytest

from tests.messy_tables import generate_messy_feeds
from tests.support import (
    assert_rows,
    create_catalog,
    create_df,
    get_physical_plan,
    collect_rows,
)
from wreckoner.analyses import standard
from wreckoner.analyses.facts import FactTables
from wreckoner.analyses.standard import STANDARD_ANALYSES, get_analysis
from wreckoner.schema import CHARGES, DAMAGES, PERSONS, UNITS
from wreckoner.sources.catalog import Catalog, open_folder

# Synthetic data with each table's required columns. UNITS has one extra column.
ROWS = {
    PERSONS: """
1,DRIVER,MALE,KILLED,1,NOT DEPLOYED,A,Positive,DRIVER LICENSE,CLASS C,Texas,78521
1,DRIVER,MALE,KILLED,1,NOT DEPLOYED,B,Negative,DRIVER LICENSE,CLASS C,Texas,76010
1,DRIVER OF MOTORCYCLE TYPE VEHICLE,MALE,KILLED,1,NOT DEPLOYED,A,Positive,DRIVER LICENSE,M,Texas,
2,DRIVER,MALE,KILLED,2,DEPLOYED,B,Positive,DRIVER LICENSE,UNLICENSED,Ohio,02134
2,DRIVER,FEMALE,NOT INJURED,0,NOT DEPLOYED,A,NA,COMMERCIAL DRIVER LIC.,CLASS A,Ohio,43004
3,DRIVER,,NA,0,NA,,NA,DRIVER LICENSE,,Ohio,43004
4,PEDESTRIAN,MALE,,0,NA,C,POSITIVE,DRIVER LICENSE,NA,Ohio,43004
5,DRIVER,MALE,UNKNOWN,0,NOT DEPLOYED,D,Negative,DRIVER LICENSE,NA,Utah,84001
,DRIVER,MALE,NOT INJURED,0,NA,A,Positive,DRIVER LICENSE,CLASS C,Ohio,43004
""",
    UNITS: """
1,"PASSENGER CAR, 4-DOOR",FORD,RED,TX,Y,LIABILITY INSURANCE,DAMAGED 5,DAMAGED 6,x
1,VAN,HONDA,BLU,TX,N,LIABILITY INSURANCE,DAMAGED 7 HIGHEST,DAMAGED 5,x
1,POLICE MOTORCYCLE,HONDA,BLK,TX,N,NA,DAMAGED 1,NA,x
2,SPORT UTILITY VEHICLE,FORD,RED,OH,Y,LIABILITY INSURANCE,DAMAGED 6,DAMAGED 6,x
2,PICKUP,DODGE,WHI,OH,N,NA,DAMAGED 2,NA,x
2,MOTORCYCLE,BMW,BLK,OH,N,NA,DAMAGED 2,NA,
3,BUS,NA,WHI,OH,Y,INSURANCE BINDER,DAMAGED 6,DAMAGED 6,x
3,"PASSENGER CAR, 2-DOOR",TOYOTA,RED,OH,N,NA,DAMAGED 1,NA,x
4,"PASSENGER CAR, 4-DOOR",NISSAN,,,Y,LIABILITY INSURANCE,DAMAGED 6,DAMAGED 4,x
4,TRUCK,FORD,RED,TX,N,NA,DAMAGED 6,DAMAGED 6,x
5,PICKUP,JEEP,GRN,TX,Y,LIABILITY INSURANCE,DAMAGED 5,DAMAGED 5,x
6,motorcycle,BMW,BLK,UT,N,NA,NA,NA,x
,VAN,KIA,,TX,Y,LIABILITY INSURANCE,DAMAGED 5,DAMAGED 5,x
""",
    CHARGES: "1,FAIL TO CONTROL SPEED\n1,Speeding\n2,\n3,UNSAFE SPEED\n4,unsafe speed\n5,SPEEDING",
    DAMAGES: '2\n2\n""',
}

CASES = {
    "a sum of exactly two is not above two": (standard.CrashesWithMaleDeaths(), [(1,)]),
    "deaths are summed, not counted": (
        standard.CrashesWithMaleDeaths(more_than=1),
        [(2,)],
    ),
    "another gender": (standard.CrashesWithMaleDeaths("FEMALE", 0), [(0,)]),
    "body style matches inside but not in lower case": (
        standard.TwoWheelerCount(),
        [(2,)],
    ),
    "two dead drivers count each car twice": (
        standard.TopMakesNoAirbagDeaths(),
        [("FORD", 2), ("HONDA", 2)],
    ),
    "a tie at the cut goes by name": (
        standard.TopMakesNoAirbagDeaths(k=1),
        [("FORD", 2)],
    ),
    "class NA passes and a null class fails": (
        standard.LicensedHitAndRunCount(),
        [(3,)],
    ),
    "a row without a crash adds nothing": (
        standard.TopStateWithoutFemales(),
        [("Texas", 3)],
    ),
    "a null in an unused column drops the vehicle": (
        standard.InjuryMakes(),
        [("DODGE", 1), ("NA", 1), ("TOYOTA", 1)],
    ),
    "a null severity is no injury": (
        standard.InjuryMakes(1, 2),
        [("FORD", 2), ("HONDA", 2)],
    ),
    "ties stay and a lone null leads with zero": (
        standard.TopEthnicityPerBodyStyle(),
        [
            ("BUS", None, 0),
            ("MOTORCYCLE", "A", 1),
            ("MOTORCYCLE", "B", 1),
            ("PASSENGER CAR, 2-DOOR", None, 0),
            ("PASSENGER CAR, 4-DOOR", "A", 2),
            ("PICKUP", "A", 1),
            ("PICKUP", "B", 1),
            ("PICKUP", "D", 1),
            ("POLICE MOTORCYCLE", "A", 2),
            ("SPORT UTILITY VEHICLE", "A", 1),
            ("SPORT UTILITY VEHICLE", "B", 1),
            ("TRUCK", "C", 1),
            ("VAN", "A", 2),
        ],
    ),
    "pairs count and leading zeros stay": (
        standard.TopAlcoholZipCodes(),
        [("78521", 2), ("02134", 1)],
    ),
    "null counts as one crash": (standard.SevereInsuredNoPropertyDamage(), [(3,)]),
    "any vehicle and any role can qualify a crash": (
        standard.TopSpeedingMakes(),
        [("FORD", 2), ("HONDA", 2), ("NISSAN", 1)],
    ),
    "a tie among the states goes by name": (standard.TopSpeedingMakes(5, 1, 1), []),
}


@pytest.fixture(scope="module")
def tables(spark) -> Catalog:
    def load_table(table):
        cols = [*table.required, "remark"] if table is UNITS else table.required
        records = csv.reader(ROWS[table].strip().splitlines())
        rows = [tuple(value or None for value in record) for record in records]
        raw_df = create_df(spark, ", ".join(f"{name} string" for name in cols), rows)
        return raw_df.select(
            *(raw_df[name].cast(table.types.get(name, "string")) for name in cols)
        )

    return Catalog(load_table)


@pytest.mark.parametrize("case", CASES)
def test_analysis_applies_business_rule(tables, case):
    analysis, expected = CASES[case]
    assert_rows(analysis.answer(tables), expected)


@pytest.mark.parametrize(
    "analysis", STANDARD_ANALYSES, ids=lambda analysis: analysis.name
)
def test_aggregated_facts_give_same_results_as_source_tables(tables, analysis):
    facts = FactTables(tables, STANDARD_ANALYSES)
    aggregated_facts = Catalog(lambda table: facts.fold(facts.of(table)))
    expected = next(
        rows for case_analysis, rows in CASES.values() if case_analysis == analysis
    )
    assert_rows(
        analysis.answer_from(facts.select(analysis, aggregated_facts)), expected
    )
    assert {sel.table for sel in analysis.selections(tables).values()} == set(
        analysis.reads
    )


def test_positions_are_relative_to_full_ranking(tables):
    result_df = standard.InjuryMakes().answer(tables, positions=True)
    assert collect_rows(result_df) == [(3, "DODGE", 1), (4, "NA", 1), (5, "TOYOTA", 1)]


@pytest.mark.parametrize(
    "name, factor",
    [
        ("licensed_hit_and_run_count", 1),
        ("injury_makes_rank_3_to_5", 1),
        ("top_speeding_makes", 1),
        ("top_makes_no_airbag_deaths", 2),
        ("top_state_without_females", 2),
        ("top_ethnicity_per_body_style", 2),
        ("top_alcohol_zip_codes", 2),
    ],
)
def test_duplicating_persons_scales_counts_by_expected_factor(spark, name, factor):
    feeds = generate_messy_feeds(3)
    analysis = get_analysis(name)
    baseline_rows = collect_rows(analysis.answer(create_catalog(spark, feeds)))
    result_df = analysis.answer(
        create_catalog(spark, {**feeds, "persons": feeds["persons"][::-1] * 2})
    )
    assert baseline_rows
    assert_rows(result_df, [(*labels, n * factor) for *labels, n in baseline_rows])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = get_physical_plan(
        standard.TopMakesNoAirbagDeaths().answer(open_folder(spark, messy_dir))
    )
    assert "EqualTo(prsn_airbag_id,NOT DEPLOYED)" in plan
    assert (
        "ReadSchema: struct<crash_id:bigint,veh_body_styl_id:string,veh_make_id:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_state_and_color_rankings_reuse_exchange(spark, messy_dir):
    result_df = standard.TopSpeedingMakes().answer(open_folder(spark, messy_dir))
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_speeding_conditions_share_one_shuffle(spark, messy_dir, as_on_a_cluster):
    plan = get_physical_plan(
        standard.TopSpeedingMakes().answer(open_folder(spark, messy_dir))
    )
    # The second shuffle keyed only on crash_id is for the pre-aggregated makes.
    assert len(re.findall(r"hashpartitioning\(crash_id#\d+L, \d+\)", plan)) == 2


@pytest.mark.parametrize(
    "name, parameters, complaint",
    [
        ("fastest_cars", {}, "unknown analysis"),
        ("two_wheeler_count", {"k": 3}, "no parameter 'k'"),
        ("top_alcohol_zip_codes", {"k": "5"}, "type int"),
        ("top_alcohol_zip_codes", {"k": 0}, "at least 1"),
        ("injury_makes_rank_3_to_5", {"first": 6}, "first must not come after last"),
    ],
)
def test_rejects_invalid_parameters(name, parameters, complaint):
    with pytest.raises(ValueError, match=complaint):
        get_analysis(name, parameters)
