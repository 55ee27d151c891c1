"""Test strict analyses, insights and audits against hand-computed results for three crashes.

Every case also runs with each input row duplicated, which should double the row counts and leave
all other values unchanged.
"""

from __future__ import annotations

import csv
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_rows, write_parquet_tables
from wreckoner.analyses import own_vehicle
from wreckoner.insights import alcohol, casualties, drivers, free_text, timing, vehicles
from wreckoner.quality import audits, profile
from wreckoner.schema import CHARGES, DAMAGES, PERSON_KEY, PERSONS, UNITS, Table
from wreckoner.sources.catalog import Catalog, open_folder

# Synthetic test data. The first crash is on a Monday, the others on a Tuesday.
CRASH_TIMES = {
    1: datetime(2022, 1, 3, 8),
    2: datetime(2022, 3, 1, 17),
    3: datetime(2022, 3, 1, 17, 50),
}
RIDER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"
FULL = "DRIVER LICENSE"
COLUMNS = {
    UNITS: """crash_id unit_nbr veh_body_styl_id veh_make_id veh_color_id veh_lic_state_id
        veh_hnr_fl fin_resp_type_id veh_dmag_scl_1_id veh_dmag_scl_2_id contrib_factr_id""",
    PERSONS: """crash_id unit_nbr prsn_nbr prsn_type_id prsn_gndr_id prsn_age prsn_ethnicity_id
        prsn_injry_sev_id death_cnt prsn_airbag_id prsn_alc_rslt_id prsn_bac_test_rslt
        drvr_lic_type_id drvr_lic_cls_id drvr_lic_state_id drvr_zip""",
    CHARGES: "crash_id unit_nbr prsn_nbr charge",
    DAMAGES: "crash_id damaged_property",
}
NUMERIC_COLUMNS = {*PERSON_KEY, "prsn_age", "death_cnt"}
ROWS = {
    UNITS: """
1,1,VAN,ALPHA,RED,TX,Y,LIABILITY INSURANCE,DAMAGED 6,NA,ALCOHOL IMPAIRMENT
1,2,VAN,BETA,BLUE,TX,N,NONE,DAMAGED 2,DAMAGED 3,NONE
2,1,VAN,ALPHA,RED,OK,Y,INSURANCE BINDER,DAMAGED 5,DAMAGED 7 HIGHEST,EXCESS SPEED
2,2,MOTORCYCLE,GAMMA,RED,TX,N,NONE,NO DAMAGE,NA,NONE
3,1,VAN,BETA,RED,TX,N,LIABILITY INSURANCE,NA,NA,NONE
,1,VAN,BETA,RED,TX,Y,LIABILITY INSURANCE,DAMAGED 6,DAMAGED 6,NONE""",
    PERSONS: f"""
1,1,1,DRIVER,MALE,24,A,NOT INJURED,0,NOT DEPLOYED,Positive,0.10,{FULL},CLASS C,Texas,01234-5678
1,2,1,DRIVER,MALE,47,B,KILLED,1,NOT DEPLOYED,Negative,0.00,{FULL},CLASS C,Texas,75001
1,2,2,PASSENGER,FEMALE,999,B,MINOR INJURY,0,NA,NA,NA,NA,NA,NA,NA
2,1,1,DRIVER,MALE,29,B,NOT INJURED,0,NOT DEPLOYED,Positive,0.06,{FULL},UNLICENSED,Ohio,01234
2,2,1,{RIDER},MALE,21,A,KILLED,0,NOT FITTED,Negative,NA,{FULL},CLASS M,Texas,75001
3,1,1,DRIVER,MALE,35,UNKNOWN,NOT INJURED,0,NOT DEPLOYED,Positive,>0.40,{FULL},CLASS C,Utah,750""",
    CHARGES: """
1,1,1,Speeding
1,1,1,LEFT THE SCENE
2,1,1,"UNSAFE SPEED, NO LICENSE"
3,9,1,SPEEDING
4,1,1,PARKING""",
    DAMAGES: """
1,FENCE AND POLE
2, none
3,fence""",
}
ROW_COUNT_COLUMNS = {
    "n_rows",
    "n_deaths",
    "n_filled",
    "n_placeholders",
    "n_readings",
    "n_over_limit",
}


class Case(NamedTuple):
    job: Callable[[Catalog], DataFrame]
    columns: str
    expected: list[tuple]


CASES = {
    "only the dead driver's own car counts": Case(
        lambda t: own_vehicle.rank_makes_by_no_airbag_deaths(t.persons, t.units),
        "make n_cars",
        [("BETA", 1)],
    ),
    "another vehicle's licence does not cover one that fled": Case(
        lambda t: own_vehicle.find_licensed_hit_and_runs(t.persons, t.units, t.charges),
        "crash_id unit_nbr make n_charges",
        [(1, 1, "ALPHA", 2)],
    ),
    "a female without a state still rules the crash out": Case(
        lambda t: own_vehicle.rank_states_by_crashes_without_gender(t.persons),
        "state n_crashes n_without_females share state_rank",
        [("Texas", 2, 1, 0.5, 1), ("Ohio", 1, 1, 1.0, 1), ("Utah", 1, 1, 1.0, 1)],
    ),
    "casualties belong to the vehicle that they were in": Case(
        lambda t: own_vehicle.rank_makes_by_casualties(t.persons, t.units),
        "position make n_casualties n_killed",
        [(1, "BETA", 2, 1), (2, "GAMMA", 1, 1)],
    ),
    "an unknown ethnicity is left out of the share": Case(
        lambda t: own_vehicle.get_top_occupant_ethnicities(t.persons, t.units),
        "body_style ethnicity n_persons share",
        [("VAN", "B", 3, 0.75), ("MOTORCYCLE", "A", 1, 1.0)],
    ),
    "the factor marks an alcohol crash, not the test": Case(
        lambda t: own_vehicle.rank_alcohol_factor_zips(t.persons, t.units),
        "zip n_crashes",
        [("01234", 1)],
    ),
    "a record that says none is no property damage": Case(
        lambda t: own_vehicle.find_severe_insured_car_crashes(t.units, t.damages),
        "crash_id n_cars worst_damage",
        [(2, 1, 7)],
    ),
    "the speeding charge and the licence must be the car's own": Case(
        lambda t: own_vehicle.speeding_driver_makes(t.persons, t.units, t.charges),
        "make n_cars",
        [("ALPHA", 1)],
    ),
    "only readable positive tests enter the median": Case(
        lambda t: alcohol.compute_blood_alcohol_quantiles(t.persons),
        "age_band gender n_readings n_over_limit p50",
        [(20, "MALE", 2, 1, 0.08)],
    ),
    "a ZIP code is compared with the overall rate": Case(
        lambda t: alcohol.find_zip_hotspots(t.persons, min_tested=2, min_z=1),
        "zip n_tested n_positive z_score hotspot",
        [("01234", 2, 2, math.sqrt(2), True), ("75001", 2, 0, -math.sqrt(2), False)],
    ),
    "a crash counts once in each subtotal": Case(
        lambda t: casualties.build_casualty_cube(t.persons).where(
            "grouping_level IN (5, 7)"
        ),
        "grouping_level gender n_rows n_deaths n_crashes",
        [(5, "MALE", 5, 1, 3), (5, "FEMALE", 1, 0, 1), (7, None, 6, 1, 3)],
    ),
    "death rates leave out riders and passengers": Case(
        lambda t: casualties.compute_driver_death_rates(t.persons, t.units),
        "make airbag n_drivers n_killed death_rate",
        [("ALPHA", "NOT DEPLOYED", 2, 0, 0.0), ("BETA", "NOT DEPLOYED", 2, 1, 0.5)],
    ),
    "fault is judged in crashes of two units only": Case(
        lambda t: drivers.compute_fault_ratio_by_age(t.persons, t.units),
        "age_band n_at_fault n_blameless fault_ratio",
        [(20, 2, 1, 2.0), (40, 0, 1, 0.0)],
    ),
    "a charge counts under each of its keywords": Case(
        lambda t: free_text.count_charge_keywords(
            t.charges, ["speed", "license", "intox"]
        ),
        "keyword n_rows n_crashes n_wordings",
        [
            ("SPEED", 3, 3, 2),
            ("LICENSE", 1, 1, 1),
            ("INTOX", 0, 0, 0),
            ("OTHER", 2, 2, 2),
        ],
    ),
    "a term needs two crashes": Case(
        lambda t: free_text.summarize_damage_terms(t.damages, t.persons),
        "term n_crashes n_fatal fatal_share",
        [("FENCE", 2, 1, 0.5)],
    ),
    "a quiet month keeps the running total": Case(
        lambda t: timing.compute_monthly_trend(t.persons),
        "crash_month n_crashes n_fatal n_fatal_12m",
        [
            (date(2022, 1, 1), 1, 1, 1),
            (date(2022, 2, 1), 0, 0, 1),
            (date(2022, 3, 1), 2, 1, 2),
        ],
    ),
    "the week starts on Monday": Case(
        lambda t: timing.compute_risk_by_weekday_hour(t.persons, t.units, t.charges),
        "weekday hour_of_day n_crashes n_alcohol n_speeding n_hit_and_run",
        [(1, 8, 1, 1, 1, 1), (2, 17, 2, 2, 2, 1)],
    ),
    "a vehicle is not its own partner": Case(
        lambda t: vehicles.count_collision_pairs(t.units),
        "style_a style_b n_pairs n_crashes",
        [("VAN", "VAN", 1, 1), ("MOTORCYCLE", "VAN", 1, 1)],
    ),
    "the worse of two ratings gives the class": Case(
        lambda t: vehicles.pivot_damage_by_cover(t.units),
        "cover n_units n_severe n_moderate n_light n_undamaged n_unrated",
        [
            ("LIABILITY INSURANCE", 2, 1, 0, 0, 0, 1),
            ("INSURANCE BINDER", 1, 1, 0, 0, 0, 0),
            ("NONE", 2, 0, 1, 0, 1, 0),
        ],
    ),
    "an orphan lacks its crash or only its unit": Case(
        audits.orphan_rows,
        "source crash_id unit_nbr reason n_rows",
        [(CHARGES.name, 3, 9, "no_unit", 1), (CHARGES.name, 4, 1, "no_crash", 1)],
    ),
    "a placeholder breaks no rule": Case(
        lambda t: audits.rule_violations(t.persons, PERSON_KEY, audits.person_rules()),
        "crash_id unit_nbr prsn_nbr rule n_rows",
        [
            (1, 2, 2, "age_range", 1),
            (2, 1, 1, "license_conflict", 1),
            (2, 2, 1, "death_count", 1),
            (3, 1, 1, "zip_format", 1),
        ],
    ),
    "a repeat is no conflict, and a key with a null is no key": Case(
        lambda t: audits.audit_duplicates(t, [UNITS]),
        "n_rows n_distinct_rows n_distinct_contents n_keys n_conflicting_keys",
        [(6, 6, 6, 5, 0)],
    ),
    "a placeholder counts as filled": Case(
        lambda t: profile.column_profile(t, [PERSONS]).where(
            "column_name = 'drvr_zip'"
        ),
        "n_rows n_filled n_placeholders n_distinct max_length",
        [(6, 6, 1, 5, 10)],
    ),
    "a label's share is of all rows": Case(
        lambda t: profile.top_labels(t, [UNITS], k=1).where(
            "column_name = 'veh_make_id'"
        ),
        "position label n_rows share",
        [(1, "BETA", 3, 0.5)],
    ),
}


def records(table: Table) -> list[dict]:
    def parse_record(values: list[str]) -> dict:
        non_empty = (
            (name, value)
            for name, value in zip(COLUMNS[table].split(), values)
            if value
        )
        row = {
            name: int(value) if name in NUMERIC_COLUMNS else value
            for name, value in non_empty
        }
        timestamp = (
            {"crash_ts": CRASH_TIMES.get(row.get("crash_id"))}
            if table in (UNITS, PERSONS)
            else {}
        )
        return row | timestamp

    return [
        parse_record(values) for values in csv.reader(ROWS[table].strip().splitlines())
    ]


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "repeated"])
def outcomes(request, spark, tmp_path_factory):
    """Run all cases concurrently and return the number of copies per row and each case's future."""
    feeds = {table.feed: records(table) * request.param for table in ROWS}
    tables = open_folder(
        spark, write_parquet_tables(tmp_path_factory.mktemp("example"), feeds)
    )

    def run_case(case: Case):
        return case.job(tables).select(case.columns.split()).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return request.param, {
            name: pool.submit(run_case, case) for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    n_copies, futures = outcomes
    case = CASES[name]
    expected = [
        [
            value * n_copies if column in ROW_COUNT_COLUMNS else value
            for column, value in zip(case.columns.split(), row)
        ]
        for row in case.expected
    ]
    assert_rows(futures[name].result(), expected)
