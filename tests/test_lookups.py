"""Test every lookup query against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_rows, make_row_dicts, write_parquet_tables
from wreckoner.analyses import lookups
from wreckoner.registry import discover_queries

INSURED = "LIABILITY INSURANCE"
BINDER = "INSURANCE BINDER"
MOTORCYCLE_DRIVER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"
FEEDS = {
    "units": make_row_dicts(
        """crash_id unit_nbr veh_body_styl_id veh_make_id veh_mod_year veh_color_id
        veh_lic_state_id veh_hnr_fl fin_resp_type_id contrib_factr_id""",
        [
            (1, 1, "VAN", "ALPHA", 2020, "RED", "TX", "Y", INSURED, "SPEED"),
            (1, 2, "MOTORCYCLE", "BETA", 2023, "BLUE", "TX", "N", BINDER, "NONE"),
            (2, 1, "VAN", "ALPHA", 9999, "BLUE", "OK", "Y", "NONE", "SPEED"),
            (2, 2, "VAN", "ALPHA", 2022, "RED", "TX", "N", "NONE", "NONE"),
            (3, 1, "van", "BETA", 2024, None, None, "N", "NA", "NONE"),
            (None, 1, "VAN", None, 1922, None, "UT", "Y", INSURED, "FATIGUE"),
        ],
        vin="NA",
        veh_dmag_scl_1_id="NA",
        veh_dmag_scl_2_id="",
        crash_ts=datetime(2022, 12, 31, 23, 59),
    ),
    "persons": make_row_dicts(
        """crash_id unit_nbr prsn_type_id prsn_age prsn_injry_sev_id death_cnt prsn_airbag_id
        prsn_rest_id prsn_alc_rslt_id""",
        [
            (1, 1, "DRIVER", 16, "KILLED", 1, "NOT DEPLOYED", "BELTED", "Positive"),
            (1, 2, MOTORCYCLE_DRIVER, 24, "KILLED", 1, "NOT DEPLOYED", "HELMET", "NA"),
            (2, 1, "DRIVER", 25, "NA", 1, None, "NONE", "positive"),
            (3, 1, "PASSENGER", 20, "UNKNOWN", 0, None, "NONE", "Positive"),
            (None, 1, "DRIVER", None, "KILLED", 0, "NOT FITTED", "NONE", "Positive"),
        ],
        prsn_nbr=1,
    ),
    "charges": make_row_dicts(
        "crash_id charge",
        [(1, "Speeding"), (3, "SPEEDING"), (3, "parking"), (None, "top speed")],
    ),
    "damages": make_row_dicts(
        "crash_id damaged_property", [(2, "FENCE"), (2, "POLE"), (None, "NONE")]
    ),
}

EXPECTED_RESULTS = {
    "vehicle_ages": [
        (1, 1, "ALPHA", 2),
        (1, 2, "BETA", -1),
        (2, 1, "ALPHA", None),
        (2, 2, "ALPHA", 0),
        (3, 1, "BETA", None),
        (None, 1, None, 100),
    ],
    "drivers_killed_without_airbag": [(1, 1, 1, "BELTED")],
    "young_people_with_deaths": [(16, 1), (24, 1)],
    "cars_by_body_style": [("VAN", 4)],
    "severities_counted_as_hurt": [("KILLED", 3), ("NA", 1)],
    "covers_mentioning_insurance": [(INSURED, 2), (BINDER, 1)],
    "covers_counted_as_insured": [(INSURED, 2)],
    "complete_units_by_make": [("ALPHA", 3), ("BETA", 1)],
    "person_pairs_by_body_style": [("VAN", 4), ("MOTORCYCLE", 2), ("van", 1)],
    "units_in_fatal_crashes": [("VAN", 1), ("MOTORCYCLE", 1)],
    "crashes_without_charges": [(2, 2), (None, 1)],
    "roles_in_sober_crashes": [("DRIVER", 2)],
    "makes_in_common_colors": [("ALPHA", 3), ("BETA", 1)],
    "drunk_speeding_hit_and_runs": [(1,)],
    "crashes_with_several_deaths": [(1, 2)],
    "recorded_colors_by_make": [("ALPHA", 3), ("BETA", 1), (None, 0)],
    "airbag_states_by_severity": [
        ("KILLED", "NOT DEPLOYED", 2),
        ("KILLED", "NOT FITTED", 1),
        ("NA", None, 1),
        ("UNKNOWN", None, 1),
    ],
    "unit_row_totals": [(6, 5, 4)],
    "crashes_with_damage_records": [(2,), (None,)],
    "color_label_count": [(3,)],
    "runner_up_plate_states": [("UT", 1, 3), (None, 1, 4)],
    "top_color_per_make": [
        ("ALPHA", "RED", 2),
        ("BETA", "BLUE", 1),
        ("BETA", None, 1),
        (None, None, 1),
    ],
    "largest_crashes": [(1, 2), (2, 2), (3, 1), (None, 1)],
    "commonest_contributing_factor": [("NONE", 3)],
    "speeding_charge_wordings": [("SPEEDING", 2), ("TOP SPEED", 1)],
}
LOOKUP_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == lookups.__name__
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_parquet_tables(tmp_path_factory.mktemp("lookups"), FEEDS)


@pytest.mark.parametrize("name", LOOKUP_QUERY_NAMES)
def test_lookup_returns_expected_rows(spark, data_dir, name):
    assert_rows(getattr(lookups, name)(spark, data_dir), EXPECTED_RESULTS[name])


def test_top_k_breaks_ties_by_label_with_nulls_last(spark, data_dir):
    assert_rows(lookups.largest_crashes(spark, data_dir, k=3), [(1, 2), (2, 2), (3, 1)])
    blue_makes_df = lookups.makes_in_common_colors(spark, data_dir, n_colors=1)
    assert_rows(blue_makes_df, [("ALPHA", 1), ("BETA", 1)])
