"""Test diagnostics and yearly breakdowns of the standard analyses against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_rows, create_catalog, create_crash_df, make_row_dicts
from wreckoner.analyses import diagnostics, standard
from wreckoner.analyses.yearly import run_analyses_by_year
from wreckoner.schema import UNITS

FULL_LICENSE = "DRIVER LICENSE"
VEHICLE_COLUMNS = "crash_id unit_nbr veh_body_styl_id veh_lic_state_id veh_color_id"


def test_predicates_match_exactly_and_exclude_nulls(spark):
    units = make_row_dicts(
        "veh_body_styl_id veh_hnr_fl fin_resp_type_id veh_dmag_scl_1_id veh_dmag_scl_2_id",
        [
            *[("VAN", "Y", "SELF INSURANCE", "DAMAGED 5", "DAMAGED 7 HIGHEST")] * 2,
            ("PATROL MOTORCYCLE", "y", "INSURANCE BINDER", "DAMAGED 6", "DAMAGED 4"),
            (" VAN", None, None, "DAMAGED 6", None),
        ],
    )
    persons = make_row_dicts(
        "prsn_type_id drvr_lic_type_id drvr_lic_cls_id prsn_injry_sev_id prsn_alc_rslt_id",
        [
            ("DRIVER", FULL_LICENSE, "NA", "KILLED", "Positive"),
            ("DRIVER OF MOTORCYCLE TYPE VEHICLE", FULL_LICENSE, None, "NA", "POSITIVE"),
            ("PASSENGER", FULL_LICENSE, "UNKNOWN", None, None),
        ],
    )
    counts = diagnostics.count_predicate_matches(
        create_catalog(spark, {"units": units, "persons": persons})
    )
    assert_rows(
        counts,
        [
            ("is_car", "crash_units", 4, 2),
            ("is_two_wheeler", "crash_units", 4, 1),
            ("is_hit_and_run", "crash_units", 4, 2),
            ("is_insured", "crash_units", 4, 2),
            ("is_badly_damaged", "crash_units", 4, 2),
            ("is_any_driver", "crash_persons", 3, 2),
            ("is_licensed", "crash_persons", 3, 1),
            ("is_killed", "crash_persons", 3, 1),
            ("is_hurt", "crash_persons", 3, 2),
            ("is_alcohol_positive", "crash_persons", 3, 1),
            ("is_speeding", "crash_charges", 0, 0),
        ],
    )


def test_state_and_color_ranks_use_only_identified_cars_and_include_null_color(spark):
    rows = [
        (1, 1, "VAN", None, None),
        (1, 2, "VAN", None, None),
        (2, 1, "VAN", "TX", "RED"),
        (3, 1, "VAN", "UT", "TAN"),
        (4, 1, "BUS", "TX", "RED"),
        (4, 2, "BUS", "TX", None),
        (None, 1, "VAN", "TX", "RED"),
        *[(None, 2, "VAN", "UT", "TAN"), (5, 1, "BUS", "UT", "TAN")] * 3,
    ]
    units = create_crash_df(spark, UNITS, make_row_dicts(VEHICLE_COLUMNS, rows))
    common_vehicles = diagnostics.filter_common_vehicles(
        units, standard.TopSpeedingMakes(n_states=1, n_colors=2)
    )
    assert_rows(
        common_vehicles, [(crash_id, 1, "TX", "RED", 1, 2) for crash_id in (2, 4, None)]
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_condition_overlap_counts_each_crash_once_despite_duplicates(spark, copies):
    vehicles = [
        (1, 1, "VAN", "TX", "RED"),
        (1, 2, "BUS", "UT", "RED"),
        (2, 1, "BUS", "UT", "RED"),
    ]
    license_classes = [
        (1, "CLASS C"),
        (2, "UNLICENSED"),
        (3, "CLASS C"),
        (None, "CLASS C"),
    ]
    charges = [(1, "speeding"), (4, "SPEED"), (5, "PARKING"), (6, None)]
    feeds = {
        "units": make_row_dicts(
            VEHICLE_COLUMNS, [*vehicles, (None, 1, "VAN", "TX", "RED")]
        ),
        "persons": make_row_dicts(
            "crash_id drvr_lic_cls_id",
            license_classes * copies,
            drvr_lic_type_id=FULL_LICENSE,
        ),
        "charges": make_row_dicts("crash_id charge", charges * copies),
    }
    assert_rows(
        diagnostics.compute_speeding_condition_overlap(create_catalog(spark, feeds)),
        [
            (True, True, True, 1, 2),
            (False, False, False, 3, 1),
            (False, False, True, 1, 0),
            (False, True, False, 1, 0),
        ],
    )


def test_null_drop_loss_reports_column_with_most_nulls_and_keeps_empty_strings(spark):
    values_by_type = {
        "bigint": 1,
        "int": 1,
        "string": "",
        "timestamp_ntz": datetime(2022, 1, 1),
    }
    complete_row = {name: values_by_type[dtype] for name, dtype in UNITS.types.items()}

    def build_unit(make: str | None, *null_columns: str) -> dict:
        return complete_row | {"veh_make_id": make} | dict.fromkeys(null_columns)

    rows = [
        build_unit("A"),
        build_unit("A", "vin"),
        build_unit("A", "vin", "crash_id"),
        build_unit("A"),
    ]
    rows += [build_unit("B", "vin", "unit_nbr"), build_unit("C"), build_unit(None)]
    assert_rows(
        diagnostics.compute_null_drop_loss(create_crash_df(spark, UNITS, rows)),
        [
            ("A", 4, 2, 0.5, "vin"),
            ("B", 1, 0, 1.0, "unit_nbr"),
            ("C", 1, 1, 0.0, None),
            (None, 1, 0, 1.0, "veh_make_id"),
        ],
    )


def test_join_fans_out_per_crash_and_unit_matches_require_unit_number(spark):
    persons = [(1, 1), (1, 1), (1, 2), (2, None), (2, 1), (2, 9), (3, 1), (None, 1)]
    units = [(1, 1), (1, 2), (2, None), (2, 1), (4, 1), (4, 1), (None, 1)]
    join_keys = {"persons": persons, "units": units}
    catalog = create_catalog(
        spark,
        {
            feed: make_row_dicts("crash_id unit_nbr", join_keys[feed])
            for feed in join_keys
        },
    )
    assert_rows(
        diagnostics.compute_join_fanout(catalog.persons, catalog.units),
        [(3, 2, 2, 12, 4), (1, 0, 1, 0, 0), (0, 2, 1, 0, 0)],
    )


def test_assigns_crashes_to_earliest_year_and_ranks_within_year(spark, either_route):
    dec_2021 = datetime(2021, 12, 31, 23, 59)
    apr_2022 = datetime(2022, 4, 1)
    jan_2023 = datetime(2023, 1, 1)
    feeds = {
        "units": make_row_dicts(
            "crash_id veh_body_styl_id veh_make_id veh_color_id crash_ts",
            [
                (1, "VAN", "ALPHA", "RED", apr_2022),
                (1, "MOTORCYCLE", "BETA", "RED", None),
                *[(2, "VAN", "GAMMA", "TAN", apr_2022)] * 3,
                (3, "VAN", "DELTA", "RED", apr_2022),
                (4, "MOTORCYCLE", "BETA", "RED", None),
                (None, "MOTORCYCLE", "BETA", "RED", jan_2023),
            ],
            veh_lic_state_id="TX",
        ),
        "persons": make_row_dicts(
            "crash_id crash_ts",
            [(1, dec_2021), (2, jan_2023), (3, None)],
            drvr_lic_type_id=FULL_LICENSE,
            drvr_lic_cls_id="CLASS C",
        ),
        "charges": make_row_dicts("crash_id", [(1,), (2,), (3,)], charge="SPEEDING"),
    }
    analyses = standard.TwoWheelerCount(), standard.TopSpeedingMakes(n_colors=1)
    assert_rows(
        run_analyses_by_year(create_catalog(spark, feeds), analyses),
        [
            (2021, "two_wheeler_count", None, None, 1),
            (2022, "two_wheeler_count", None, None, 0),
            (2021, "top_speeding_makes", "ALPHA", None, 1),
            (2021, "top_speeding_makes", "BETA", None, 1),
            (2022, "top_speeding_makes", "GAMMA", None, 3),
        ],
    )
