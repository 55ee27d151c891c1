"""Test vehicle linkage against hand-computed results. Duplicating every row must not change them."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows, create_crash_df
from wreckoner.linkage import networks, sightings
from wreckoner.schema import UNITS

# Synthetic VINs.
A, B, C, D, E = (letter * 17 for letter in "ABCDE")
INVALID_VINS = ("UNKNOWN", A.lower(), A[:16], A + "\n", None)

# 30 minutes before daylight saving time starts in the session time zone.
START_TIME = datetime(2022, 3, 13, 1, 30)
MINUTES_PER_YEAR = 365 * 24 * 60


@pytest.fixture(params=[1, 2], ids=["once", "repeated"])
def units(request, spark):
    """Return a units DataFrame factory taking (VIN, crash ID, minutes since ``START_TIME``) rows."""

    def make_row(
        vin: str | None, crash_id: int | None, minutes: float | None = None
    ) -> dict:
        crash_ts = None if minutes is None else START_TIME + timedelta(minutes=minutes)
        return {"vin": vin, "crash_id": crash_id, "crash_ts": crash_ts}

    return lambda rows: create_crash_df(
        spark, UNITS, [make_row(*values) for values in rows] * request.param
    )


def test_history_counts_strictly_earlier_crashes_within_one_year(units):
    rows = [
        (A, 5, 0),
        (A, 5, 500),
        (A, 2, 90.5),
        (A, 1, 90.5),
        (A, 3, MINUTES_PER_YEAR),
        (A, 4, MINUTES_PER_YEAR + 1),
    ]
    rows += [
        (A, None, 7),
        (A, 6),
        (B, 1, 0),
        *[(vin, n, 0) for vin in INVALID_VINS for n in (1, 2)],
    ]
    assert_rows(
        sightings.build_repeat_crash_history(units(rows)),
        [
            (A, 5, 1, None, 0),
            (A, 1, 2, 90, 1),
            (A, 2, 3, 0, 1),
            (A, 3, 4, MINUTES_PER_YEAR - 91, 3),
            (A, 4, 5, 1, 3),
        ],
    )


def test_filings_within_one_hour_are_grouped_transitively_across_vehicles(units):
    rows = [(A, 7, 0), (A, 3, 60), (B, 3, 60), (B, 9, 120), (B, 4, 181)]
    rows += [
        (C, 5, 0),
        (C, 5, 100),
        (C, 6, 101),
        *[(vin, n, 0) for vin in INVALID_VINS for n in (1, 2)],
    ]
    assert_rows(
        sightings.find_double_filed_groups(units(rows)),
        [(3, 3, 3), (7, 3, 3), (9, 3, 3)],
    )


def test_recurring_pairs_require_two_distinct_non_null_crash_ids(units):
    crashes = {
        4: [A, B, C],
        2: [B, A, *INVALID_VINS],
        6: [A, B, C, D, *INVALID_VINS],
        None: [A, D],
    }
    rows = [(vin, crash_id) for crash_id, vins in crashes.items() for vin in vins]
    assert_rows(
        networks.find_recurring_pairs(units(rows)),
        [(A, B, 3, 2), (A, C, 2, 4), (B, C, 2, 4)],
    )


def test_networks_link_transitively_and_ignore_invalid_vins(units):
    crashes = {
        1: [D, C],
        2: [C],
        3: [C, B, *INVALID_VINS],
        4: [A, *INVALID_VINS],
        5: [A],
        6: [E],
    }
    rows = [(vin, crash_id) for crash_id, vins in crashes.items() for vin in vins]
    assert_rows(
        networks.find_vehicle_networks(units([*rows, (A, None), (E, None)])),
        [(B, B, 3, 3), (C, B, 3, 3), (D, B, 3, 3), (A, A, 1, 2), (E, E, 1, 1)],
    )
