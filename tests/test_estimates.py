"""Test that each estimate is within its documented error bound of the exact result."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, collect_rows
from wreckoner.estimates import queries
from wreckoner.estimates.distinct import MonthlyVehicleSketches
from wreckoner.estimates.frequent import estimate_frequent_items
from wreckoner.sources.catalog import open_folder


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir) -> str:
    data_dirs = {
        "sample": str(data_root / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def columns(data_dir: str, table: str, *names: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(names))
    )


def is_vin(text: str | None) -> bool:
    return bool(text and re.fullmatch("[A-Z0-9]{17}", text))


def is_within_tolerance(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= (max(2, rel_tol * exact) if exact else 0)


def test_crashes_and_vehicles_by_make(spark, data_dir):
    rows_by_make = defaultdict(list)
    for make, *values in columns(
        data_dir, "crash_units", "veh_make_id", "crash_id", "vin"
    ):
        rows_by_make[make].append(values)

    result = collect_rows(queries.approx_crashes_by_make(spark, data_dir))
    assert {make: n for make, n, _, _ in result} == {
        make: len(r) for make, r in rows_by_make.items()
    }
    for make, _, n_crashes, n_vehicles in result:
        assert is_within_tolerance(
            n_crashes,
            len({crash_id for crash_id, _ in rows_by_make[make]} - {None}),
            0.03,
        )
        assert is_within_tolerance(
            n_vehicles, len({vin for _, vin in rows_by_make[make] if is_vin(vin)}), 0.03
        )


def test_rolling_vehicle_counts(spark, data_dir):
    vins_by_month = defaultdict(list)
    for crash_ts, vin in columns(data_dir, "crash_units", "crash_ts", "vin"):
        if crash_ts and is_vin(vin):
            vins_by_month[crash_ts.year * 12 + crash_ts.month].append(vin)

    result = collect_rows(queries.approx_rolling_vehicle_counts(spark, data_dir))
    assert len(result) == len(vins_by_month)
    for month_start, n_rows, monthly_count, rolling_count in result:
        month = month_start.year * 12 + month_start.month
        assert month_start.day == 1 and n_rows == len(vins_by_month[month])
        assert is_within_tolerance(monthly_count, len(set(vins_by_month[month])), 0.03)
        assert is_within_tolerance(
            rolling_count,
            len({vin for lag in range(12) for vin in vins_by_month[month - lag]}),
            0.03,
        )


def test_incremental_sketch_updates_are_idempotent_and_match_batch(
    spark, tmp_path, messy_dir
):
    units = open_folder(spark, messy_dir).units
    sketches = MonthlyVehicleSketches(spark, str(tmp_path))
    sketches.add(units.where("day(received_ts) < 15"), "early")
    for _ in range(2):
        sketches.add(units.where("day(received_ts) >= 15"), "late")
    batch_df = queries.approx_rolling_vehicle_counts(spark, messy_dir)
    assert_rows(sketches.rolling_counts(), collect_rows(batch_df))


def test_reporting_delays(spark, data_dir):
    delays = defaultdict(list)
    for table in ("crash_persons", "crash_units"):
        for crash_ts, received_ts in columns(
            data_dir, table, "crash_ts", "received_ts"
        ):
            if crash_ts:
                delay_seconds = (received_ts - crash_ts) // timedelta(seconds=1)
                delays[table, crash_ts.date().replace(day=1)].append(delay_seconds)

    result = collect_rows(queries.approx_reporting_delay(spark, data_dir))
    assert len(result) == len(delays)
    for table, month, n, *quantiles in result:
        sorted_delays = sorted(delays[table, month])
        assert n == len(sorted_delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, delay in enumerate(sorted_delays, 1) if delay == value
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.002 * n + 1


def assert_frequency_estimates(result, exact_counts: Counter) -> None:
    estimates = dict(collect_rows(result))
    total = exact_counts.total()
    assert {item for item, n in exact_counts.items() if n >= 0.01 * total} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.005 * total
        assert abs(estimate - exact_counts[item]) <= 0.002 * total


def test_frequent_charges(spark, data_dir):
    texts = (
        (text or "").strip(" ")
        for text, in columns(data_dir, "crash_charges", "charge")
    )
    exact_counts = Counter(text.upper() for text in texts if text)
    assert_frequency_estimates(
        queries.approx_frequent_charges(spark, data_dir), exact_counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 100 = 0 THEN ' just in' WHEN id % 201 = 1 THEN 'out' ELSE 'w' || id END"
    df = spark.range(400_000, numPartitions=9).selectExpr(f"{text_expr} AS text")
    exact_counts = Counter(text.strip().upper() for text, in collect_rows(df))
    assert_frequency_estimates(estimate_frequent_items(df, "text"), exact_counts)
