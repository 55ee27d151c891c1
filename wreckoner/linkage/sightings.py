"""Chronological crash history per vehicle and detection of duplicate filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.fields import has_valid_vin
from wreckoner.operators.graphs import connected_components
from wreckoner.operators.sequences import OrderedScan
from wreckoner.operators.skew import HotKeys, with_group_aggregates

_TIME_ORDER_COLUMNS = ["time", "crash_id"]


def _get_vehicle_crashes(units: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return one row per vehicle and crash with its earliest ``time``, plus the hot VIN keys."""
    valid_units = units.where(has_valid_vin()).dropna(subset=["crash_id", "crash_ts"])
    vehicle_crashes = valid_units.groupBy("vin", "crash_id").agg(
        F.min("crash_ts").alias("time")
    )
    return vehicle_crashes, HotKeys.find(valid_units, ["vin"])


def build_repeat_crash_history(units: DataFrame, lookback_days: int = 365) -> DataFrame:
    """For vehicles with multiple crashes, number each crash and add the gap since the previous one.

    ``n_prior_year`` counts the vehicle's strictly earlier crashes within ``lookback_days``.
    """
    vehicle_crashes, hot_vins = _get_vehicle_crashes(units)
    lag_lead_scan = OrderedScan(
        _TIME_ORDER_COLUMNS,
        totals={"crash_no": "1"},
        previous={"time_before": "time"},
        following={"time_after": "time"},
    )
    numbered = lag_lead_scan.over_groups(vehicle_crashes, hot_vins)
    repeat_crashes = numbered.where("time_before IS NOT NULL OR time_after IS NOT NULL")

    # Emit +1 just after each crash's timestamp and -1 just after its lookback period ends. Unlike a
    # sliding window, a running sum of these deltas can be computed in slices.
    events = repeat_crashes.selectExpr(
        "vin",
        "crash_id",
        "int(crash_no) AS crash_no",
        "(time - time_before) DIV INTERVAL 1 MINUTE AS gap_minutes",
        f"""stack(3,
            time, false, 0,
            time, true, 1,
            time + INTERVAL {lookback_days} DAYS, true, -1
        ) AS (moment, just_after, step)""",
    )
    lookback_scan = OrderedScan(
        ["moment", "just_after", "crash_id"], totals={"n_prior_year": "step"}
    )
    with_counts = lookback_scan.over_groups(events, hot_vins).where("NOT just_after")
    return with_counts.select(
        "vin", "crash_id", "crash_no", "gap_minutes", "n_prior_year"
    )


def find_double_filed_groups(units: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Group the ids that refer to the same crash, using each group's lowest id as its master id.

    Two ids are linked when a vehicle appears in both at most ``max_minutes`` apart, and groups are
    the connected components. Linking each crash only to the vehicle's previous crash yields the
    same components as linking all pairs within the time limit.
    """
    vehicle_crashes, hot_vins = _get_vehicle_crashes(units)
    lag_scan = OrderedScan(
        _TIME_ORDER_COLUMNS, previous={"before": "struct(time, crash_id)"}
    )
    edges = (
        lag_scan.over_groups(vehicle_crashes, hot_vins)
        .where(f"time - before.time <= INTERVAL {max_minutes} MINUTES")
        .selectExpr("crash_id", "before.crash_id AS other_id")
    )
    groups = connected_components(edges).toDF("crash_id", "master_crash_id")
    hot_master_ids = HotKeys.find(groups, ["master_crash_id"])
    return with_group_aggregates(groups, hot_master_ids, group_size=F.count("*"))
