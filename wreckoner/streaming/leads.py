"""Streaming join that generates leads for hit-and-run investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.functions import predicates as P
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys, salted_join
from wreckoner.schema import PERSONS, UNITS
from wreckoner.sources.versioned import VersionedTable
from wreckoner.streaming.job import StreamJob

_MATCH_SCHEMA = "crash_id bigint, unit_nbr int, driver_unit_nbr int, driver_prsn_nbr int, own_driver boolean"
_REPORT_SCHEMA = "crash_id bigint, unit_nbr int, prsn_nbr int, received_ts timestamp_ntz, is_driver boolean"


class HitAndRunMatches(StreamJob):
    """Join hit-and-run vehicles to the licensed drivers reported for the same crash.

    Two rows match if they were received at most 30 days apart, in either order. Each batch is
    stored by crash ID and joined to the stored rows of the affected crashes. There is no
    watermark, so deliveries can arrive out of order and late rows are never dropped. Hot keys are
    detected separately for each batch.
    """

    name = "hit-and-run-matches"
    within_hours = 30 * 24

    @property
    def _matches(self) -> VersionedTable:
        return self._table("matches", _MATCH_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        vehicles = self._stream(UNITS).where(P.is_hit_and_run())
        drivers = self._stream(PERSONS).where(P.is_any_driver() & P.is_licensed())
        reports = union_by_name(
            [
                drivers.selectExpr(*PERSONS.key, "received_ts", "true AS is_driver"),
                vehicles.selectExpr(*UNITS.key, "received_ts", "false AS is_driver"),
            ]
        )
        return reports.where("crash_id IS NOT NULL").writeStream.foreachBatch(
            self._take_in
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        report_table = self._table("reports", _REPORT_SCHEMA, by_crash=True)
        report_table.compact(before=batch_id)
        incoming = report_table.append(batch, batch_id)
        existing = report_table.read(before=batch_id, near=incoming)
        combined = existing.union(incoming)
        hot_vehicle_keys = HotKeys.find(_select_vehicles(combined), ["crash_id"])
        hot_driver_keys = HotKeys.find(_select_drivers(combined), ["crash_id"])

        def join_drivers(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
            """Join on crash ID, salting the skewed side and replicating the other per hot key."""
            regular_pairs = salted_join(
                drivers, vehicles.where(~hot_vehicle_keys.condition), hot_driver_keys
            )
            skewed_inputs = vehicles.where(hot_vehicle_keys.condition), drivers.where(
                hot_vehicle_keys.condition
            )
            return regular_pairs.unionByName(
                salted_join(*skewed_inputs, hot_vehicle_keys)
            )

        candidates = union_by_name(
            [
                join_drivers(_select_vehicles(incoming), _select_drivers(combined)),
                join_drivers(_select_vehicles(existing), _select_drivers(incoming)),
            ]
        )
        in_window = F.expr(
            f"abs(received_ts - driver_ts) <= INTERVAL {self.within_hours} HOURS"
        )
        matches = candidates.where(in_window).selectExpr(
            "crash_id",
            "unit_nbr",
            "driver_unit_nbr",
            "driver_prsn_nbr",
            "(unit_nbr = driver_unit_nbr) IS TRUE AS own_driver",
        )
        self._matches.append(matches, batch_id)


def _select_vehicles(reports: DataFrame) -> DataFrame:
    return reports.where("NOT is_driver").select("crash_id", "unit_nbr", "received_ts")


def _select_drivers(reports: DataFrame) -> DataFrame:
    return reports.where("is_driver").selectExpr(
        "crash_id",
        "unit_nbr driver_unit_nbr",
        "prsn_nbr driver_prsn_nbr",
        "received_ts driver_ts",
    )
