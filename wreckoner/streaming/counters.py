"""Streaming counts and threshold alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.analyses.standard import CrashesWithMaleDeaths, TopAlcoholZipCodes
from wreckoner.functions import predicates as P
from wreckoner.operators.matching import fold, semi_join_all
from wreckoner.operators.ranking import max_row_per_key, filter_upserts
from wreckoner.operators.sequences import with_row_number
from wreckoner.schema import PERSON_KEY, PERSONS, UNITS
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.versioned import VersionedTable
from wreckoner.streaming.job import StreamJob


class MaleDeathAlerts(StreamJob):
    """Maintain one alert per crash, starting in the batch where its male deaths exceed two."""

    name = "male-death-alerts"
    rule = CrashesWithMaleDeaths()

    @property
    def _alerts(self) -> VersionedTable:
        schema = "crash_id bigint, n_deaths bigint, n_rows bigint"
        return self._table("alerts", schema, key=("crash_id",))

    def _writer(self) -> DataStreamWriter:
        crashes = (
            self._stream(PERSONS)
            .where(P.has_gender(self.rule.gender) & P.is_killed())
            .groupBy("crash_id")
            .agg(
                F.expr("sum(death_cnt) AS n_deaths"),
                F.expr("count(*) AS n_rows"),
                F.expr("sum(greatest(death_cnt, 0)) AS most_ever"),
            )
        )
        # A negative correction can retract an alert, so track any crash that could have alerted.
        tracked = crashes.where(f"most_ever > {self.rule.more_than}").drop("most_ever")
        return tracked.writeStream.outputMode("update").foreachBatch(
            self._alerts.upsert
        )

    def result(self) -> DataFrame:
        return self._alerts.read().where(f"n_deaths > {self.rule.more_than}")


class DailyUnitCounts(StreamJob):
    """Count vehicles, two-wheelers and hit-and-runs per crash date, with late rows kept separate.

    Lateness is computed from ``received_ts`` and ``crash_ts`` rather than from a watermark. No rows
    are dropped, processing order does not matter, and the state is one row per date.
    """

    name = "daily-unit-counts"
    late_after_days = 30

    @property
    def _days(self) -> VersionedTable:
        counts = (
            "n_units bigint, n_two_wheelers bigint, n_hit_and_run bigint, n_late bigint"
        )
        return self._table("days", f"crash_date date, {counts}")

    def _writer(self) -> DataStreamWriter:
        is_late = F.expr(
            f"(received_ts - crash_ts > INTERVAL {self.late_after_days} DAYS) IS TRUE"
        )
        daily_counts = (
            self._stream(UNITS)
            .groupBy(F.expr("date(crash_ts) AS crash_date"))
            .agg(
                F.count_if(~is_late).alias("n_units"),
                F.count_if(~is_late & P.is_two_wheeler()).alias("n_two_wheelers"),
                F.count_if(~is_late & P.is_hit_and_run()).alias("n_hit_and_run"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        return daily_counts.writeStream.outputMode("complete").foreachBatch(
            self._days.replace
        )

    def result(self) -> DataFrame:
        return self._days.read()


class AlcoholZipRanking(StreamJob):
    """Rank all ZIP codes by their number of alcohol-positive person-car pairs as results arrive.

    Vehicles are a static table, which must be loaded once with :meth:`use_vehicles`.
    """

    name = "alcohol-zip-ranking"
    rule = TopAlcoholZipCodes()

    @property
    def _cars(self) -> VersionedTable:
        return self._table("cars", "crash_id bigint, n bigint", by_crash=True)

    @property
    def _counts(self) -> VersionedTable:
        return self._table("counts", "label string, n bigint")

    def use_vehicles(self, units: DataFrame) -> None:
        """Store the car count per crash so that batches do not need to scan the vehicle table."""
        self._cars.replace(fold(self._select("cars", Catalog.of(units=units))))

    def _writer(self) -> DataStreamWriter:
        if not self._cars.versions():
            raise ValueError(
                f"{self.name} needs its vehicle table before the first start"
            )
        positives = self._select("positives", Catalog(self._stream))
        return positives.writeStream.foreachBatch(self._take_in)

    def _select(self, name: str, tables: Catalog) -> DataFrame:
        return self.rule.selections(tables)[name].rows(tables)

    def _take_in(self, positives: DataFrame, batch_id: int) -> None:
        # Car counts are pre-aggregated, so a small batch can be joined to them without a shuffle.
        cars = self._cars.read(near=positives).withColumnRenamed("n", "n_cars")
        deltas = (
            fold(positives)
            .join(cars, "crash_id")
            .selectExpr("label", "n * n_cars AS n")
        )
        self._counts.replace(
            fold(self._counts.read(before=batch_id).union(deltas)), batch_id
        )

    def result(self) -> DataFrame:
        return with_row_number(
            self._counts.read().toDF("zip", "n_pairs"), "zip", "n_pairs"
        )


class CurrentInjuryCounts(StreamJob):
    """Count people by licence state and severity, using the latest record for each person.

    A supplement moves a person between groups, while stale out-of-order records are ignored. Only
    the people in the batch are compared, and their changes are applied to the counts as deltas.
    """

    name = "current-injury-counts"

    _PERSON = "crash_id bigint, unit_nbr int, prsn_nbr int"
    _REPORT = "received_ts timestamp_ntz, severity string, state string"

    @property
    def _counts(self) -> VersionedTable:
        return self._table("counts", "state string, severity string, n bigint")

    def _writer(self) -> DataStreamWriter:
        labels = ("prsn_injry_sev_id AS severity", "drvr_lic_state_id AS state")
        reports = self._stream(PERSONS).selectExpr(*PERSON_KEY, "received_ts", *labels)
        return reports.dropna(subset=PERSON_KEY).writeStream.foreachBatch(self._take_in)

    def _take_in(self, reports: DataFrame, batch_id: int) -> None:
        schema = f"{self._PERSON}, {self._REPORT}, replaced struct<{self._REPORT}>"
        changelog = self._table("moves", schema, by_crash=True)
        changelog.compact(before=batch_id, reduce=_latest_per_person)
        candidates = changelog.read(before=batch_id, near=reports).drop("replaced")
        existing = semi_join_all(candidates, PERSON_KEY, reports)
        upserts = filter_upserts(
            _latest_per_person(reports),
            _latest_per_person(existing),
            PERSON_KEY,
            ["received_ts"],
        )
        changes = changelog.append(upserts, batch_id)

        increments = changes.selectExpr("state", "severity", "1 AS n")
        decrements = changes.where("replaced IS NOT NULL")
        decrements = decrements.selectExpr(
            "replaced.state", "replaced.severity", "-1 AS n"
        )
        counts = fold(
            self._counts.read(before=batch_id).union(increments).union(decrements)
        )
        self._counts.replace(counts.where("n > 0"), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read().withColumnRenamed("n", "n_persons")


def _latest_per_person(reports: DataFrame) -> DataFrame:
    return max_row_per_key(reports, PERSON_KEY, ["received_ts"])
