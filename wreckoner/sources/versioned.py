"""Versioned Parquet tables, with each write stored in a numbered directory.

Each version is a regular Spark write to a new directory, committed by adding a marker file. If a
job fails midway, the previous state remains readable and a retry overwrites the same directory.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.operators.frames import empty_frame, union_by_name
from wreckoner.operators.ranking import max_row_per_key
from wreckoner.sources import files

# Commit markers for a full snapshot and for a delta, which holds only changed rows.
_FULL, _CHANGES = "_FULL", "_CHANGES"
_MARKERS = f"v[0-9]*/{{{_FULL},{_CHANGES}}}"
_COMPACTED = "-compacted"

# Compact a table once a read has to merge more versions than this.
MAX_PENDING_CHANGES = 32

# Ranges of about a million consecutive crash IDs are assigned to at most 1,024 partitions.
_RANGE = "crash_range"
_RANGE_OF_CRASH = "pmod(shiftright(coalesce(crash_id, 0), 20), 1024)"


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedTable:
    """A merge-on-read table made up of its latest full snapshot and subsequent deltas.

    With a ``key``, delta rows replace earlier rows with the same key, using null-safe equality.
    Without one, deltas are append-only.

    With ``by_crash``, each version is partitioned by ``crash_id`` range. IDs are sequential and
    most reports arrive within days of the crash, so a delivery touches only a few partitions.

    Writes accept a version number so that a stream can pass its batch ID. A replayed batch then
    overwrites its previous attempt instead of duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        by_crash: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.by_crash = by_crash

    def versions(self, before: int | None = None) -> list[Version]:
        """List the committed versions in order, limited to those below ``before`` if given."""
        committed = []
        for marker in files.glob(self.spark, files.join(self.path, _MARKERS)):
            version_dir, _, kind = marker.rpartition("/")
            number = version_dir.rpartition("/v")[2].partition("-")[0]
            committed.append(Version(int(number), kind, version_dir))
        return sorted(
            version
            for version in committed
            if before is None or version.number < before
        )

    def next_version(self) -> int:
        return max((version.number for version in self.versions()), default=-1) + 1

    def superseded(self) -> list[str]:
        """List version directories not needed to read the current state or retry the last write.

        The table never deletes them itself; pass them to the storage retention job.
        """
        earlier = self.versions()[:-1]
        return [
            version.path
            for version in earlier[: -len(_active_versions(earlier)) or None]
        ]

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state before a given version.

        If ``near`` is given, a ``by_crash`` table scans only the partitions for those crash IDs.
        """
        active = self._needed(before)
        if not active:
            return empty_frame(self.spark, self.schema)
        ranges = None
        if self.by_crash and near is not None:
            ranges = [
                row[0] for row in near.selectExpr(_RANGE_OF_CRASH).distinct().collect()
            ]
        if len(active) == 1 or not self.key:
            return self._scan(active, ranges)
        return self._overlay(
            self._scan(active[:1], ranges), self._newest_rows(active[1:], ranges)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``rows`` as a full snapshot and return a scan of the written data."""
        return self._write(rows, _FULL, version)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` to a table without a key and return a scan of the written data."""
        return self._write(rows, _CHANGES, version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Other rows are not rewritten."""
        self.compact(before=version)
        self._write(rows, _CHANGES, version)

    def compact(
        self,
        before: int | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact a long chain of deltas into a full snapshot to keep reads fast.

        ``reduce`` may merge rows, provided that results stay the same for the table's readers.
        """
        active = self._needed(before)
        if len(active) > MAX_PENDING_CHANGES:
            df = self.read(before)
            self._store(
                reduce(df) if reduce else df, _FULL, active[-1].number, _COMPACTED
            )

    def _needed(self, before: int | None) -> list[Version]:
        """Return the versions needed to read the current state or the state before a version.

        Given ``before``, version paths are probed in descending order, so a stream does not slow
        down as history grows. The directory is listed only if the lookback finds no full snapshot.
        """
        active = []
        for number in reversed(range(before or 0)[-MAX_PENDING_CHANGES - 1 :]):
            variants = (_FULL, _COMPACTED), (_FULL, ""), (_CHANGES, "")
            candidates = (self._version(number, *variant) for variant in variants)
            committed = [
                v
                for v in candidates
                if files.exists(self.spark, files.join(v.path, v.kind))
            ]
            active = committed[:1] + active
            if number == 0 or (active and active[0].kind == _FULL):
                return active
        return _active_versions(self.versions(before))

    def _version(self, number: int, kind: str, suffix: str) -> Version:
        return Version(number, kind, files.join(self.path, f"v{number:08d}{suffix}"))

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> DataFrame:
        if number == 0 and self.next_version() > 1:
            raise ValueError(f"{self.path} is past version 0; was a checkpoint lost?")
        return self._store(
            rows, kind, self.next_version() if number is None else number
        )

    def _store(
        self, rows: DataFrame, kind: str, number: int, suffix: str = ""
    ) -> DataFrame:
        version = self._version(number, kind, suffix)
        writer = rows.write
        if self.by_crash:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rebalanced_df = rows.withColumn(_RANGE, F.expr(_RANGE_OF_CRASH)).hint(
                "rebalance", _RANGE
            )
            writer = rebalanced_df.write.partitionBy(_RANGE).option(
                "partitionOverwriteMode", "static"
            )
        writer.parquet(version.path, mode="overwrite")
        files.write_line(self.spark, files.join(version.path, kind), "")
        return self._scan([version])

    def _scan(
        self, versions: list[Version], ranges: list[int] | None = None
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if ranges is not None:
            pattern = f"{_RANGE}={{{','.join(map(str, ranges))}}}"
            paths = [
                p
                for path in paths
                for p in files.glob(self.spark, files.join(path, pattern))
            ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_rows(
        self, versions: list[Version], ranges: list[int] | None
    ) -> DataFrame:
        if len(versions) == 1:
            return self._scan(versions, ranges)
        scans = (
            self._scan([v], ranges).withColumn("_version", F.lit(v.number))
            for v in versions
        )
        return max_row_per_key(union_by_name(scans), self.key, ["_version"]).drop(
            "_version"
        )

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
        )
        unchanged_df = rows.alias("old").join(
            changes.alias("new"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(changes)


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the :meth:`VersionedTable.superseded` paths for all tables of a stream or stored job."""
    patterns = (files.join(folder, *["*"] * depth, _MARKERS) for depth in range(3))
    tables = {
        marker.rsplit("/", 2)[0]
        for pattern in patterns
        for marker in files.glob(spark, pattern)
    }
    return sorted(
        p for path in tables for p in VersionedTable(spark, path, "").superseded()
    )


def _active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and all subsequent versions."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.kind == _FULL
    ]
    return versions[max(snapshot_indices, default=0) :]
