"""Derived crash summary table: one row per crash, with its date, counts and condition flags.

Distinct vehicles and people are counted with bitmaps. A crash's unit and person numbers are
bucketed into 8x8 *blocks*, so one 64-bit word records which members of a block have been seen.
Almost every crash fits in one block, so its rows are partially aggregated before the shuffle. A
skewed catch-all crash ID spans many blocks and is therefore distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.matching import semi_join_all
from wreckoner.sources import files
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.versioned import VersionedTable

MEMBERS = ("units", "persons", "killed")
FLAGS = ("hit_and_run", "two_wheeler", "alcohol", "speeding", "property_damage")

_BLOCK = ["crash_id", "unit_block", "person_block"]
_FLAG_COLUMNS = ", ".join(f"{name} boolean" for name in FLAGS)
_SUMMARY_SCHEMA = f"""
    crash_id bigint, crash_date date, n_units bigint, n_persons bigint, n_killed bigint,
    {_FLAG_COLUMNS}"""
_BLOCK_SCHEMA = f"""
    crash_id bigint, unit_block int, person_block int, crash_date date,
    units bigint, persons bigint, killed bigint, {_FLAG_COLUMNS}"""


def summarize_crashes(tables: Catalog) -> DataFrame:
    """Return one summary row per crash ID in the vehicle, person, charge and damage tables.

    The date comes from the earliest crash timestamp. Counts are of distinct vehicles and people,
    and a flag is true if any row of the crash qualifies, so duplicates do not affect the result.
    """
    return _merge_summaries(_summarize_blocks(_blocks(tables)))


def _blocks(tables: Catalog) -> DataFrame:
    """Aggregate the date, flags and bitmaps per block. Null unit or person numbers set no bit."""
    common_cols = [
        "crash_id",
        "date(crash_ts) AS crash_date",
        "unit_nbr >> 3 AS unit_block",
    ]
    units = tables.units.withColumns(
        {"hit_and_run": P.is_hit_and_run(), "two_wheeler": P.is_two_wheeler()}
    ).selectExpr(
        *common_cols, "1L << (unit_nbr & 7) AS units", "hit_and_run", "two_wheeler"
    )

    mask = "1L << ((unit_nbr & 7) * 8 + (prsn_nbr & 7))"
    persons = tables.persons.withColumns(
        {
            "alcohol": P.is_alcohol_positive(),
            "killed": F.when(P.is_killed(), F.expr(mask)),
        }
    ).selectExpr(
        *common_cols,
        "prsn_nbr >> 3 AS person_block",
        f"{mask} AS persons",
        "killed",
        "alcohol",
    )

    charges = tables.charges.select("crash_id", P.is_speeding().alias("speeding"))
    damages = tables.damages.selectExpr("crash_id", "true AS property_damage")
    return (
        union_by_name([units, persons, charges, damages])
        .where("crash_id IS NOT NULL")
        .fillna(0, ["unit_block", "person_block", *MEMBERS])
        .groupBy(*_BLOCK)
        .agg(*_merged(*(f"bit_or({name}) AS {name}" for name in MEMBERS)))
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    counts = (f"bigint(bit_count({name})) AS n_{name}" for name in MEMBERS)
    return blocks.selectExpr("crash_id", "crash_date", *counts, *FLAGS)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries by crash ID. They must count disjoint sets of members."""
    return summaries.groupBy("crash_id").agg(
        *_merged(*(f"sum(n_{m}) AS n_{m}" for m in MEMBERS))
    )


def _merged(*member_aggs: str) -> list[Column]:
    flag_aggs = (f"coalesce(bool_or({name}), false) AS {name}" for name in FLAGS)
    return [
        F.expr(sql)
        for sql in ("min(crash_date) AS crash_date", *member_aggs, *flag_aggs)
    ]


class CrashTable:
    """The stored crash summary table, with bitmaps of the vehicles and people already counted.

    Deliveries are merged incrementally: unseen vehicles and people are added to the counts, and
    dates and flags are combined with the stored values. Earlier raw reports are never reread, even
    for affected crashes, and only the rows of affected crashes are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._crashes = VersionedTable(
            spark,
            files.join(path, "crashes"),
            _SUMMARY_SCHEMA,
            key=["crash_id"],
            by_crash=True,
        )
        self._blocks = VersionedTable(
            spark, files.join(path, "blocks"), _BLOCK_SCHEMA, by_crash=True
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._crashes.read(before=None if version is None else version + 1)

    def rebuild(self, tables: Catalog) -> int:
        """Overwrite the table with the summary of ``tables`` and return the new version."""
        version = self._crashes.next_version()
        blocks = self._blocks.replace(_blocks(tables), version)
        self._crashes.replace(_merge_summaries(_summarize_blocks(blocks)), version)
        return version

    def merge(self, delivery: Catalog) -> int:
        """Merge new and late-arriving rows idempotently and return the new version.

        The crash table is written last, and blocks are only read up to its version. An interrupted
        merge therefore has no visible effect, and the next merge overwrites its partial output.
        """
        version = self._crashes.next_version()
        self._blocks.compact(before=version)
        incoming = _blocks(delivery)
        seen = (
            self._blocks.read(before=version, near=incoming)
            .join(incoming, _BLOCK, "left_semi")
            .groupBy(*_BLOCK)
            .agg(*(F.expr(f"bit_or({name}) AS seen_{name}") for name in MEMBERS))
        )
        unseen = incoming.join(seen, _BLOCK, "left").selectExpr(
            *_BLOCK,
            "crash_date",
            *(f"{m} & ~nvl(seen_{m}, 0) AS {m}" for m in MEMBERS),
            *FLAGS,
        )
        deltas = _summarize_blocks(self._blocks.append(unseen, version))
        affected = semi_join_all(self._crashes.read(near=deltas), ["crash_id"], deltas)
        self._crashes.upsert(_merge_summaries(affected.unionByName(deltas)), version)
        return version

    def changes_since(self, version: int) -> DataFrame:
        """Return all rows with a ``status`` of inserted, updated or unchanged since ``version``."""
        values = f"struct(crash_date, n_units, n_persons, n_killed, {', '.join(FLAGS)})"
        status = f"""
            CASE
                WHEN earlier IS NULL THEN 'inserted'
                WHEN earlier = {values} THEN 'unchanged'
                ELSE 'updated'
            END"""
        baseline = self.read(version).selectExpr("crash_id", f"{values} AS earlier")
        joined = self.read().join(baseline, "crash_id", "left")
        return joined.withColumn("status", F.expr(status)).drop("earlier")
