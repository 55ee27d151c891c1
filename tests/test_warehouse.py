"""Test crash sampling and warehouse tables with replayed, out-of-order and failed loads."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

from tests.messy_tables import generate_messy_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_catalog,
    create_crash_df,
    inject_read_failure,
    collect_rows,
)
from wreckoner.cli import main
from wreckoner.schema import PERSONS, TABLES, UNITS
from wreckoner.sources.catalog import open_folder
from wreckoner.sources.versioned import VersionedTable
from wreckoner.statements import load_statement
from wreckoner.warehouse.crashes import CrashTable, summarize_crashes
from wreckoner.warehouse.current import CurrentTable
from wreckoner.warehouse.history import injury_history
from wreckoner.warehouse.monthly import MonthlyTable
from wreckoner.warehouse.sampling import write_sample

FEEDS = generate_messy_feeds(1)


def create_batch_catalog(spark, batch_index: int):
    return create_catalog(
        spark, {feed: rows[batch_index::3] for feed, rows in FEEDS.items()}
    )


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_crash_merge_handles_failures_and_replays(
    spark, tmp_path, messy_dir, monkeypatch
):
    table = CrashTable(spark, str(tmp_path))
    table.rebuild(create_batch_catalog(spark, 1))
    table.rebuild(create_batch_catalog(spark, 2))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedTable, "upsert", stop)
        table.merge(create_batch_catalog(spark, 0))
    assert_rows(
        table.read(), collect_rows(summarize_crashes(create_batch_catalog(spark, 2)))
    )

    table.merge(create_batch_catalog(spark, 1))
    complete_version = table.merge(create_batch_catalog(spark, 0))
    table.merge(create_batch_catalog(spark, 1))
    assert_matches_sql(table.read(), load_statement("crash_summary_table"), messy_dir)
    assert collect_rows(
        table.changes_since(complete_version).select("status").distinct()
    ) == [("unchanged",)]


def test_cli_store_option_persists_table(spark, tmp_path, messy_dir):
    main(
        [
            "query",
            "crash_summary_table",
            messy_dir,
            "--store",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    stored_df = CrashTable(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, load_statement("crash_summary_table"), messy_dir)


def test_merge_writes_only_affected_crashes(spark, tmp_path):
    table = CrashTable(spark, str(tmp_path))
    table.rebuild(
        create_catalog(spark, {"damages": [{"crash_id": n} for n in range(50)]})
    )
    boundary_units = [
        {"crash_id": 7, "unit_nbr": n} for n in (-(2**31), -1, 0, 7, 8, 2**31 - 1)
    ]
    table.merge(create_catalog(spark, {"units": boundary_units}))
    written_df = spark.read.parquet(f"{tmp_path}/crashes/v00000001")
    assert collect_rows(
        written_df.select("crash_id", "n_units", "property_damage")
    ) == [(7, 6, True)]


def test_current_table_handles_reordering_failures_and_replays(
    spark, tmp_path, messy_dir, monkeypatch
):
    table = CurrentTable(spark, str(tmp_path), UNITS)
    table.merge(create_batch_catalog(spark, 2).units, "c")
    rows_before_failure = collect_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedTable, "upsert", stop)
        table.merge(create_batch_catalog(spark, 0).units, "a")
    assert_rows(table.read(), rows_before_failure)

    for batch_index in (0, 1, 0):
        table.merge(create_batch_catalog(spark, batch_index).units, "abc"[batch_index])
    assert_matches_sql(
        table.read(), load_statement("unit_supplement_upsert"), messy_dir
    )
    null_key_rows = [
        row for row in FEEDS["units"] if "crash_id" not in row or "unit_nbr" not in row
    ]
    assert table.quarantine.read().count() == len(null_key_rows) > 0


def test_late_rows_append_to_month_partitions_without_rewriting_files(spark, tmp_path):
    def make_batch(*months):
        timestamps = [month and datetime(2021, month, 1) for month in months]
        return create_crash_df(
            spark, UNITS, [{"crash_id": 1, "crash_ts": ts} for ts in timestamps]
        )

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/*/*.parquet")
        }

    table = MonthlyTable(spark, str(tmp_path), UNITS)
    table.add(make_batch(1, 2, None), "first")
    initial_mtimes = get_file_mtimes()
    with pytest.raises(Exception, match="stopped"):
        table.add(inject_read_failure(make_batch(2, 2, 3)), "second")
    for _ in range(2):
        table.add(make_batch(2, 2, 3), "second")

    assert initial_mtimes.items() < get_file_mtimes().items()
    assert_rows(
        table.month_totals("second"),
        [
            ("2021-01", 1, 0, 1),
            ("2021-02", 3, 2, 1),
            ("2021-03", 1, 1, 1),
            ("unknown", 1, 0, 1),
        ],
    )


def test_reverting_injury_severity_creates_new_version(spark):
    days = [datetime(2022, 1, n) for n in range(1, 6)]
    reports = [(0, None), (1, None), (2, "KILLED"), (2, None), (3, "KILLED"), (4, None)]
    person_key = {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1}
    rows = [
        {**person_key, "received_ts": days[n], "prsn_injry_sev_id": s}
        for n, s in reports
    ]
    assert_rows(
        injury_history(create_crash_df(spark, PERSONS, rows)).drop(*person_key),
        [
            (1, None, days[0], days[2]),
            (2, "KILLED", days[2], days[4]),
            (3, None, days[4], None),
        ],
    )


def test_sample_keeps_related_rows_and_all_fatal_crashes(spark, tmp_path, either_route):
    manifest = collect_rows(
        write_sample(create_catalog(spark, FEEDS), str(tmp_path), one_in=3)
    )
    sampled_ids = {crash_id for crash_id, _, _ in manifest}

    fatalities = [
        row for row in FEEDS["persons"] if row.get("prsn_injry_sev_id") == "KILLED"
    ]
    fatal_ids = {row["crash_id"] for row in fatalities if "crash_id" in row}
    row_counts = Counter(row.get("crash_id") for rows in FEEDS.values() for row in rows)
    assert fatal_ids < sampled_ids < set(row_counts) - {None}
    assert sorted(manifest) == [
        (c, 1 if c in fatal_ids else 3, row_counts[c]) for c in sorted(sampled_ids)
    ]
    for table in TABLES:
        expected = [
            row for row in FEEDS[table.feed] if row.get("crash_id") in sampled_ids
        ]
        stored_df = open_folder(spark, str(tmp_path))[table]
        assert_rows(stored_df, collect_rows(create_crash_df(spark, table, expected)))


def test_sample_is_uniform_and_deterministic(spark, tmp_path):
    def draw_sample(crash_ids) -> set[int]:
        tables = create_catalog(
            spark, {"damages": [{"crash_id": n} for n in crash_ids]}
        )
        return {
            row[0]
            for row in collect_rows(
                write_sample(tables, f"{tmp_path}/{len(crash_ids)}")
            )
        }

    crash_ids = list(range(0, 200_000, 10))
    sampled_ids = draw_sample(crash_ids)
    for group in (crash_ids, crash_ids[:10_000]):
        assert abs(
            len(sampled_ids.intersection(group)) - len(group) / 10
        ) <= 1.5 * math.sqrt(len(group))
    assert draw_sample(crash_ids[::-1] * 2) == sampled_ids
