"""Test versioned tables and shared scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import assert_rows, inject_read_failure, create_df, collect_rows
from wreckoner.cli import main
from wreckoner.registry import discover_queries
from wreckoner.sources import files, versioned
from wreckoner.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    temporary_folder,
)
from wreckoner.sources.versioned import VersionedTable

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), SCHEMA, key=["k"])


def test_upserts_apply_in_order_and_preserve_history(spark, table):
    assert collect_rows(table.read()) == []
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "a"), (None, "a")]))
    table.upsert(create_df(spark, SCHEMA, [(2, "z"), (3, "z")]))
    table.upsert(create_df(spark, SCHEMA, [(2, None), (None, "c")]))

    assert_rows(table.read(), [(1, "a"), (2, None), (3, "z"), (None, "c")])
    assert_rows(table.read(before=2), [(1, "a"), (2, "z"), (3, "z"), (None, "a")])
    table.replace(create_df(spark, SCHEMA, []))
    assert collect_rows(table.read()) == []


def test_failed_write_preserves_previous_version(spark, table, tmp_path):
    table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_read_failure(create_df(spark, SCHEMA, [(1, "lost")])))
    create_df(spark, SCHEMA, [(9, "never marked")]).write.parquet(
        f"{tmp_path}/v00000001", "append"
    )
    assert collect_rows(table.read()) == [(1, "a")]

    table.upsert(create_df(spark, SCHEMA, [(2, "b")]))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_append_is_idempotent_and_rejects_stale_versions(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        log.append(create_df(spark, SCHEMA, [(version, "a")]), version)
    with pytest.raises(ValueError, match="is past version 0"):
        log.append(
            create_df(spark, SCHEMA, [(0, "from a stream that lost its checkpoint")]), 0
        )
    assert_rows(log.read(), [(0, "a"), (1, "a")])


def test_upserts_beyond_pending_limit_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    for n in (0, 1, 2, 3, 3, 4):
        table.upsert(create_df(spark, SCHEMA, [(n, "new"), (n - 1, "old")]), version=n)

    assert_rows(table.read(), [(n, "old") for n in range(-1, 4)] + [(4, "new")])
    assert [path[-1] for path in table.superseded()] == ["0", "1", "2"]
    version_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert version_dirs == {"v00000002-compacted", "v00000003", "v00000004"}


def test_batch_checks_only_recent_versions_of_long_history(spark, table, monkeypatch):
    for version in range(300):
        files.write_line(spark, f"{table.path}/v{version:08d}/_FULL", "")
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "a")]), 300)
    table.upsert(create_df(spark, SCHEMA, [(2, "b")]), 302)

    checked, exists = [], files.exists
    monkeypatch.setattr(
        files, "glob", lambda spark, pattern: pytest.fail(f"listed {pattern}")
    )
    monkeypatch.setattr(
        files, "exists", lambda s, path: checked.append(path) or exists(s, path)
    )
    table.upsert(create_df(spark, SCHEMA, [(3, "c")]), 303)
    assert_rows(table.read(before=304), [(1, "a"), (2, "b"), (3, "c")])
    assert {int(path.split("/")[-2][1:9]) for path in checked} == {300, 301, 302, 303}


def test_read_includes_versions_across_large_gap(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "a")]), 3)
    table.upsert(create_df(spark, SCHEMA, [(2, "b")]), 5000)
    assert_rows(table.read(before=5001), [(1, "a"), (2, "b")])


def test_cli_lists_superseded_versions_for_all_job_tables(spark, tmp_path, capsys):
    for name, num_writes in {"counts": 3, "answers/first": 4, "new": 2}.items():
        for _ in range(num_writes):
            VersionedTable(spark, f"{tmp_path}/{name}", SCHEMA).replace(
                create_df(spark, SCHEMA, [])
            )
    main(["superseded", str(tmp_path)])
    paths = capsys.readouterr().out.replace(f"file:{tmp_path}/", "").split()
    assert paths == [
        "answers/first/v00000000",
        "answers/first/v00000001",
        "counts/v00000000",
    ]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file)


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as temp_dir:
        assert materialize(spark.range(3), temp_dir).count() == 3
        retained_df = materialize(spark.range(2))
    assert not files.exists(spark, temp_dir)
    assert retained_df.count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "speeding_driver_makes",
        "alcohol_result_imputation",
        "factor_from_charge_text",
        "linked_vehicle_networks",
    ],
)
def test_job_retains_only_result_table(spark, messy_dir, name):
    with scratch_scope(spark):
        result_df = discover_queries()[name](spark, messy_dir)
        (result_dir,) = files.glob(
            spark, scratch_path(spark, "any").rpartition("/")[0] + "/*"
        )
        assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
            result_dir.split("/")[-1]
        }
        assert len(spark.read.parquet(result_dir).columns) <= len(result_df.columns)


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "x").startswith("hdfs:///shared/wreckoner-app-1/x-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_cluster_session({}), "x")


def test_read_by_crash_id_prunes_partitions(spark, tmp_path):
    schema = "crash_id bigint, note string"
    step = 2**20
    table = VersionedTable(
        spark, str(tmp_path), schema, key=["crash_id"], by_crash=True
    )
    table.replace(
        create_df(
            spark, schema, [(n * step, "old") for n in range(5)] + [(None, "no id")]
        )
    )
    table.upsert(create_df(spark, schema, [(3 * step, "new"), (4 * step, "new")]))

    def read_pruned(*crash_ids):
        return table.read(
            near=create_df(spark, "crash_id bigint", [(n,) for n in crash_ids])
        )

    assert {path.split("/")[-2] for path in read_pruned(3 * step).inputFiles()} == {
        "crash_range=3"
    }
    assert collect_rows(read_pruned(3 * step)) == [(3 * step, "new")]
    assert_rows(read_pruned(None), [(0, "old"), (None, "no id")])
    assert collect_rows(read_pruned(9 * step)) == collect_rows(read_pruned()) == []
    assert table.read().count() == 6
