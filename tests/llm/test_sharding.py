"""Tests for shard assignment and for the balance and stability of the shard lookup table."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns
from tests.support import get_physical_plan
from wreckoner.llm.queries import document_shards
from wreckoner.llm.sharding import ShardTable


def test_assigns_slots_round_robin_in_preference_order():
    table = ShardTable.even(5, 101)
    preferences = [
        [(offset + step * n) % 101 for n in range(101)]
        for offset, step in map(table._preference, range(5))
    ]
    slot_owners = {}
    for i in range(101):
        slot_owners[
            next(slot for slot in preferences[i % 5] if slot not in slot_owners)
        ] = (i % 5)
    assert table.owners == [slot_owners[slot] for slot in range(101)]


def test_slot_counts_are_proportional_to_weights():
    assert set(Counter(ShardTable.even(64).owners).values()) == {1024, 1025}
    slot_counts = Counter(ShardTable({0: 1, 7: 3}, 1009).owners)
    assert slot_counts == {0: 252, 7: 757}


def test_adding_shard_causes_near_minimal_rebalancing(spark):
    assigned_df = ShardTable.even(20).assign(
        spark.range(20_000).selectExpr("id doc_id", "'' text")
    )
    move_counts = Counter(
        row.new_shard for row in ShardTable.even(21).moves(assigned_df).collect()
    )
    assert move_counts[20] == pytest.approx(20_000 / 21, rel=0.15)
    assert move_counts.total() < 1.3 * move_counts[20]


@pytest.mark.parametrize(
    "weights, n_slots", [({}, 7), ({0: 0}, 7), ({0: 1}, 9), ({0: 1}, 2**31 - 1)]
)
def test_rejects_invalid_settings(weights, n_slots):
    with pytest.raises(ValueError):
        ShardTable(weights, n_slots)


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [(1, "x" * 3_000_000), (2, None), (2, ""), (2, ""), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows + [(None, str(n)) for n in range(60)])
    )
    stored = ShardTable.even(4, 101).write(docs, str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text) for r in stored) == Counter(
        r[:2] for r in docs.collect()
    )
    assert len({row.shard for row in stored if row.doc_id == 2}) == 1
    assert {row.shard for row in stored if row.doc_id is None} == {0, 1, 2, 3}
    assert (
        ShardTable.even(4).write(documents(spark, []), str(tmp_path / "none")).collect()
        == []
    )


def test_assign_avoids_shuffle_and_python_udfs(spark):
    plan = get_physical_plan(
        ShardTable.even(4).assign(spark.range(9).selectExpr("id doc_id", "'' text"))
    )
    assert "BroadcastHashJoin" in plan
    assert not [
        keyword
        for keyword in ("hashpartitioning", "Python", "Arrow", "RDD")
        if keyword in plan
    ]


def test_assigns_sample_documents_to_shards(spark, data_root):
    assignments = collect_by_id(document_shards(spark, str(data_root / "sf0.001")))
    owners = ShardTable.even(64).owners
    assert len(assignments) == 200 and all(
        row.shard == owners[row.slot] for row in assignments.values()
    )
