"""Test the generic operators against brute-force results, covering hot keys, long chains and nulls."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, collect_rows
from wreckoner.operators.graphs import connected_components, find_cooccurring_pairs
from wreckoner.operators.itemsets import frequent_itemsets
from wreckoner.operators.matching import join_counted_rows, groups_of_two
from wreckoner.operators.ranking import max_row_per_key, filter_upserts, top
from wreckoner.operators.sequences import OrderedScan, with_row_number, with_rank
from wreckoner.operators.skew import HotKeys, salted_join, with_group_aggregates


def test_counts_hot_key_pairs_without_materializing_them(spark):
    df = spark.range(2_000_000).selectExpr("7 AS key", "id % 2 AS side", "1L AS n")
    pairs_df = join_counted_rows(df, df.drop("side"), ["key"])
    assert_rows(pairs_df, [(7, 0, 2 * 10**12), (7, 1, 2 * 10**12)])


def test_groups_of_two(spark):
    df = create_df(
        spark, "k int, v int", [(1, 5), (1, None), (2, 1), (3, 1), (3, 2), (3, 3)]
    )
    assert collect_rows(groups_of_two(df, "k", ["v"])) == [(1, {"v": None}, {"v": 5})]


def test_top_breaks_ties_by_code_point_with_nulls_last(spark):
    counts_df = create_df(
        spark, "label string, n int", [(x, 1) for x in (None, "😀", "～", "a", "B")]
    )
    assert [row[0] for row in collect_rows(top(counts_df, "label", "n", 5))] == [
        "B",
        "a",
        "～",
        "😀",
        None,
    ]


def test_deduplication_and_upserts_compare_whole_rows_with_nulls_lowest(spark):
    ddl = "k int, a string, b string, t int"
    rows = [(1, "z", "z", 1), (1, None, "y", 2), (1, "a", None, 2), (2, "", "", 1)]
    latest_df = max_row_per_key(create_df(spark, ddl, rows), ["k"], ["t"])
    assert_rows(latest_df, [(1, "a", None, 2), (2, "", "", 1)])

    incoming_df = create_df(
        spark, ddl, [(1, "a", None, 2), (2, None, None, 2), (3, None, None, 0)]
    )
    assert_rows(
        filter_upserts(incoming_df, latest_df, ["k"], ["t"]).select("k"), [(2,), (3,)]
    )


def test_hot_key_is_detected_and_salted_across_partitions(spark):
    df = spark.range(600_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1L, id) AS key"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert collect_rows(df.where(hot_keys.condition).distinct()) == [(-1,)]

    joined_df = salted_join(df.hint("merge"), spark.range(-1, 0).toDF("key"), hot_keys)
    partition_counts_df = (
        joined_df.groupBy(F.spark_partition_id()).count().select("count")
    )
    sizes = [size for size, in collect_rows(partition_counts_df)]
    assert sum(sizes) == 200_000 and max(sizes) < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    keys = [1] * 40 + [None] * 10 + [2, 3, 4] + [5] * 8
    df = create_df(
        spark, "key int, v int", [(key, n % 3) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key int, w string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.hashes) == 3
    assert_rows(
        salted_join(df, lookup_df, hot_keys, how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_mismatched_key_types(spark, as_on_a_cluster):
    df = create_df(spark, "key int", [(1,)] * 5)
    with pytest.raises(TypeError):
        salted_join(df, spark.range(2).toDF("key"), HotKeys.find(df, ["key"]))


def test_group_aggregates(spark, either_route):
    data = [(key, n) for n, key in enumerate([1] * 9 + [None] * 5 + [2, 2, 3])]
    df = create_df(spark, "key int, v int", data)
    sizes = Counter(key for key, _ in data)
    result = with_group_aggregates(df, HotKeys.find(df, ["key"]), size=F.count("*"))
    assert_rows(result, [(key, v, sizes[key]) for key, v in data])


def test_ordered_scan(spark, either_route):
    rng = random.Random(5)
    groups = {
        key: [rng.choice([None, 1, 2, 3]) for _ in range(size)]
        for key, size in {"long": 200, None: 60, "pair": 2, "single": 1}.items()
    }
    expected = [
        (key, position, *values)
        for key, vs in groups.items()
        for position, values in enumerate(
            zip(vs, accumulate(v or 0 for v in vs), [None, *vs], [*vs[1:], None])
        )
    ]
    shuffled = rng.sample([row[:3] for row in expected], len(expected))
    df = create_df(spark, "key string, place int, v int", shuffled)
    scan = OrderedScan(
        ["place"], {"so_far": "nvl(v, 0)"}, {"before": "v"}, {"after": "v"}
    )
    assert_rows(scan.over_groups(df, HotKeys.find(df, ["key"])), expected)


def test_row_number_and_rank_with_ties(spark, either_route):
    data = [(f"label {n}", n % 4) for n in range(150)] + [(None, 2)]
    counts_df = create_df(spark, "label string, n bigint", data)
    sorted_rows = sorted(data, key=lambda row: (-row[1], row[0] is None, row[0] or ""))
    assert_rows(
        with_row_number(counts_df, "label", "n"),
        [(*r, i + 1) for i, r in enumerate(sorted_rows)],
    )
    ranks = [(label, n, 1 + sum(other > n for _, other in data)) for label, n in data]
    assert_rows(with_rank(counts_df, "label", "n", "rank"), ranks)


def test_connected_components_of_path_star_and_random_graphs(spark, either_route):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:])) + [(2999, n) for n in range(2000, 2100)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [
        (5000, 5000)
    ]

    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    result = connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
    assert_rows(
        result, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_cooccurring_pairs_match_brute_force(spark, either_route, seed):
    rng = random.Random(seed)
    rows = [(f"m{rng.randrange(40)}", rng.randrange(30)) for _ in range(120 * seed)]
    rows += [(f"m{n}", 99) for n in range(35)] + [("everywhere", n) for n in range(25)]

    groups_by_member = defaultdict(set)
    for member, group in rows:
        groups_by_member[member].add(group)
    shared = {
        (a, b): groups_by_member[a] & groups_by_member[b]
        for a, b in combinations(sorted(groups_by_member), 2)
    }

    result = find_cooccurring_pairs(
        create_df(spark, "member string, group bigint", rows)
    )
    assert_rows(
        result, [(*pair, len(g), min(g)) for pair, g in shared.items() if len(g) > 1]
    )


def test_cooccurring_pairs_avoid_row_explosion_on_skewed_group_and_member(spark):
    """A naive self-join on either the hot group or the hot member would produce 20 billion rows."""
    ids_df = spark.range(1, 200_001)
    hot_group_df = ids_df.selectExpr("id AS member", "explode(array(0, id)) AS group")
    hot_member_df = ids_df.selectExpr("-1L AS member", "id AS group")
    overlap_df = create_df(spark, "member bigint, group bigint", [(1, 2)])
    result = find_cooccurring_pairs(hot_group_df.union(hot_member_df).union(overlap_df))
    assert_rows(result, [(1, 2, 2, 0), (-1, 1, 2, 1)])


def test_dense_memberships_are_paired_once_per_group(spark):
    """Pairing members once per pair of groups would produce over 100 million rows."""
    memberships_df = spark.range(300 * 60).selectExpr(
        "id DIV 60 AS member", "id % 60 AS group"
    )
    result = (
        find_cooccurring_pairs(memberships_df)
        .groupBy("n_groups", "first_group")
        .count()
    )
    assert collect_rows(result) == [(60, 0, 300 * 299 // 2)]


def test_frequent_itemsets(spark, either_route):
    rng = random.Random(3)
    baskets = [
        (rng.sample("abcdefg", rng.randrange(6)), rng.randrange(1, 4), rng.randrange(2))
        for _ in range(80)
    ]
    support, outcomes = Counter(), Counter()
    for items, weight, outcome in baskets:
        for size in range(1, len(items) + 1):
            for itemset in combinations(sorted(items), size):
                support[itemset] += weight
                outcomes[itemset] += outcome

    df = create_df(
        spark, "text string, n int, m int", [("".join(b[0]), *b[1:]) for b in baskets]
    )
    df = df.selectExpr("regexp_extract_all(text, '.', 0) AS items", "n", "m")
    expected = [
        (list(itemset), n, outcomes[itemset])
        for itemset, n in support.items()
        if n >= 8
    ]
    assert max(len(itemset) for itemset, *_ in expected) >= 4
    assert_rows(frequent_itemsets(df, ["n", "m"], 8), expected)
