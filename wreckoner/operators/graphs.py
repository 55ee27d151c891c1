"""Graph algorithms on edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.skew import HotKeys, salted_join, with_group_aggregates
from wreckoner.sources.scratch import materialize, temporary_folder


def connected_components(edges: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the minimum node of its ``component``.

    Self-loops are ignored. Large-star and small-star steps alternate until every component is a
    star rooted at its minimum node (Kiveris et al., "Connected components in MapReduce and beyond",
    2014). The edge count never grows, and each iteration halves the length of a chain. The result
    is materialized under ``output_dir`` if given.
    """
    non_loop_edges = edges.toDF("a", "b").where("a <> b")
    directed_edges = non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    ).distinct()
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        directed_edges = materialize(directed_edges, temp_dir)
        while True:
            directed_edges = materialize(
                _link_to_min_neighbor(directed_edges), temp_dir
            )
            if directed_edges.where("moved").isEmpty():
                break
        members = directed_edges.selectExpr("node", "neighbour AS component")
        roots = members.selectExpr("component AS node", "component").distinct()
        return materialize(members.unionByName(roots), output_dir)


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration on edges directed from larger to smaller nodes."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    hot_keys = HotKeys.find(symmetric_edges, ["node"])

    # Large star: connect each node's larger neighbors to the minimum of it and its neighbors.
    large_star = with_group_aggregates(
        symmetric_edges, hot_keys, lowest=F.min("neighbour")
    )
    large_star = large_star.where("neighbour > node").selectExpr(
        "neighbour AS node",
        "least(lowest, node) AS neighbour",
        "lowest < node AS moved",
    )
    # Small star: connect each node and its other smaller neighbors to its minimum neighbor.
    small_star = with_group_aggregates(
        large_star, hot_keys, lowest=F.min("neighbour")
    ).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node",
        "lowest AS neighbour",
        "moved OR neighbour <> lowest AS moved",
    )
    return small_star.groupBy("node", "neighbour").agg(
        F.bool_or("moved").alias("moved")
    )


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find the pairs of members that co-occur in at least two groups.

    ``memberships`` has the non-null columns ``member`` and ``group``. The result has ``member_a``
    < ``member_b``, ``n_groups`` and the minimum shared group as ``first_group``.

    Two members in two groups form a four-cycle. Each cycle is found from its highest-degree node by
    visiting only lower-degree nodes (Chiba and Nishizeki, "Arboricity and subgraph listing
    algorithms", 1985). The cost of a very large group or very frequent member is therefore linear
    in its row count rather than quadratic.
    """
    with temporary_folder(memberships.sparkSession, "pairs") as temp_dir:
        edges = materialize(memberships.select("member", "group").distinct(), temp_dir)
        hot_members = HotKeys.find(edges, ["member"])
        hot_groups = HotKeys.find(edges, ["group"])

        edges = with_group_aggregates(edges, hot_members, member_size=F.count("*"))
        edges = materialize(edges.where("member_size > 1"), temp_dir)
        edges = with_group_aggregates(edges, hot_groups, group_size=F.count("*"))
        edges = materialize(edges.where("group_size > 1"), temp_dir)

        # When a member and a group have the same degree, the group ranks higher.
        group_ranks_higher = F.expr("group_size >= member_size")
        from_members = _two_hop_paths(
            edges.where(~group_ranks_higher), edges, "member", hot_groups
        ).selectExpr(
            "least(start, end) AS member_a", "greatest(start, end) AS member_b", "group"
        )
        group_paths = materialize(
            _two_hop_paths(
                edges.where(group_ranks_higher), edges, "group", hot_members
            ),
            temp_dir,
        )
        from_groups = _pairs_within(
            materialize(_shared_members(group_paths, hot_groups), temp_dir)
        )

        cooccurrences = from_members.unionByName(from_groups).distinct()
        pairs = cooccurrences.groupBy("member_a", "member_b").agg(
            F.count("*").alias("n_groups"), F.min("group").alias("first_group")
        )
        return materialize(pairs.where("n_groups > 1"))


def _two_hop_paths(
    first_hops: DataFrame, edges: DataFrame, side: str, hot_keys: HotKeys
) -> DataFrame:
    """Find two-hop paths from ``start`` to an ``end`` on the same side, ranked lower by degree."""
    starts = first_hops.selectExpr(
        *hot_keys.columns, f"{side} AS start", f"{side}_size AS busiest"
    )
    ends = edges.selectExpr(*hot_keys.columns, f"{side} AS end", f"{side}_size AS size")
    paths = salted_join(ends, starts, hot_keys)
    descending_paths = paths.where("size < busiest OR (size = busiest AND end < start)")
    return descending_paths.select("start", "end", *hot_keys.columns)


def _shared_members(paths: DataFrame, hot_groups: HotKeys) -> DataFrame:
    """Return the common members of each ``group`` and ``other`` group that share at least two.

    A group that shares mostly the same members with many others would generate the same pairs for
    each. Its member sets are merged into one, keyed by the group itself, if that gives fewer pairs.
    """
    paths_with_size = with_group_aggregates(
        paths, HotKeys.find(paths, ["start", "end"]), size=F.count("*")
    )
    member_sets = paths_with_size.where("size > 1").selectExpr(
        "stack(2, start, end, end, start) AS (group, other)", "member", "size"
    )
    merge_flags = member_sets.groupBy("group").agg(
        F.expr("sum(size) > pow(count(DISTINCT member), 2) AS merge")
    )
    flagged_sets = salted_join(member_sets, merge_flags, hot_groups)
    return flagged_sets.selectExpr(
        "group", "if(merge, group, other) AS other", "member"
    ).distinct()


def _pairs_within(member_sets: DataFrame) -> DataFrame:
    pairs = salted_join(
        member_sets.withColumnRenamed("member", "member_a").hint("merge"),
        member_sets.withColumnRenamed("member", "member_b"),
        HotKeys.find(member_sets, ["group", "other"], paired=True),
    )
    return pairs.where("member_a < member_b").select("member_a", "member_b", "group")
