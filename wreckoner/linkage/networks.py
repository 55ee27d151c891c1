"""Pairs and networks of vehicles linked by shared crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.fields import has_valid_vin
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.graphs import connected_components, find_cooccurring_pairs
from wreckoner.operators.skew import HotKeys, salted_join, with_group_aggregates
from wreckoner.sources.scratch import materialize, temporary_folder


def _get_vehicle_crash_edges(units: DataFrame) -> DataFrame:
    return (
        units.where(has_valid_vin())
        .where("crash_id IS NOT NULL")
        .select("vin", "crash_id")
    )


def find_recurring_pairs(units: DataFrame) -> DataFrame:
    """Find vehicle pairs that share two or more crashes, with their lowest shared crash id."""
    pairs = find_cooccurring_pairs(
        _get_vehicle_crash_edges(units).toDF("member", "group")
    )
    return pairs.toDF("vin_a", "vin_b", "n_crashes", "first_crash_id")


def find_vehicle_networks(units: DataFrame) -> DataFrame:
    """Assign each vehicle to a network: a connected component of vehicles linked by shared crashes.

    A network is identified by its lowest VIN. Graph nodes are crashes rather than vehicles: each
    vehicle links its crashes to its lowest crash id (the anchor). Most vehicles have only one crash
    and add no edge, and a crash of any size is a single node.
    """
    edges = _get_vehicle_crash_edges(units)
    hot_vins = HotKeys.find(edges, ["vin"])
    with temporary_folder(units.sparkSession, "networks") as folder:
        anchored = materialize(
            with_group_aggregates(edges, hot_vins, anchor=F.min("crash_id")), folder
        )
        components = connected_components(anchored.select("crash_id", "anchor"), folder)

        # One row per vehicle, keyed by its anchor crash, plus one row per crash with a null VIN.
        members = union_by_name(
            [anchored.where("crash_id = anchor"), anchored.select("crash_id")]
        )
        members = salted_join(
            members.select("vin", "crash_id").distinct(),
            components.withColumnRenamed("node", "crash_id"),
            HotKeys.find(anchored, ["crash_id"]),
            "left",
        )
        members = materialize(
            members.selectExpr("vin", "nvl(component, crash_id) AS component")
        )

    with_network_stats = with_group_aggregates(
        members,
        HotKeys.find(members, ["component"]),
        network=F.min("vin"),
        n_vehicles=F.count("vin"),
        n_crashes=F.count_if(F.isnull("vin")),
    )
    return with_network_stats.where("vin IS NOT NULL").drop("component")
