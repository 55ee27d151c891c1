"""Identify typical crash profiles by clustering on the conditions recorded in crash reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.frames import small_frame
from wreckoner.sources.scratch import materialize
from wreckoner.warehouse.crashes import FLAGS

# Predicates on the crash table that define the bits of a profile, in order.
PROFILE_FEATURES = ("n_units = 1", "n_killed > 0", *FLAGS)


def cluster_profiles(crashes: DataFrame, k: int = 8) -> DataFrame:
    """Return each crash row's ``profile``, cluster and squared distance to the centroid.

    Seven bits allow 128 profiles. Spark counts crashes per profile, k-means runs on those weighted
    points, and the assignments are broadcast-joined back. This is exact and takes two passes.
    """
    bit_exprs = ", ".join(
        f"if({condition}, '1', '0')" for condition in PROFILE_FEATURES
    )
    profiles = materialize(
        crashes.selectExpr("crash_id", f"concat({bit_exprs}) AS profile")
    )
    counts = sorted(
        profiles.groupBy("profile").count().collect(), key=lambda r: (-r[1], r[0])
    )

    rows = []
    if counts:
        bit_strings, weights = zip(*counts)
        points = np.array([list(bits) for bits in bit_strings], dtype=float)
        rows = zip(
            bit_strings, *weighted_k_means(points, np.array(weights, dtype=float), k)
        )
    schema = "profile string, cluster_no int, sq_distance double"
    joined = profiles.join(
        F.broadcast(small_frame(crashes.sparkSession, rows, schema)), "profile"
    )
    return joined.select("crash_id", "profile", "cluster_no", "sq_distance")


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each distinct point's cluster label and squared distance to its centroid.

    The first ``k`` points are the initial centroids. Points are reassigned one at a time while that
    lowers the within-cluster sum of squares (Hartigan's method), so no cluster becomes empty and
    every point ends up nearest to its own centroid.
    """
    k = min(k, len(points))
    labels = ((points[:, None] - points[:k]) ** 2).sum(axis=2).argmin(axis=1)
    while True:
        is_member = labels[:, None] == np.arange(k)
        cluster_weights = weights @ is_member
        centroids = (is_member * weights[:, None]).T @ points / cluster_weights[:, None]
        sq_dist = ((points[:, None] - centroids) ** 2).sum(axis=2)

        remaining = cluster_weights[labels] - weights
        removal_gain = np.divide(
            cluster_weights[labels] * sq_dist[is_member],
            remaining,
            where=remaining > 0,
            out=0 * remaining,
        )
        insertion_cost = np.where(
            is_member,
            np.inf,
            cluster_weights * sq_dist / (cluster_weights + weights[:, None]),
        )
        gain = weights[:, None] * (removal_gain[:, None] - insertion_cost - 1e-9)
        if gain.max() <= 0:
            return labels, sq_dist[is_member]
        point_index, target_cluster = np.unravel_index(gain.argmax(), gain.shape)
        labels[point_index] = target_cluster
