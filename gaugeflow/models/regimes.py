"""Flow regimes: k-means clustering of sites by their seasonal discharge distribution.

Spark's built-in KMeans uses a single initialization that depends on row partitioning. This module
initializes, iterates and scores multiple starts in parallel over all sites, with one aggregation
per iteration. Only centroids and their summary statistics are collected to the driver.
"""

import json
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.evaluation import pushdown_barrier
from gaugeflow.functions.numbers import is_finite
from gaugeflow.schemas import SITE_ID
from gaugeflow.sources.folders import materialize

_MONTHS = range(12)
_STARTS = 30

# Convergence tolerance on the relative decrease in a start's sum of squares per iteration.
_SETTLED = 1e-4

# Profiles whose squared distance is below this threshold are treated as identical.
_SAME = 1e-20

# Centroids for each k-means start, keyed by start ID.
CentroidsByStart = dict[int, list[list[float]]]


def flow_profiles(days: DataFrame) -> DataFrame:
    """Return monthly mean discharges normalized to sum to 1, for sites with all twelve months."""
    monthly_means_sql = ", ".join(
        f"avg(discharge) FILTER (WHERE month = {m + 1})" for m in _MONTHS
    )
    return (
        days.withColumn("month", F.month("day"))
        .groupBy(SITE_ID)
        .agg(F.expr(f"array({monthly_means_sql}) AS means"))
        .withColumn(
            "total", F.expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .filter(is_finite("total") & (F.col("total") > 0))
        .selectExpr(SITE_ID, "transform(means, mean -> mean / total) AS profile")
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Add each site's `cluster` and its `distance` from the mean profile of that cluster.

    No cluster is empty. Fewer clusters are returned only if there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    active_starts = _seeded(profiles, {start: [] for start in range(_STARTS)}, clusters)
    converged: dict[int, _Clustering] = {}
    while any(active_starts.values()):
        results = _run_lloyd_iteration(profiles, active_starts)
        converged |= {
            start: result for start, result in results.items() if result.is_settled
        }
        updated = {start: result.means.tolist() for start, result in results.items()}
        unconverged = {
            start: centroids
            for start, centroids in updated.items()
            if start not in converged
        }
        active_starts = _seeded(
            profiles, unconverged, max(map(len, active_starts.values()))
        )
    if not converged:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")

    # Round so that floating-point summation order cannot break ties between equally good starts.
    best = converged[
        min(
            converged,
            key=lambda start: (float(f"{converged[start].scatter:.9e}"), start),
        )
    ]
    peak_month_order = np.lexsort(
        [best.means.max(axis=1), best.means.round(12).argmax(axis=1)]
    )
    assigned_df = _with_nearest_centroid(
        profiles.withColumn("centres", _nested_literal(best.anchors))
    )
    with_centroid_df = assigned_df.withColumn(
        "centre", _nested_literal(best.means.tolist())[F.col("nearest")]
    )
    return with_centroid_df.select(
        *profiles.columns,
        F.lit(np.argsort(peak_month_order).tolist())[F.col("nearest")].alias("cluster"),
        F.expr(f"sqrt({_squared_distance()}) AS distance"),
    )


def cluster_centres(assigned_df: DataFrame) -> DataFrame:
    """Return the site count and mean profile for each cluster."""
    mean_profile_sql = ", ".join(f"avg(profile[{m}])" for m in _MONTHS)
    return assigned_df.groupBy("cluster").agg(
        F.expr("count(*) AS sites"), F.expr(f"array({mean_profile_sql}) AS centre")
    )


@dataclass(frozen=True)
class _Clustering:
    """Result of one Lloyd iteration for a single start.

    `anchors` holds the centroids used to assign sites, `means` the updated centroids, and
    `scatter` the within-cluster sum of squares around `means`.
    """

    anchors: list[list[float]]
    means: np.ndarray
    scatter: float
    is_settled: bool


def _run_lloyd_iteration(
    profiles: DataFrame, starts: CentroidsByStart
) -> dict[int, _Clustering]:
    """Run one iteration of Lloyd's algorithm for every start."""
    cluster_stats_df = (
        _assign_clusters_per_start(profiles, starts)
        .groupBy("start", "nearest")
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("sum(squared) AS squares"),
            F.expr(
                f"array({', '.join(f'avg(profile[{m}])' for m in _MONTHS)}) AS mean"
            ),
        )
    )
    results = {}
    for start, rows in groupby(
        sorted(cluster_stats_df.collect()), lambda row: row.start
    ):
        _, cluster_ids, site_counts, sse, means = map(np.array, zip(*rows))
        sse_reduction = site_counts @ (
            (means - np.array(starts[start])[cluster_ids]) ** 2
        ).sum(axis=1)
        has_converged = (
            len(means) == len(starts[start])
            and sse_reduction <= _SETTLED * sse.sum() + _SAME
        )
        results[start] = _Clustering(
            starts[start], means, sse.sum() - sse_reduction, has_converged
        )
    return results


def _seeded(
    profiles: DataFrame, starts: CentroidsByStart, clusters: int
) -> CentroidsByStart:
    """Sample missing centroids for each start, at initialization or after a cluster becomes empty.

    As in k-means++, sites are weighted by squared distance to the nearest existing centroid.
    Weighted sampling selects the smallest exponential variate, derived deterministically from a
    hash of the site ID.
    """
    starts = dict(starts)
    incomplete_starts = {
        start: centroids
        for start, centroids in starts.items()
        if len(centroids) < clusters
    }
    uniform_sql = f"(pmod(xxhash64({SITE_ID}, start, size(centres)), 1L << 40) + 0.5D) / (1L << 40)"
    sampled_profile = F.expr(
        f"min_by(profile, -ln({uniform_sql}) / coalesce(squared, 1))"
    )
    while incomplete_starts:
        candidates_df = _assign_clusters_per_start(profiles, incomplete_starts).filter(
            f"coalesce(squared, 1) > {_SAME}"
        )
        new_centroids = dict(
            candidates_df.groupBy("start").agg(sampled_profile).collect()
        )
        starts |= {
            start: [*starts[start], profile] for start, profile in new_centroids.items()
        }
        incomplete_starts = {
            start: starts[start]
            for start in new_centroids
            if len(starts[start]) < clusters
        }
    return starts


def _assign_clusters_per_start(
    profiles: DataFrame, starts: CentroidsByStart
) -> DataFrame:
    start_records = [
        {"start": start, "centres": centroids} for start, centroids in starts.items()
    ]
    exploded_starts = F.inline(
        _nested_literal(
            start_records, "array<struct<start int, centres array<array<double>>>>"
        )
    )
    return _with_nearest_centroid(profiles.select("*", exploded_starts))


def _with_nearest_centroid(df: DataFrame) -> DataFrame:
    """Add the index of each profile's `nearest` centroid in `centres` and its `squared` distance."""
    squared_distances = pushdown_barrier(
        F.expr(f"transform(centres, centre -> {_squared_distance()})")
    )
    return df.withColumn("distances", squared_distances).selectExpr(
        "*",
        "array_min(distances) AS squared",
        "int(array_position(distances, array_min(distances)) - 1) AS nearest",
    )


def _squared_distance() -> str:
    return " + ".join(f"pow(profile[{m}] - centre[{m}], 2)" for m in _MONTHS)


def _nested_literal(value: list, kind: str = "array<array<double>>") -> Column:
    """Encode a nested list as a single literal so that iterations reuse the same compiled code."""
    return F.from_json(F.lit(json.dumps(value)), kind)
