"""K-means clustering of spaces by their hourly usage profiles."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.usage import deduplicate_facts
from meterloom.storage import materialize

_MAX_ITERATIONS = 200
# Clustering has converged when at most this fraction of spaces would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

_Centroids = Sequence[Sequence[float]]


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """Return each space's ``fact_count``, ``peak_hour`` and ``profile`` (share of facts per hour)."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    counts = F.transform(
        F.expr("sequence(0, 23)"), lambda hour: coalesce_zero(F.col("by_hour")[hour])
    )
    return (
        deduplicate_facts(facts, "space_id", F.hour("ts").alias("hour"))
        .groupBy("space_id", "hour")
        .count()
        .groupBy("space_id")
        .agg(F.sum("count").alias("fact_count"), by_hour.alias("by_hour"))
        .withColumn("counts", counts)
        .select(
            "space_id",
            "fact_count",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("fact_count")).alias(
                "profile"
            ),
        )
    )


def _squared_distances(centroids: _Centroids) -> Column:
    """Return the squared Euclidean distance from a row's profile to each centroid."""

    def compute_distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda share, mean: share - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        compute_distance,
    )


def _assign_clusters(profiles: DataFrame, centroids: _Centroids) -> DataFrame:
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return profiles.withColumn("distances", _squared_distances(centroids)).withColumn(
        "cluster", nearest.cast("int")
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Return the size and mean profile of each non-empty cluster, sorted by minimum space id."""
    summaries = assignments.groupBy("cluster").agg(
        F.count("*").alias("spaces"),
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(24))).alias("mean"),
        F.min("space_id").alias("smallest_space"),
    )
    return sorted(summaries.collect(), key=lambda cluster: cluster.smallest_space)


def _init_centroids(profiles: DataFrame, clusters: int, seed: int) -> _Centroids:
    features = profiles.select(array_to_vector("profile").alias("features"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, solver="row"
    )
    return [centroid.tolist() for centroid in k_means.fit(features).clusterCenters()]


def refine_clusters(
    profiles: DataFrame, centroids: _Centroids, clusters: int
) -> DataFrame:
    """Run k-means from ``centroids`` until convergence, reseeding empty clusters where possible."""
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assignments)
        centroids = [cluster.mean for cluster in summaries]
        position = F.array_position(
            F.lit([cluster.cluster for cluster in summaries]), F.col("cluster")
        )
        result = assignments.withColumns(
            {
                "cluster_no": (position - 1).cast("int"),
                "distances": _squared_distances(centroids),
            }
        ).withColumn("distance", F.get("distances", F.col("cluster_no")))

        if (
            len(summaries) < clusters
            and len(summaries) < profiles.select("profile").distinct().count()
        ):
            centroids.append(
                result.orderBy(F.desc("distance"), "space_id").first().profile
            )
            continue
        num_to_reassign = result.filter(
            F.array_min("distances") < F.col("distance")
        ).count()
        if num_to_reassign <= _CONVERGENCE_TOLERANCE * sum(
            cluster.spaces for cluster in summaries
        ):
            return result.select(
                "space_id", "fact_count", "peak_hour", "cluster_no", "distance"
            )
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} iterations.")


def space_usage_clusters(
    facts: DataFrame, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return each space's hourly-profile k-means cluster and squared distance to its centroid."""
    profiles = materialize(hourly_profiles(facts))
    centroids = [] if profiles.isEmpty() else _init_centroids(profiles, clusters, seed)
    return refine_clusters(profiles, centroids, clusters)
