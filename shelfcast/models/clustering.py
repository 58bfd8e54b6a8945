"""Cluster series by their weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.config import MATERIAL_KEYS
from shelfcast.errors import NotConvergedError
from shelfcast.functions.recent import array_sum
from shelfcast.operators.features import DAYS_PER_WEEK
from shelfcast.storage.staging import stage

# K-means has converged when no centroid moves further than this in one iteration.
CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1_000
# Profiles that match to this many decimals differ only by floating-point noise.
_PROFILE_DECIMALS = 14

Centroid = Sequence[float]


def weekday_profiles(
    panel: DataFrame, min_selling_days: int, keys: Sequence[str] = MATERIAL_KEYS
) -> DataFrame:
    """Return ``shape``, the Monday-to-Sunday mean sales normalized to sum to 1, for series with enough selling days."""
    sales = col("sales")
    weekday = F.weekday("calendar_date")
    means = array(
        *(
            coalesce(avg(when(weekday == day, sales)), lit(0.0))
            for day in range(DAYS_PER_WEEK)
        )
    )
    stats_df = panel.groupBy(*keys).agg(
        means.alias("means"), count_if(sales > 0).alias("selling_days")
    )
    profile = transform(
        "means", lambda mean: F.round(mean / array_sum(col("means")), _PROFILE_DECIMALS)
    )
    return stats_df.where(col("selling_days") >= max(min_selling_days, 1)).select(
        *keys, profile.alias("shape")
    )


def cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add k-means ``cluster_id`` and ``centre`` columns. ``k`` is capped at the number of distinct profiles."""
    profiles = stage(profiles)
    centroids = [row.shape for row in profiles.select("shape").distinct().take(k + 1)]
    if len(centroids) > k:
        centroids = _reseed_empty_clusters(
            profiles, _fit_k_means(profiles, k, seed) if k > 1 else centroids[:1], k
        )
    centroids = sorted(centroids)
    assigned_df = profiles.withColumn("cluster_id", _nearest(centroids)["cluster_id"])
    return assigned_df.withColumn(
        "centre", _centroids_to_column(centroids)[col("cluster_id")]
    )


def _fit_k_means(profiles: DataFrame, k: int, seed: int) -> list[Centroid]:
    features_df = profiles.select(array_to_vector(col("shape")).alias("features"))
    model = KMeans(
        k=k, seed=seed, tol=CONVERGENCE_TOLERANCE / 2, maxIter=_MAX_ITERATIONS
    ).fit(features_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Sequence[Centroid], k: int
) -> Sequence[Centroid]:
    """Iterate until k-means converges with no empty clusters, which MLlib does not guarantee.

    An empty cluster is reseeded with the profile furthest from its centroid. One pass is usually enough.
    """
    for _ in range(_MAX_ITERATIONS):
        assigned_df = profiles.select(
            "shape", _nearest(centroids).alias("nearest")
        ).select("shape", "nearest.*")
        mean = array(*(avg(col("shape")[day]) for day in range(DAYS_PER_WEEK)))
        moved = (
            _squared_distance(mean, _centroids_to_column(centroids)[col("cluster_id")])
            > CONVERGENCE_TOLERANCE**2
        )
        furthest = F.max(struct("distance", "shape"))
        grouped = assigned_df.groupBy("cluster_id")
        cluster_stats = grouped.agg(
            mean.alias("mean"), moved.alias("moved"), furthest.alias("furthest")
        ).collect()
        if len(cluster_stats) == k and not any(
            cluster.moved for cluster in cluster_stats
        ):
            return centroids
        centroids = [cluster.mean for cluster in cluster_stats]
        if len(cluster_stats) < k:
            centroids.append(max(cluster.furthest for cluster in cluster_stats).shape)
    raise NotConvergedError(
        f"the {k} clusters were still moving after {_MAX_ITERATIONS} steps"
    )


def _nearest(centroids: Sequence[Centroid]) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(col("shape"), centroid).alias("distance"),
            index.alias("cluster_id"),
        )

    return array_min(transform(_centroids_to_column(centroids), build_candidate))


def _squared_distance(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _centroids_to_column(centroids: Sequence[Centroid]) -> Column:
    return lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")
