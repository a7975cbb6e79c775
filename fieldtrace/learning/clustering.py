"""Unsupervised clustering of parcels by their seasonal time series."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.series import distance
from fieldtrace.learning.models import repartition_deterministically
from fieldtrace.session import checkpoint, run_concurrently

N_STARTS = 4
MAX_ITERATIONS = 200


def cluster_signatures(
    signatures: DataFrame, n_periods: int, n_clusters: int, seed: int
) -> DataFrame:
    """Return each parcel's `cluster_id` (the cluster's lowest parcel ID) and centroid `distance`.

    Runs k-means on `filled` with several initialisations and keeps the lowest-cost model. Produces
    `n_clusters` clusters unless there are fewer distinct series.
    """
    points = checkpoint(signatures.select("id_parcel", "filled"))
    n_points = points.count()
    assignments = points.withColumn("cluster_no", F.lit(0))
    if n_points > 1:
        vectors = repartition_deterministically(points, n_points).withColumn(
            "vector", array_to_vector("filled")
        )
        fit_tasks = (
            partial(_fit_k_means, vectors, n_clusters, seed + i)
            for i in range(N_STARTS)
        )
        models = run_concurrently(points.sparkSession, fit_tasks)
        # Round the cost to ignore floating-point noise between runs; ties go to the first model.
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        assignments = checkpoint(best_model.transform(vectors).drop("vector"))
        assignments = _fill_empty_clusters(assignments, n_periods, n_clusters)
    return _with_centroid_distance(assignments, n_periods).select(
        "id_parcel", "cluster_id", "distance"
    )


def _fit_k_means(vectors: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    column_params = {"featuresCol": "vector", "predictionCol": "cluster_no"}
    return KMeans(
        **column_params, k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3
    ).fit(vectors)


def _with_centroid_distance(assignments: DataFrame, n_periods: int) -> DataFrame:
    means_sql = ", ".join(f"avg(filled[{i}])" for i in range(n_periods))
    series_hash = F.xxhash64("filled")
    clusters = assignments.groupBy("cluster_no").agg(
        F.min("id_parcel").alias("cluster_id"),
        F.expr(f"array({means_sql})").alias("mean"),
        (F.min(series_hash) != F.max(series_hash)).alias("is_mixed"),
    )
    # Safe to broadcast: one row per cluster, regardless of the number of parcels.
    joined = assignments.join(F.broadcast(clusters), "cluster_no")
    return joined.withColumn("distance", distance(F.col("filled"), F.col("mean")))


def _fill_empty_clusters(
    assignments: DataFrame, n_periods: int, n_clusters: int
) -> DataFrame:
    """Fill each empty cluster by reassigning the series farthest from its current centroid."""
    nonempty_clusters = {
        row.cluster_no for row in assignments.select("cluster_no").distinct().collect()
    }
    for empty_cluster in sorted(set(range(n_clusters)) - nonempty_clusters):
        candidates = _with_centroid_distance(assignments, n_periods).filter("is_mixed")
        farthest = candidates.orderBy(F.desc("distance"), "id_parcel").first()
        if farthest is None:
            break
        should_reassign = F.col("filled") == F.lit(farthest.filled)
        assignments = assignments.withColumn(
            "cluster_no",
            F.coalesce(F.when(should_reassign, empty_cluster), "cluster_no"),
        )
    return assignments
