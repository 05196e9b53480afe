"""Deterministic k-means with no empty clusters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct

from starloom.functions import arrays
from starloom.functions.vectors import distance

MIN_PARTITIONS = 8
POINTS_PER_PARTITION = 1_000_000
MAX_ITERATIONS = 40
TOLERANCE = 0.01


def k_means(points: DataFrame, rank: int, k: int, seed: int) -> DataFrame:
    """Cluster rows by ``features`` and add the zero-based cluster id as ``segment``. Equal vectors share a cluster.

    Initialization samples per partition, so the distinct vectors are repartitioned and sorted to make
    their layout depend only on the data.
    """
    n_partitions = max(MIN_PARTITIONS, math.ceil(points.count() / POINTS_PER_PARTITION))
    distinct_points = (
        points.groupBy("features")
        .agg(count("*").cast("double").alias("weight"))
        .repartition(n_partitions, "features")
        .sortWithinPartitions("features")
        .withColumn("point", array_to_vector("features"))
        .persist()
    )
    try:
        centroids = [
            row.features for row in distinct_points.orderBy("features").head(k + 1)
        ]
        if len(centroids) > k:
            estimator = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
            model = (
                estimator.setFeaturesCol("point")
                .setWeightCol("weight")
                .fit(distinct_points)
            )
            centroids = _reseed_empty_clusters(
                [centroid.tolist() for centroid in model.clusterCenters()],
                distinct_points,
                rank,
                k,
            )
    finally:
        distinct_points.unpersist()
    return _assign_clusters(points, centroids or [[0.0] * rank])


def _reseed_empty_clusters(
    centroids: list[list[float]], distinct_points: DataFrame, rank: int, k: int
) -> list[list[float]]:
    """Reseed missing or empty clusters with the points farthest from their assigned centroids."""
    farthest = F.max(struct(distance("features", "centre", rank), "features")).alias(
        "worst"
    )
    while True:
        assigned = _assign_clusters(distinct_points, centroids).withColumn(
            "centre", lit(centroids)[col("segment")]
        )
        non_empty = (
            assigned.groupBy("segment").agg(farthest).orderBy("segment").collect()
        )
        if len(non_empty) == k:
            return centroids
        centroids = [
            *(centroids[row.segment] for row in non_empty),
            max(row.worst for row in non_empty).features,
        ]


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``. Ties go to the lowest index."""

    def find_nearest_centroid(features: pa.Array) -> pa.Array:
        vectors = arrays.flat(features).reshape(-1, len(centroids[0]))
        squared_distances = [
            np.square(vectors - centroid).sum(axis=1) for centroid in centroids
        ]
        return pa.array(np.argmin(squared_distances, axis=0), pa.int32())

    return points.withColumn(
        "segment", arrow_udf(find_nearest_centroid, "int")("features")
    )
