"""Approximate nearest neighbour search using a forest of randomly rotated k-d trees.

Each tree splits the points at quantiles, so its cells are balanced for any distribution. Spark
splits the data until a cell fits in one task, which then splits it into small leaves. Only points
in the same leaf are compared; the other trees recover most neighbours separated by a split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    explode,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from starloom.functions import arrays
from starloom.functions.vectors import projection
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import ScratchTable, materialize, get_shuffle_partitions

N_TREES = 6
POINTS_PER_CELL = 50_000
POINTS_PER_LEAF = 1_024
SPLIT_QUANTILE_ACCURACY = 1_000


def find_nearest_neighbours(
    points: DataFrame, rank: int, k: int, seed: int = 0
) -> DataFrame:
    """Return ``id, position, neighbour, distance`` for points given as ``id, features``.

    Distances are exact Euclidean distances, and ties are broken by the lower id. No split can
    separate identical vectors, so only ``k + 1`` duplicates of each are indexed. The remaining
    duplicates get the first ``k`` as their exact neighbours.
    """
    indexed_points = materialize(
        top_k_per_group(points, ["features"], [asc("id")], k + 1)
    )
    first_duplicates = indexed_points.filter(col("position") <= k).withColumnRenamed(
        "id", "neighbour"
    )
    duplicate_neighbours = points.join(
        indexed_points.select("id"), "id", "left_anti"
    ).join(first_duplicates, "features")
    neighbours = _search_forest(indexed_points.select("id", "features"), rank, k, seed)
    return neighbours.union(
        duplicate_neighbours.select("id", "position", "neighbour", lit(0.0))
    )


def _search_forest(points: DataFrame, rank: int, k: int, seed: int) -> DataFrame:
    spark = points.sparkSession
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(rng.normal(size=(N_TREES, rank, rank)))[0]
    n_cells = max(2, points.count() / POINTS_PER_CELL)
    depth = min(rank, math.ceil(math.log2(n_cells)))
    fan_out = math.ceil(n_cells ** (1 / depth))

    tree_id = explode(sequence(lit(0), lit(N_TREES - 1))).alias("tree")
    cells = points.select("*", tree_id).withColumn("cell", col("tree"))
    split_quantiles = percentile_approx(
        "along", [i / fan_out for i in range(1, fan_out)], SPLIT_QUANTILE_ACCURACY
    )
    child_index = size(F.filter("cuts", lambda boundary: boundary < col("along")))
    scratch = ScratchTable(spark)
    for axis in range(depth):
        projections = array(
            *(projection("features", rotation[axis]) for rotation in rotations)
        )
        projected = cells.withColumn("along", projections[col("tree")])
        boundaries = projected.groupBy("cell").agg(split_quantiles.alias("cuts"))
        cells = projected.join(boundaries, "cell").withColumn(
            "cell", col("cell") * fan_out + child_index
        )
        cells = scratch.write(cells.drop("along", "cuts"))

    candidates = (
        cells.repartitionById(get_shuffle_partitions(spark), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _search_cell(cell, rotations, k),
            "id long, distance double, neighbour long",
        )
    )
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    neighbour_lists = candidates.groupBy("id").agg(nearest.alias("nearest"))
    return neighbour_lists.select("id", posexplode("nearest")).select(
        "id", (col("pos") + 1).alias("position"), "col.neighbour", "col.distance"
    )


def _search_cell(cell: pa.Table, rotations: np.ndarray, k: int) -> pa.Table:
    cell = cell.sort_by("id")
    ids = arrays.to_numpy_array(cell["id"])
    vectors = arrays.to_matrix(cell["features"])
    rotated = vectors @ rotations[cell["tree"][0].as_py()].T
    leaf_results = []
    for leaf in _split_into_leaves(rotated, np.arange(len(ids))):
        points = vectors[leaf]
        similarity = 2 * points @ points.T - np.square(points).sum(axis=1)
        np.fill_diagonal(similarity, -np.inf)
        rows, columns, _ = arrays.top_k_per_row(similarity, k)
        distances = np.sqrt(np.square(points[rows] - points[columns]).sum(axis=1))
        leaf_results.append((ids[leaf[rows]], distances, ids[leaf[columns]]))
    return pa.table(
        list(map(np.concatenate, zip(*leaf_results))),
        names=["id", "distance", "neighbour"],
    )


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the highest-variance axis until each part fits in a leaf."""
    if len(indices) <= POINTS_PER_LEAF:
        yield np.sort(indices)
        return
    split_axis = points[indices].var(axis=0).argmax()
    for half in np.array_split(
        indices[np.argsort(points[indices, split_axis], kind="stable")], 2
    ):
        yield from _split_into_leaves(points, half)
