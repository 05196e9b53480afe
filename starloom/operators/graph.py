"""Graph algorithms on the bipartite user-movie rating graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from starloom.functions import arrays
from starloom.functions.ratings import (
    ENTITY_KINDS,
    USER_MOVIE_KEY,
    explode_user_and_movie,
)
from starloom.runtime import ScratchTable, broadcast_if_small, materialize

BATCHES_PER_CONTRACTION = 200


def compute_k_core(ratings: DataFrame, min_movies: int, min_users: int) -> DataFrame:
    """Return the largest set of distinct user-movie pairs in which every user and movie meets its minimum degree.

    Nodes below the minimum are pruned until convergence, with no iteration limit. Each iteration
    only decrements the degrees of their neighbours; the edges are materialized once.
    """
    edges = materialize(ratings.select(*USER_MOVIE_KEY).distinct())
    scratch = ScratchTable(ratings.sparkSession)
    degrees = scratch.write(
        edges.select(explode_user_and_movie())
        .groupBy("kind", "id")
        .agg(count("*").alias("degree"))
    )
    below_min_degree = col("degree") < when(
        col("kind") == "user", min_movies
    ).otherwise(min_users)

    def select_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(col("kind") == kind).selectExpr(
            f"id AS {kind}_id", f"degree AS {kind}_degree"
        )

    while not degrees.filter(below_min_degree).isEmpty():
        frontier = broadcast_if_small(degrees.filter(below_min_degree))
        neighbours = (
            edges.join(
                select_kind(frontier, kind), f"{kind}_id", "left_semi"
            ).selectExpr(f"'{other}' kind", f"{other}_id id")
            for kind, other in (ENTITY_KINDS, ENTITY_KINDS[::-1])
        )
        decrements = DataFrame.union(*neighbours).groupBy("kind", "id").count()
        remaining = degrees.filter(~below_min_degree).join(
            decrements, ["kind", "id"], "left"
        )
        degrees = scratch.write(
            remaining.selectExpr("kind", "id", "degree - zeroifnull(count) AS degree")
        )
    core_edges = edges.join(select_kind(degrees, "user"), "user_id").join(
        select_kind(degrees, "movie"), "movie_id"
    )
    return core_edges.select(*USER_MOVIE_KEY, "user_degree", "movie_degree")


def components(ratings: DataFrame) -> DataFrame:
    """Return the connected component of every user and movie as ``kind, id, component, n_users, n_movies``.

    A component is identified by its lowest user id. Each user is first contracted into one of their
    movies, which leaves a much smaller movie-only graph. Its nodes are hashes of the movie ids, which
    are as unique as the ids but pseudo-randomly ordered along any path.
    """
    user_nodes = materialize(
        ratings.groupBy("user_id").agg(F.min(xxhash64("movie_id")).alias("node"))
    )
    edges = materialize(
        ratings.join(user_nodes, "user_id").select("node", "movie_id").distinct()
    )
    leaders = find_connected_components(
        edges.select(col("node").alias("a"), xxhash64("movie_id").alias("b"))
    )
    users = user_nodes.select(
        lit("user").alias("kind"), col("user_id").alias("id"), "node"
    )
    movies = edges.select(lit("movie"), "movie_id", xxhash64("movie_id")).distinct()
    nodes = materialize(relabel_nodes(users.union(movies), "node", leaders))
    is_user = col("kind") == "user"
    component_sizes = nodes.groupBy("node").agg(
        F.min(when(is_user, col("id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return nodes.join(component_sizes, "node").drop("node")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, leader`` for the edges ``a, b``, where ``leader`` represents the node's connected component.

    Uses star contraction. Each batch of edges is reduced to stars centred on their lowest nodes, each node
    is merged into its lowest centre, and the centres linked this way are contracted recursively. Even a long
    path shrinks by a constant factor per round, provided that node ids are randomly ordered, as hashes are.
    """
    stars = materialize(edges.mapInArrow(_contract_to_stars, "node long, centre long"))
    leaders = materialize(stars.groupBy("node").agg(F.min("centre").alias("leader")))
    centre_edges = relabel_nodes(stars.join(leaders, "node"), "centre", leaders).filter(
        "centre != leader"
    )
    centre_edges = materialize(
        centre_edges.selectExpr("centre AS a", "leader AS b").distinct()
    )
    return (
        leaders
        if centre_edges.isEmpty()
        else relabel_nodes(leaders, "leader", find_connected_components(centre_edges))
    )


def relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        col("node").alias(column), col("leader").alias("relabelled")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("relabelled", column)).select(*df.columns)


def merge_stars(centre: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each node's lowest reachable node, given its current ``centre`` and the 2 x n edge array ``ends``."""
    while (is_cross_edge := centre[ends[0]] != centre[ends[1]]).any():
        ends = centre[ends[:, is_cross_edge]]
        np.minimum.at(centre, ends.max(axis=0), ends.min(axis=0))
        while (centre[centre] != centre).any():
            centre = centre[centre]
    return centre


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while group := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.hstack(
            [
                [arrays.to_numpy_array(batch["a"]), arrays.to_numpy_array(batch["b"])]
                for batch in group
            ]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes[merge_stars(np.arange(len(nodes)), endpoints)],
            }
        )
