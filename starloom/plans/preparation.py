"""Prepare ratings for training: splits, dense ids, k-core filtering and connected components."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, lit

from starloom.functions.ratings import USER_MOVIE_KEY
from starloom.operators import graph, splits
from starloom.operators.current import current_ratings
from starloom.operators.dense_ids import dense_ids
from starloom.operators.pairs import mean_rating, n_rows
from starloom.runtime import materialize, resolve_output_folder
from starloom.sources.store import VersionedStore
from starloom.sources.tables import (
    read_all_valid_ratings,
    read_valid_ratings,
    read_table,
)


def split_three_way(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: Mapping[str, float] = splits.THREE_WAY_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Split the ratings by ``weights`` (6:2:2 by default) and add the profiles to the training set.

    The output is partitioned by ``split``, e.g. ``split=train``.
    """
    profiles = read_valid_ratings(spark, data_dir, "profiles")
    split_df = splits.split_ratings(
        read_valid_ratings(spark, data_dir), profiles, weights, seed
    )
    return _commit_splits(split_df, resolve_output_folder(spark, output, "splits"))


def split_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings 7:3 for a final model that is already tuned and needs no validation set."""
    split_df = splits.split_ratings(
        read_valid_ratings(spark, data_dir), weights=splits.HOLDOUT_30_WEIGHTS
    )
    return _commit_splits(
        split_df.drop("source"), resolve_output_folder(spark, output, "holdout")
    )


def split_leave_last_out(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out each user's two most recently rated movies to avoid temporal leakage within a user."""
    latest_ratings = materialize(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )
    return _commit_splits(
        splits.leave_last_out(latest_ratings),
        resolve_output_folder(spark, output, "last-out"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size and the number of its rows whose user or movie is not in the training set."""
    pairs = splits.split_pairs(
        read_valid_ratings(spark, data_dir),
        read_valid_ratings(spark, data_dir, "profiles"),
    )
    train = splits.part(pairs, splits.TRAIN)
    for key in USER_MOVIE_KEY:
        train_ids = train.select(key, lit(True).alias(f"trained_{key}")).distinct()
        pairs = pairs.join(train_ids, key, "left")
    is_unscorable = isnull("trained_user_id") | isnull("trained_movie_id")
    return pairs.groupBy("split").agg(
        n_rows().alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        mean_rating().alias("mean_rating"),
        n_rows(is_unscorable).alias("n_unscorable"),
    )


def dense_id_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign zero-based user and movie ids for tools that need 32-bit ids, and store the id mappings."""
    index = materialize(dense_ids(read_all_valid_ratings(spark, data_dir)))
    mappings = {
        f"{kind}_ids": index.filter(col("kind") == kind) for kind in ("user", "movie")
    }
    VersionedStore(spark, resolve_output_folder(spark, output, "dense-ids")).commit(
        mappings
    )
    return index


def dense_core(
    spark: SparkSession, data_dir: str, min_movies: int = 20, min_users: int = 5
) -> DataFrame:
    """Return the k-core: users with at least ``min_movies`` movies, and movies with at least ``min_users`` such users."""
    return graph.compute_k_core(
        read_valid_ratings(spark, data_dir), min_movies, min_users
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Scores across components are meaningless."""
    return graph.components(read_all_valid_ratings(spark, data_dir))


def _commit_splits(split_df: DataFrame, output: str) -> DataFrame:
    store = VersionedStore(split_df.sparkSession, output)
    return store.commit({"splits": split_df}, partition_by="split").read("splits")
