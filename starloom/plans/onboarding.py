"""Evaluate the saved model on new users as a function of profile size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from starloom.functions import arrays, ridge
from starloom.operators.current import current_ratings
from starloom.operators.fold_in import DEFAULT_REG_PARAM, build_equation_aggregates
from starloom.operators.model import MOVIE_TABLE, infer_rank, read_factors
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize
from starloom.sources.tables import read_table

ERROR_SCHEMA = "profile_size int, n_users long, n_test long, squared double, baseline double, user_rmse double"


def evaluate_new_user_profiles(
    spark: SparkSession, data_dir: str, max_size: int = 20
) -> DataFrame:
    """Fold in users from only their first 1 to ``max_size`` ratings and compute RMSE on their later ratings.

    All profile sizes share the same users and test ratings. The baseline predicts the profile's mean rating.
    Test ratings are aggregated into normal equations, so even a very active user takes only one row.
    """
    movie_factors = read_factors(spark, data_dir, MOVIE_TABLE)
    rank = infer_rank(movie_factors)
    ratings = materialize(
        current_ratings(read_table(spark, data_dir, "ratings")).join(
            movie_factors, "movie_id", "left_semi"
        )
    )
    sums = array(
        F.sum("rating"), F.sum(col("rating") ** 2), *build_equation_aggregates(rank)
    ).alias("sums")
    user_totals = (
        ratings.join(movie_factors, "movie_id")
        .groupBy("user_id")
        .agg(sums, count("*").alias("n"))
    )
    earliest_ratings = top_k_per_group(
        ratings, ["user_id"], [asc_nulls_first("rated_at"), asc("movie_id")], max_size
    )
    profile = sort_array(collect_list(struct("position", "rating", "features"))).alias(
        "profile"
    )
    profiles = (
        earliest_ratings.join(movie_factors, "movie_id").groupBy("user_id").agg(profile)
    )
    users = profiles.join(user_totals.filter(col("n") > max_size), "user_id").select(
        "sums",
        col("profile.rating").alias("ratings"),
        flatten("profile.features").alias("vectors"),
    )

    partial_errors = users.mapInArrow(
        partial(_compute_partial_errors, rank=rank), ERROR_SCHEMA
    )
    profile_sizes = spark.range(1, max_size + 1).select(
        col("id").cast("int").alias("profile_size")
    )
    n_users = zeroifnull(F.sum("n_users"))
    n_test = zeroifnull(F.sum("n_test"))
    return (
        profile_sizes.unionByName(partial_errors, allowMissingColumns=True)
        .groupBy("profile_size")
        .agg(
            n_users.alias("n_users"),
            n_test.alias("n_test"),
            sqrt(try_divide(F.sum("squared"), n_test)).alias("rmse"),
            sqrt(try_divide(F.sum("baseline"), n_test)).alias("baseline_rmse"),
            try_divide(F.sum("user_rmse"), n_users).alias("mean_user_rmse"),
        )
    )


def _compute_partial_errors(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's error sums per profile size, computed from user totals minus the profile ratings."""
    upper_indices = np.triu_indices(rank)
    for batch in filter(len, batches):
        sums = arrays.to_matrix(batch["sums"])
        ratings = arrays.to_matrix(batch["ratings"])
        movie_vectors = arrays.flat(batch["vectors"]).reshape(*ratings.shape, rank)
        test_sum = sums[:, 0] - ratings.sum(axis=1)
        test_sum_sq = sums[:, 1] - np.square(ratings).sum(axis=1)
        n_test = sums[:, 2] - ratings.shape[1]
        test_moment = sums[:, 3 : 3 + rank] - np.einsum(
            "un,unk->uk", ratings, movie_vectors
        )
        test_gram = np.empty((len(sums), rank, rank))
        test_gram[:, upper_indices[0], upper_indices[1]] = test_gram[
            :, upper_indices[1], upper_indices[0]
        ] = sums[:, 3 + rank :]
        test_gram -= movie_vectors.transpose(0, 2, 1) @ movie_vectors
        rows = []
        for n in range(1, ratings.shape[1] + 1):
            profile_vectors = movie_vectors[:, :n]
            profile_mean = ratings[:, :n].mean(axis=1)
            moment = np.einsum("un,unk->uk", ratings[:, :n], profile_vectors)
            penalty = np.full(len(sums), DEFAULT_REG_PARAM * n)
            user_vectors = ridge.solve_normal_equations(
                profile_vectors.transpose(0, 2, 1) @ profile_vectors, moment, penalty
            ).vectors
            predicted_sum_sq = np.einsum(
                "uk,ukl,ul->u", user_vectors, test_gram, user_vectors
            )
            model_sse = (
                test_sum_sq
                - 2 * np.einsum("uk,uk->u", user_vectors, test_moment)
                + predicted_sum_sq
            ).clip(0)
            baseline_sse = (
                test_sum_sq - 2 * profile_mean * test_sum + n_test * profile_mean**2
            ).clip(0)
            user_rmse = np.sqrt(model_sse / n_test)
            rows.append(
                (
                    n,
                    len(sums),
                    int(n_test.sum()),
                    model_sse.sum(),
                    baseline_sse.sum(),
                    user_rmse.sum(),
                )
            )
        profile_sizes, *metric_columns = zip(*rows, strict=True)
        column_names = [column.split()[0] for column in ERROR_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array(profile_sizes, pa.int32()), *map(list, metric_columns)],
            column_names,
        )
