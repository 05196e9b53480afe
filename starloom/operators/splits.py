"""Deterministic train, validation and test splits for ratings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, when

from starloom.functions.ratings import USER_MOVIE_KEY, hash_bucket, integer_divide
from starloom.operators.pairs import aggregate_weighted_pairs
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

THREE_WAY_WEIGHTS = {TRAIN: 6, VALIDATION: 2, TEST: 2}
HOLDOUT_30_WEIGHTS = {TRAIN: 7, TEST: 3}
HOLDOUT_20_WEIGHTS = {TRAIN: 8, TEST: 2}


def assign_split(
    weights: Mapping[str, float] = THREE_WAY_WEIGHTS, seed: int = 0
) -> Column:
    """Assign each row to a split by hashing its user and movie, in proportion to ``weights``.

    Unlike ``randomSplit``, the result does not depend on partitioning, row order or other rows, so
    task retries are deterministic and all ratings of a user-movie pair land in the same split.
    """
    if min(weights.values(), default=0) <= 0:
        raise ValueError(f"split weights must be positive: {weights}")
    rational_weights = [
        Fraction(weight).limit_denominator(10_000) for weight in weights.values()
    ]
    proportions = [weight / sum(rational_weights) for weight in rational_weights]
    n_buckets = math.lcm(10, *(proportion.denominator for proportion in proportions))
    bucket_counts = [int(proportion * n_buckets) for proportion in proportions]
    step = math.gcd(*bucket_counts)
    split_lookup = [
        name
        for name, count in zip(weights, bucket_counts)
        for _ in range(count // step)
    ]
    bucket = hash_bucket(*USER_MOVIE_KEY, seed=seed, buckets=n_buckets)
    return lit(split_lookup)[integer_divide(bucket, step).cast("int")]


def split_ratings(
    ratings: DataFrame,
    profiles: DataFrame | None = None,
    weights: Mapping[str, float] = THREE_WAY_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Assign ratings to splits and return ``user_id, movie_id, rating, source, split``.

    Profiles are appended to the training set after the split, so their users always get factor vectors.
    """
    rows = ratings.select(*USER_MOVIE_KEY, "rating", lit("ratings").alias("source"))
    rows = rows.withColumn("split", assign_split(weights, seed))
    if profiles is None:
        return rows
    profile_rows = profiles.select(
        *USER_MOVIE_KEY, "rating", lit("profiles").alias("source")
    )
    return rows.unionByName(profile_rows.withColumn("split", lit(TRAIN)))


def split_pairs(
    ratings: DataFrame,
    profiles: DataFrame | None = None,
    weights: Mapping[str, float] = THREE_WAY_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Return the same split as :func:`split_ratings`, as a materialized table of weighted pairs."""
    rows = ratings.select(*USER_MOVIE_KEY, "rating", lit("ratings").alias("source"))
    if profiles is not None:
        rows = rows.union(profiles.select(*USER_MOVIE_KEY, "rating", lit("profiles")))
    split = when(col("source") == "ratings", assign_split(weights, seed)).otherwise(
        TRAIN
    )
    return materialize(
        aggregate_weighted_pairs(rows, "source").withColumn("split", split)
    )


def part(split_rows: DataFrame, *split_names: str) -> DataFrame:
    return split_rows.filter(col("split").isin(*split_names))


def leave_last_out(current_ratings: DataFrame) -> DataFrame:
    """Add ``split``, holding out each user's latest rating for testing and the previous one for validation.

    Users with fewer than three ratings go entirely to training. Only three rows per user are ever ranked.
    """
    order = [desc_nulls_last("rated_at"), desc("movie_id")]
    latest = top_k_per_group(
        current_ratings.select(*USER_MOVIE_KEY, "rated_at"), ["user_id"], order, 3
    )
    latest_movie_ids = [
        F.max(when(col("position") == n, col("movie_id"))) for n in (1, 2)
    ]
    held_out = (
        latest.groupBy("user_id")
        .agg(
            latest_movie_ids[0].alias(TEST),
            latest_movie_ids[1].alias(VALIDATION),
            F.count("*").alias("n"),
        )
        .filter("n = 3")
    )
    split = (
        when(col("movie_id") == col(TEST), TEST)
        .when(col("movie_id") == col(VALIDATION), VALIDATION)
        .otherwise(TRAIN)
    )
    return current_ratings.join(held_out, "user_id", "left").select(
        *current_ratings.columns, split.alias("split")
    )
