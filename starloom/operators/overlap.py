"""Find pairs of movies with highly overlapping audiences using fixed-size sketches.

Pairs that match in several MinHash LSH bands become candidates, full signatures filter out the unlikely ones,
and finer one-permutation sketches (Li, Owen and Zhang, 2012) estimate the overlap of the rest. All sketches use
min aggregates, which pre-aggregate under any skew. Large LSH buckets are salted to spread them across tasks.
"""

from __future__ import annotations

from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starloom.functions.ratings import USER_MOVIE_KEY
from starloom.operators.joins import salted_join
from starloom.runtime import materialize

ROWS_PER_BAND, MIN_AGREEING_BANDS = 2, 2
PAIRS_PER_TILE = 10_000
TARGET_RECALL = 0.995
N_BINS = 4_096
# An estimate based on N_BINS bins has a standard error below 0.008.
OVERLAP_MARGIN = 0.015


def estimate_audience_overlaps(
    ratings: DataFrame, min_overlap: float, min_users: int
) -> DataFrame:
    """Return pairs ``movie_id < other_movie_id`` with both audience sizes and the Jaccard estimate ``approx_overlap``.

    The band count is tuned so that a pair at ``min_overlap`` becomes a candidate with probability ``TARGET_RECALL``.
    """
    n_bands = _compute_num_bands(min(min_overlap, 0.9) ** ROWS_PER_BAND)
    user_movies = materialize(ratings.select(*USER_MOVIE_KEY).distinct())
    minhash_sql = ", ".join(
        f"min(hash({seed}, user_id))" for seed in range(n_bands * ROWS_PER_BAND)
    )
    movies = user_movies.groupBy("movie_id").agg(
        F.count("*").alias("n_users"), expr(f"array({minhash_sql}) signature")
    )
    movies = materialize(movies.filter(col("n_users") >= min_users))

    band_hash = xxhash64(
        "band", F.slice("signature", col("band") * ROWS_PER_BAND + 1, ROWS_PER_BAND)
    )
    bands = movies.withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
    bands = bands.select(band_hash.alias("key"), "movie_id", "n_users")
    bands = materialize(
        bands.join(bands.groupBy("key").count().filter("count > 1"), "key")
    )
    salt = pmod(
        xxhash64("movie_id"), least("count", ceil(F.pow("count", 2) / PAIRS_PER_TILE))
    )
    threshold = min_overlap - OVERLAP_MARGIN
    size_filter = least("n_users", "other_n_users") >= threshold * greatest(
        "n_users", "other_n_users"
    )
    candidates = salted_join(
        bands,
        _prefix_other_columns(bands).withColumnRenamed("other_key", "key"),
        "key",
        salt,
    )
    candidates = candidates.filter(
        (col("movie_id") < col("other_movie_id")) & size_filter
    )
    candidates = (
        candidates.groupBy("movie_id", "other_movie_id")
        .count()
        .filter(col("count") >= MIN_AGREEING_BANDS)
    )

    signature_similarity = size(array_intersect("signature", "other_signature")) / size(
        "signature"
    )
    likely_pairs = (
        _join_both_movies(candidates, movies)
        .filter(signature_similarity >= min_overlap / 2)
        .drop("signature", "other_signature")
    )
    n_matching_bins = size(array_intersect("minima", "other_minima"))
    overlap = n_matching_bins / size(array_union("bins", "other_bins"))
    return (
        _join_both_movies(likely_pairs, _build_minhash_sketches(user_movies, movies))
        .select(
            "movie_id",
            "other_movie_id",
            "n_users",
            "other_n_users",
            overlap.alias("approx_overlap"),
        )
        .filter(col("approx_overlap") >= threshold)
    )


def _compute_num_bands(match_prob: float) -> int:
    """Return the fewest bands that reach ``TARGET_RECALL`` if each matches with probability ``match_prob``."""

    def false_negative_rate(n: int) -> float:
        return sum(
            comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(MIN_AGREEING_BANDS)
        )

    return next(
        n
        for n in count(MIN_AGREEING_BANDS)
        if false_negative_rate(n) <= 1 - TARGET_RECALL
    )


def _build_minhash_sketches(user_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's one-permutation sketch: its non-empty bins and the minimum user hash in each."""
    hashed = user_movies.select("movie_id", xxhash64("user_id").alias("hash"))
    bin_minima = hashed.groupBy("movie_id", pmod("hash", lit(N_BINS)).alias("bin")).agg(
        F.min("hash").alias("hash")
    )
    sketch_aggs = collect_list("bin").alias("bins"), collect_list("hash").alias(
        "minima"
    )
    return materialize(
        bin_minima.join(movies, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(*sketch_aggs)
    )


def _join_both_movies(candidates: DataFrame, movies: DataFrame) -> DataFrame:
    return candidates.join(movies, "movie_id").join(
        _prefix_other_columns(movies), "other_movie_id"
    )


def _prefix_other_columns(movies: DataFrame) -> DataFrame:
    return movies.toDF(*(f"other_{column}" for column in movies.columns))
