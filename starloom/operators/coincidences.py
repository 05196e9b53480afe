"""Find pairs of accounts that gave movies the same rating at about the same time, excluding bursts.

Random matches grow quadratically with traffic, so individual matches are never materialized as rows. They are
shuffled as packed arrays from the task that finds them to the task that counts them, and only aggregates are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from starloom.functions import arrays
from starloom.functions.ratings import (
    MAX_TIMESTAMP,
    USER_MOVIE_KEY,
    assign_block,
    integer_divide,
)

RATINGS_PER_GROUP = 400_000
MATCHES_PER_CHUNK = 1 << 20
GAPS_PER_SPAN = 128
MATCH_DTYPE = np.dtype([("one", "i8"), ("other", "i8"), ("movie", "i8")])


def count_matches(
    ratings: DataFrame, max_gap: int, max_followers: int, at_least: int
) -> DataFrame:
    """Return ``one, other, n_movies`` for account pairs that match on ``at_least`` or more distinct movies.

    A rating followed by more than ``max_followers`` matches is not paired with them; together they form a *burst*.
    Rows where ``one`` equals ``other`` count the movies that account rated in a burst. Timestamps must be in the valid range.
    """
    n_groups = max(2, math.ceil(ratings.count() / RATINGS_PER_GROUP))
    max_gap = min(max_gap, MAX_TIMESTAMP)
    # Replicate ratings near the start of a time window to the previous window, to catch matches across the boundary.
    windows = array(
        *(
            integer_divide(col("rated_at") - lookback, GAPS_PER_SPAN * max_gap)
            for lookback in (0, max_gap)
        )
    )
    windowed = ratings.select(
        *USER_MOVIE_KEY,
        "rating",
        "rated_at",
        explode(array_distinct(windows)).alias("span"),
    )
    windowed = windowed.withColumn(
        "group", assign_block("movie_id", "rating", "span", blocks=n_groups)
    ).drop("span")

    def emit_bucketed_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matches in _matches(pa.Table.from_batches(batches), max_gap, max_followers):
            yield _bucket_matches(matches, n_groups)

    return (
        windowed.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(emit_bucketed_matches, "bucket int, matches binary")
        .repartitionById(n_groups, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_bucket_matches(bucket, at_least),
            "one long, other long, n_movies long",
        )
    )


def _matches(
    ratings: pa.Table, max_gap: int, max_followers: int
) -> Iterator[np.ndarray]:
    users, movies, stars, times = (
        arrays.to_numpy_array(ratings[name])
        for name in (*USER_MOVIE_KEY, "rating", "rated_at")
    )
    order = np.lexsort((times, stars, movies))
    users = users[order]
    movies = movies[order]
    stars = stars[order]
    times = times[order]
    run_ids = np.cumsum(
        np.append(True, (movies[1:] != movies[:-1]) | (stars[1:] != stars[:-1]))
    )
    sort_keys = run_ids * (2 * MAX_TIMESTAMP + 1) + times
    row_indices = np.arange(len(users))
    n_followers = (
        np.searchsorted(sort_keys, sort_keys + max_gap, "right") - row_indices - 1
    )
    starts_burst = n_followers > max_followers
    in_burst = row_indices <= np.maximum.accumulate(
        np.where(starts_burst, row_indices + n_followers, -1)
    )
    yield _to_match_array(users[in_burst], users[in_burst], movies[in_burst])

    n_followers[starts_burst] = 0
    for start, size in zip(
        *arrays.find_runs(np.cumsum(n_followers) // MATCHES_PER_CHUNK)
    ):
        left_rows = np.repeat(
            row_indices[start : start + size], n_followers[start : start + size]
        )
        user_a = users[left_rows]
        user_b = users[left_rows + 1 + arrays.index_within_run(left_rows)]
        yield _to_match_array(
            np.minimum(user_a, user_b), np.maximum(user_a, user_b), movies[left_rows]
        )[user_a != user_b]


def _to_match_array(*fields: np.ndarray) -> np.ndarray:
    return np.column_stack(fields).view(MATCH_DTYPE).ravel()


def _bucket_matches(matches: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    pair_hashes = matches["one"].view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) + matches["other"].view(np.uint64)
    buckets = (
        pair_hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    ) % np.uint64(n_buckets)
    order = np.argsort(arrays.downcast_unsigned(buckets), kind="stable")
    starts, _ = arrays.find_runs(buckets[order])
    packed = arrays.pack_byte_shuffled(matches[order], starts)
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "matches": packed}
    )


def _count_bucket_matches(bucket: pa.Table, at_least: int) -> pa.Table:
    matches = arrays.unpack_byte_shuffled(bucket["matches"], MATCH_DTYPE)
    matches = matches[np.lexsort([matches[name] for name in MATCH_DTYPE.names[::-1]])]
    user_a, user_b, movie = (matches[name] for name in MATCH_DTYPE.names)
    is_new_pair = np.append(
        True, (user_a[1:] != user_a[:-1]) | (user_b[1:] != user_b[:-1])
    )
    starts = np.flatnonzero(is_new_pair)
    n_movies = np.add.reduceat(
        is_new_pair | np.append(True, movie[1:] != movie[:-1]), starts, dtype=np.int64
    )
    keep_mask = (n_movies >= at_least) | (user_a[starts] == user_b[starts])
    return pa.table(
        {
            "one": user_a[starts[keep_mask]],
            "other": user_b[starts[keep_mask]],
            "n_movies": n_movies[keep_mask],
        }
    )
