"""Deduplicate repeated and out-of-order rows to the latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct, when

from starloom.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from starloom.sources.store import MergedTable


def current_ratings(ratings: DataFrame, *extra: Column) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by the highest rating.

    Null timestamps count as the oldest. Using ``max`` allows partial aggregation before the shuffle and
    makes the deduplication idempotent. ``extra`` holds additional aggregates over each pair's rows.
    """
    latest = F.max(struct("rated_at", "rating")).alias("newest")
    deduplicated = (
        ratings.filter(is_valid_rating()).groupBy(*USER_MOVIE_KEY).agg(latest, *extra)
    )
    return deduplicated.select(
        *USER_MOVIE_KEY, "newest.rating", "newest.rated_at", *deduplicated.columns[3:]
    )


CURRENT_RATINGS = MergedTable("ratings", current_ratings, lookup="user_id")


def get_latest_titles(movie_lines: DataFrame) -> DataFrame:
    """Return the title and genres from each movie's last parsed line, along with its line count."""
    latest = max_by(struct("title", "genres"), struct("file_id", "line_no")).alias(
        "last"
    )
    movies = movie_lines.groupBy("movie_id").agg(latest, count("*").alias("n_lines"))
    return movies.select("movie_id", "last.title", "last.genres", "n_lines")


def classify_change(existed: Column, has_changed: Column) -> Column:
    """Classify a row's upsert outcome as ``inserted``, ``updated`` or ``kept``."""
    return when(~existed, "inserted").when(has_changed, "updated").otherwise("kept")
