"""Schemas and readers for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.ratings import USER_MOVIE_KEY, is_valid_rating

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "unscreened_ratings": RATINGS_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "links": "movie_id bigint, imdb_id string, tmdb_id bigint",
    "tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "profiles": "batch_id bigint, line_no bigint, user_id bigint, movie_id bigint, rating double",
    "user_factors": "user_id bigint, features array<double>",
    "movie_factors": "movie_id bigint, features array<double>",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "profile_lines": LINES_SCHEMA,
    "archives": "archive_id bigint, file_name string, content binary",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, which may be a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_valid_ratings(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> DataFrame:
    """Read the rows of ``ratings`` or ``profiles`` that have a valid rating, including duplicates."""
    return read_table(spark, data_dir, table).filter(is_valid_rating())


def read_all_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_id, movie_id, rating`` for the valid ratings in both ``ratings`` and ``profiles``."""
    return _read_ratings_and_profiles(spark, data_dir).filter(is_valid_rating())


def read_seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_id, movie_id`` for every row of ``ratings`` and ``profiles``, even if its rating is invalid."""
    return _read_ratings_and_profiles(spark, data_dir).select(*USER_MOVIE_KEY)


def _read_ratings_and_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings").select(*USER_MOVIE_KEY, "rating")
    return ratings.union(
        read_table(spark, data_dir, "profiles").select(*USER_MOVIE_KEY, "rating")
    )
