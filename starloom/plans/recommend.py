"""Generate recommendations from the saved model without retraining."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starloom.functions.ratings import USER_MOVIE_KEY, liked
from starloom.functions.text import genre_names, numbered_title
from starloom.functions.vectors import TIE_DECIMALS, dot, tie_key, unit_vector
from starloom.operators.fold_in import fold_in
from starloom.operators.matching import find_top_k_items
from starloom.operators.model import (
    MOVIE_TABLE,
    USER_TABLE,
    FactorModel,
    filter_to_catalogue,
    infer_rank,
    read_factors,
)
from starloom.plans.statistics import compute_damped_means
from starloom.runtime import materialize, resolve_output_folder, scratch_scope
from starloom.sources.delivered import (
    filter_valid_ids,
    load_catalogue,
    load_profiles,
    load_ratings,
)
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_seen_pairs, read_table, table_path

log = logging.getLogger(__name__)

LIST_COLUMNS = ["user_id", "position", "movie_id", "title", "score"]
EXACT_SHARE = 0.9


def with_titles(recs: DataFrame, catalogue: DataFrame) -> DataFrame:
    return recs.join(catalogue.select("movie_id", "title"), "movie_id").select(
        *LIST_COLUMNS
    )


def commit_recommendations(
    store: VersionedStore, recs: DataFrame, **other_tables: DataFrame
) -> DataFrame:
    """Commit ``recommendations`` sorted within partitions to enable data skipping on lookups by user."""
    sorted_recs = recs.sortWithinPartitions("user_id", "position")
    return store.commit({"recommendations": sorted_recs, **other_tables}).read(
        "recommendations"
    )


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, k: int, n_exact: int | None = None
) -> DataFrame:
    """Return the top ``k`` unseen catalogue movies for every user in the model."""
    model = FactorModel.load(spark, data_dir)
    movie_factors = filter_to_catalogue(
        model.movies, read_table(spark, data_dir, "movies")
    )
    return find_top_k_items(
        model.users,
        movie_factors,
        k,
        exclude=read_seen_pairs(spark, data_dir),
        n_exact=n_exact,
    )


@scratch_scope()
def recommend_all_users(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 50
) -> DataFrame:
    """Precompute and store the top ``k`` unseen movies, with titles, for every user in the model."""
    recs = with_titles(
        recommend_unseen_movies(spark, data_dir, k),
        read_table(spark, data_dir, "movies"),
    )
    return commit_recommendations(
        VersionedStore(spark, resolve_output_folder(spark, output, "recommendations")),
        recs,
    )


def list_for_user(
    spark: SparkSession,
    model_path: str,
    catalogue_path: str,
    ratings_path: str,
    profiles_path: str,
    user_id: int | None,
    k: int = 50,
) -> DataFrame:
    """Return one user's top ``k`` unseen movies as numbered title lines.

    The model is not modified. The result is empty if the user is not in the model.
    """
    model = FactorModel.load(spark, model_path)
    catalogue = load_catalogue(spark, catalogue_path)
    is_target_user = col("user_id") == lit(user_id).cast("bigint")
    inputs = load_ratings(spark, ratings_path), load_profiles(spark, profiles_path)
    seen = DataFrame.union(
        *(filter_valid_ids(validated).select(*USER_MOVIE_KEY) for validated in inputs)
    ).filter(is_target_user)
    recs = find_top_k_items(
        model.users.filter(is_target_user),
        filter_to_catalogue(model.movies, catalogue),
        k,
        exclude=seen,
    )
    return (
        with_titles(recs, catalogue)
        .withColumn("line", numbered_title())
        .orderBy("position")
    )


def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: int | None = None, k: int = 50
) -> DataFrame:
    """Return a user's recommendations, defaulting to the highest user id in both ``profiles`` and the saved model."""
    if user_id is None:
        known_profiles = read_table(spark, data_dir, "profiles").join(
            read_factors(spark, data_dir, USER_TABLE), "user_id"
        )
        user_id = known_profiles.agg(F.max("user_id")).first()[0]
    paths = (table_path(data_dir, table) for table in ("movies", "ratings", "profiles"))
    return list_for_user(spark, data_dir, *paths, user_id, k)


@scratch_scope()
def serve_profiles(
    spark: SparkSession,
    model_path: str,
    catalogue_path: str,
    profiles_path: str,
    output: str,
    k: int = 50,
) -> DataFrame:
    """Recommend from submitted profiles alone by folding in each user against the saved movie factors.

    The model is not modified. Users with no recommendations are written to ``unserved`` with a reason.
    """
    movie_factors = read_factors(spark, model_path, MOVIE_TABLE)
    catalogue = load_catalogue(spark, catalogue_path)
    profiles = load_profiles(spark, profiles_path)
    seen = filter_valid_ids(profiles).select(*USER_MOVIE_KEY)
    user_factors = materialize(
        fold_in(
            profiles.good, movie_factors, "user_id", infer_rank(movie_factors)
        ).drop("n_ratings")
    )
    recs = find_top_k_items(
        user_factors,
        filter_to_catalogue(movie_factors, catalogue),
        k,
        exclude=seen,
        decimals=TIE_DECIMALS,
    )
    recs = materialize(with_titles(recs, catalogue))

    reason = when(isnull("features"), "no valid rating of a known movie").otherwise(
        "no unseen movie"
    )
    unserved = (
        seen.select("user_id")
        .distinct()
        .join(recs.filter("position = 1"), "user_id", "left_anti")
        .join(user_factors, "user_id", "left")
        .select("user_id", reason.alias("reason"))
    )
    store = VersionedStore(spark, output)
    committed_recs = commit_recommendations(store, recs, unserved=unserved)
    if log.isEnabledFor(logging.INFO):
        log.info("%d profile users got no list", store.read("unserved").count())
    return committed_recs


def recommend_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend 50 movies to each user in ``profiles`` from the saved model, without retraining."""
    catalogue_path, profiles_path = (
        table_path(data_dir, table) for table in ("movies", "profiles")
    )
    return serve_profiles(
        spark,
        data_dir,
        catalogue_path,
        profiles_path,
        resolve_output_folder(spark, output, "new-users"),
    )


def recommend_profile_lists(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Return numbered title lines for each batch and known user, excluding all movies in that batch."""
    model = FactorModel.load(spark, data_dir)
    catalogue, profiles = (
        read_table(spark, data_dir, table) for table in ("movies", "profiles")
    )
    batch_users = (
        profiles.select("batch_id", "user_id").distinct().join(model.users, "user_id")
    )
    batch_movies = profiles.select("batch_id", "movie_id")
    recs = find_top_k_items(
        batch_users,
        filter_to_catalogue(model.movies, catalogue),
        k,
        exclude=batch_movies,
    )
    return recs.join(catalogue, "movie_id").select(
        "batch_id",
        "user_id",
        "position",
        "movie_id",
        "score",
        numbered_title().alias("line"),
    )


def recommend_cold_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend the top-rated unseen movies to cold-start users who are not in the model.

    The damped mean ratings are treated as a rank-1 model in which every user has the vector ``[1]``.
    """
    catalogue = read_table(spark, data_dir, "movies")
    movie_scores = compute_damped_means(read_table(spark, data_dir, "ratings")).join(
        catalogue, "movie_id", "left_semi"
    )
    known_users = read_factors(spark, data_dir, USER_TABLE).select("user_id")
    seen = materialize(
        read_seen_pairs(spark, data_dir)
        .distinct()
        .join(known_users, "user_id", "left_anti")
    )
    recs = find_top_k_items(
        seen.select("user_id").distinct().withColumn("features", array(lit(1.0))),
        movie_scores.select("movie_id", array("score").alias("features")),
        k,
        exclude=seen,
        decimals=TIE_DECIMALS,
    )
    return with_titles(recs, catalogue)


def recommend_by_genre(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` unseen movies for each user and genre."""
    model = FactorModel.load(spark, data_dir)
    movie_genres = read_table(spark, data_dir, "movies").select(
        "movie_id", genre_names().alias("shelves")
    )
    movie_factors = model.movies.join(
        movie_genres.filter(size("shelves") > 0), "movie_id"
    )
    recs = find_top_k_items(
        model.users, movie_factors, k, exclude=read_seen_pairs(spark, data_dir)
    )
    return recs.withColumnRenamed("shelf", "genre")


def recommend_diverse(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    max_per_genre: int = 3,
    pool: int = 50,
) -> DataFrame:
    """Greedily select up to ``k`` of each user's top ``pool`` movies, with at most ``max_per_genre`` per genre."""
    movie_genres = read_table(spark, data_dir, "movies").select(
        "movie_id", genre_names().alias("genres")
    )
    candidate = struct(
        col("position").alias("base_position"), "movie_id", "score", "genres"
    )
    candidate_pools = (
        recommend_unseen_movies(spark, data_dir, pool)
        .join(movie_genres, "movie_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list(candidate)).alias("pool"))
    )

    def append_if_eligible(acc: Column, movie: Column) -> Column:
        def is_at_genre_limit(genre: Column) -> Column:
            same_genre_movies = F.filter(
                acc, lambda other: array_contains(other["genres"], genre)
            )
            return size(same_genre_movies) >= max_per_genre

        should_skip = (size(acc) >= k) | exists(movie["genres"], is_at_genre_limit)
        return when(should_skip, acc).otherwise(array_append(acc, movie))

    selected = aggregate("pool", F.slice("pool", 1, 0), append_if_eligible)
    return candidate_pools.select("user_id", posexplode(selected)).select(
        "user_id",
        (col("pos") + 1).alias("position"),
        "col.movie_id",
        "col.base_position",
        "col.score",
    )


def audience_for_movies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """For each catalogue movie, return the top ``k`` users by predicted rating who have not seen it."""
    model = FactorModel.load(spark, data_dir)
    movie_factors = filter_to_catalogue(
        model.movies, read_table(spark, data_dir, "movies")
    )
    return find_top_k_items(
        movie_factors,
        model.users,
        k,
        read_seen_pairs(spark, data_dir),
        item_key="user_id",
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Explain each recommendation with the most similar movie that the user liked, by cosine similarity.

    Each liked movie is joined only to that user's ``k`` recommendations. The inner join lets adaptive
    query execution (AQE) split skewed partitions on either side. Grouping by a struct preserves that
    optimisation: plain grouping keys would make the aggregation depend on the join's partitioning by user.
    """
    model = FactorModel.load(spark, data_dir)
    unit_vectors = filter_to_catalogue(
        model.movies, read_table(spark, data_dir, "movies")
    ).select("movie_id", unit_vector("features", model.rank).alias("direction"))
    ratings, profiles = (
        read_table(spark, data_dir, table) for table in ("ratings", "profiles")
    )
    liked_movies = (
        ratings.filter(liked())
        .select(*USER_MOVIE_KEY)
        .union(profiles.filter(liked()).select(*USER_MOVIE_KEY))
        .distinct()
        .join(unit_vectors.filter(isnotnull("direction")), "movie_id")
        .withColumnsRenamed({"movie_id": "liked_id", "direction": "liked_direction"})
    )
    cosine = col("cosine")
    sort_key = struct((-tie_key(cosine)).alias("key"), "liked_id", cosine)
    recs = materialize(
        recommend_unseen_movies(spark, data_dir, k)
        .join(unit_vectors, "movie_id")
        .drop("score")
    )
    explanations = (
        liked_movies.join(recs.filter(isnotnull("direction")), "user_id")
        .withColumn("cosine", dot("direction", "liked_direction", model.rank))
        .groupBy(struct(*USER_MOVIE_KEY).alias("pair"))
        .agg(F.min(sort_key).alias("reason"))
        .select("pair.*", "reason")
    )
    return recs.join(explanations, USER_MOVIE_KEY, "left").select(
        "user_id",
        "position",
        "movie_id",
        col("reason.liked_id").alias("because_movie_id"),
        col("reason.cosine").alias("similarity"),
    )


def approx_recommend_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each user's approximate top ``k`` unseen movies, scoring only part of the catalogue.

    The search for a user stops once the first 90% of their list is provably exact, so that guarantee
    holds for any model and catalogue. The remaining positions hold the best movies scored so far.
    """
    return recommend_unseen_movies(
        spark, data_dir, k, n_exact=math.ceil(EXACT_SHARE * k)
    )
