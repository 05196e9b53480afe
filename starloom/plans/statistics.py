"""Descriptive reports on movies, users, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    percentile,
    size,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    when,
)

from starloom.functions.ratings import (
    USER_MOVIE_KEY,
    has_valid_timestamp,
    liked,
    utc_month,
)
from starloom.functions.text import (
    normalize_text,
    genre_names,
    release_decade,
    release_year,
    title_without_year,
)
from starloom.functions.vectors import tie_key
from starloom.operators.current import current_ratings
from starloom.operators.ranking import top_k_per_group, with_index
from starloom.runtime import materialize, resolve_output_folder
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_valid_ratings, read_table

DEFAULT_PRIOR_VOTES = 25
UNKNOWN = "unknown"
SKETCH_SIZE_BITS = 14


def compute_damped_means(
    ratings: DataFrame, prior_votes: int = DEFAULT_PRIOR_VOTES
) -> DataFrame:
    """Return ``movie_id, n_users, score``, where ``score`` is the Bayesian average of the current ratings.

    Each user counts once per movie. Adding ``prior_votes`` ratings at the global mean keeps movies
    with few ratings from ranking too high.
    """
    totals = current_ratings(ratings).groupBy("movie_id")
    totals = materialize(
        totals.agg(count("*").alias("n_users"), F.sum("rating").alias("total"))
    )
    global_mean = lit(totals.agg(F.sum("total") / F.sum("n_users")).first()[0]).cast(
        "double"
    )
    score = (col("total") + prior_votes * global_mean) / (col("n_users") + prior_votes)
    return totals.select("movie_id", "n_users", score.alias("score"))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each rated movie. The exact median is derived from a rating histogram."""
    ratings = read_valid_ratings(spark, data_dir)
    summary_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("stddev_rating"),
    )
    histogram = ratings.groupBy("movie_id", "rating").agg(count("*").alias("n"))
    distribution_stats = histogram.groupBy("movie_id").agg(
        percentile("rating", 0.5, col("n")).alias("median_rating"),
        (F.sum(col("n") * liked().cast("int")) / F.sum("n")).alias("share_liked"),
    )
    stats = summary_stats.join(distribution_stats, "movie_id")
    stats_with_titles = stats.join(
        read_table(spark, data_dir, "movies"), "movie_id", "left"
    )
    return stats_with_titles.select("movie_id", "title", *stats.columns[1:])


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity, rating statistics and most-rated genre."""
    ratings = read_valid_ratings(spark, data_dir)
    valid_timestamp = when(has_valid_timestamp(), col("rated_at"))
    activity = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("stddev_rating"),
        F.min(valid_timestamp).alias("first_rated_at"),
        F.max(valid_timestamp).alias("last_rated_at"),
    )
    genre_counts = (
        ratings.join(_read_movie_genres(spark, data_dir), "movie_id")
        .groupBy("user_id", "genre")
        .count()
    )
    top_genre = min_by("genre", struct(-col("count"), "genre")).alias("top_genre")
    return activity.join(
        genre_counts.groupBy("user_id").agg(top_genre), "user_id", "left"
    )


def top_movies_by_genre(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` movies in each genre, ranked by :func:`compute_damped_means`."""
    scored = compute_damped_means(read_table(spark, data_dir, "ratings")).join(
        _read_movie_genres(spark, data_dir), "movie_id"
    )
    top_movies = top_k_per_group(
        scored, ["genre"], [tie_key("score").desc(), asc("movie_id")], k
    )
    return top_movies.select(
        "genre", "position", "movie_id", "title", "n_users", "score"
    )


def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade; null marks a subtotal or grand total.

    Movies are assigned to (genre, decade) cells before the join with ratings, so each counts once in
    the all-genre totals, whereas a plain cube would count it once per genre. Cells are indexed so that
    the ones a user has rated in fit in a bitmap of a few 64-bit words instead of one row per cell.
    """
    genres = when(size(genre_names()) > 0, genre_names()).otherwise(array(lit(UNKNOWN)))
    decade = coalesce(release_decade(), lit(UNKNOWN))
    cells = (
        read_table(spark, data_dir, "movies")
        .select(
            "movie_id",
            explode(array_append(genres, None)).alias("genre"),
            decade.alias("decade"),
        )
        .withColumn("decade", explode(array("decade", lit(None))))
        .select("movie_id", struct("genre", "decade").alias("cell"))
    )
    ratings = read_valid_ratings(spark, data_dir)
    movie_totals = ratings.groupBy("movie_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    cell_stats = (
        movie_totals.join(cells, "movie_id")
        .groupBy("cell")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    cell_index = with_index(cells.select("cell").distinct(), "number", ["cell"])
    cell_index = materialize(
        cell_index.selectExpr(
            "cell", "number div 64 AS word", "int(number % 64) AS bit"
        )
    )
    masks = (
        cells.join(cell_index, "cell")
        .groupBy("movie_id", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    masks = materialize(
        masks.groupBy("movie_id").agg(
            collect_list(struct("word", "mask")).alias("masks")
        )
    )
    user_masks = ratings.join(masks, "movie_id").select("user_id", inline("masks"))
    user_masks = user_masks.groupBy("user_id", "word").agg(bit_or("mask").alias("mask"))
    bits = user_masks.select(
        "word", "mask", explode(lit(list(range(64)))).alias("bit")
    ).filter("getbit(mask, bit) = 1")
    user_counts = (
        bits.groupBy("word", "bit")
        .agg(count("*").alias("n_users"))
        .join(cell_index, ["word", "bit"])
    )
    return cell_stats.join(user_counts, "cell").select(
        "cell.*", "n_ratings", "n_users", "n_movies", "mean_rating"
    )


def count_tag_votes(tags: DataFrame) -> DataFrame:
    """Return ``movie_id, tag, n_users``: distinct users per movie and normalized, non-empty tag."""
    normalized_tags = tags.filter(trim("tag") != "").select(
        *USER_MOVIE_KEY, normalize_text("tag").alias("tag")
    )
    return normalized_tags.groupBy("movie_id", "tag").agg(
        count_distinct("user_id").alias("n_users")
    )


def movie_top_tags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` tags by distinct user count, ignoring case and accents."""
    tag_counts = count_tag_votes(read_table(spark, data_dir, "tags"))
    top_tags = top_k_per_group(
        tag_counts, ["movie_id"], [desc("n_users"), asc("tag")], k
    )
    return top_tags.select("movie_id", "position", "tag", "n_users")


def movie_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the metadata displayed with a recommendation, for every catalogue movie."""
    rating_stats = read_valid_ratings(spark, data_dir).groupBy("movie_id")
    rating_stats = rating_stats.agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    tagger_counts = read_table(spark, data_dir, "tags").groupBy("movie_id")
    tagger_counts = tagger_counts.agg(count_distinct("user_id").alias("n_taggers"))
    cards = read_table(spark, data_dir, "movies").select(
        "movie_id",
        title_without_year().alias("name"),
        release_year().alias("release_year"),
        genre_names().alias("genres"),
    )
    for details in (read_table(spark, data_dir, "links"), rating_stats, tagger_counts):
        cards = cards.join(details, "movie_id", "left")
    store = VersionedStore(spark, resolve_output_folder(spark, output, "movie-cards"))
    return store.publish("movie_cards", cards.fillna(0, ["n_ratings", "n_taggers"]))


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct users and movies from any union of monthly sketches.

    The unpartitioned window is safe because valid timestamps span fewer than 1,600 months.
    """
    sketch_cols = ("users", "movies")
    monthly = sketches.groupBy("month").agg(
        F.sum("n_ratings").alias("n_ratings"),
        *(theta_union_agg(name, SKETCH_SIZE_BITS).alias(name) for name in sketch_cols),
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = {
        name: theta_union_agg(name, SKETCH_SIZE_BITS).over(cumulative_window)
        for name in sketch_cols
    }
    return monthly.select(
        "month",
        "n_ratings",
        *(theta_sketch_estimate(name).alias(f"approx_{name}") for name in sketch_cols),
        *(
            theta_sketch_estimate(cumulative[name]).alias(f"approx_{name}_to_date")
            for name in sketch_cols
        ),
    )


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users and movies by month, within about 1%, and store the sketches.

    Theta sketches depend only on the set of ids, so row order and duplicates do not affect the estimates.
    """
    timestamped_ratings = read_table(spark, data_dir, "ratings").filter(
        has_valid_timestamp()
    )
    sketches = timestamped_ratings.groupBy(utc_month().alias("month")).agg(
        count("*").alias("n_ratings"),
        theta_sketch_agg("user_id", SKETCH_SIZE_BITS).alias("users"),
        theta_sketch_agg("movie_id", SKETCH_SIZE_BITS).alias("movies"),
    )
    store = VersionedStore(spark, resolve_output_folder(spark, output, "monthly-reach"))
    return estimate_reach_from_sketches(store.publish("monthly_sketches", sketches))


def _read_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_table(spark, data_dir, "movies")
    return movies.select("movie_id", "title", explode(genre_names()).alias("genre"))
