"""Evaluation of the saved model: rating accuracy, ranking quality and coverage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.errors import (
    constant_rmse,
    error,
    improvement_pct,
    rmse,
    rmse_all_rows,
)
from starloom.functions.ratings import (
    ENTITY_KINDS,
    USER_MOVIE_KEY,
    clip_to_scale,
    liked,
    is_valid_rating,
    utc_month,
)
from starloom.functions.text import genre_names
from starloom.operators import splits
from starloom.operators.matching import find_top_k_items
from starloom.operators.model import FactorModel, filter_to_catalogue
from starloom.plans.recommend import recommend_unseen_movies
from starloom.runtime import materialize, resolve_output_folder
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_valid_ratings, read_table

ACTIVITY_BANDS = {1000: "1000+", 100: "100-999", 10: "10-99", 1: "1-9"}
QUANTILE_ACCURACY = 2_000


def build_baseline_report(split_rows: DataFrame) -> DataFrame:
    """Return one row with the mean of the non-test ratings and the test RMSE of predicting that mean."""
    is_test = col("split") == splits.TEST
    fit_rating = when(~is_test, col("rating"))
    test_rating = when(is_test, col("rating"))
    return split_rows.agg(
        F.count(fit_rating).alias("n_fit"),
        avg(fit_rating).alias("mean_rating"),
        F.count(test_rating).alias("n_test"),
        constant_rmse(test_rating, avg(fit_rating)).alias("baseline_rmse"),
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean-rating baseline and its test RMSE, which every model should beat."""
    profiles = read_valid_ratings(spark, data_dir, "profiles")
    return build_baseline_report(
        splits.split_ratings(read_valid_ratings(spark, data_dir), profiles)
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the prediction and error to every rating the saved model can score, and publish the result."""
    scored = _score_ratings(spark, data_dir).withColumn("error", error())
    return VersionedStore(
        spark, resolve_output_folder(spark, output, "predictions")
    ).publish("predictions", scored)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the mean baseline on the test split, using both RMSE definitions.

    ``rmse_all_rows`` treats rows that the model cannot score as having zero error; ``rmse_scored``
    excludes them. The two can disagree on whether the model beats the baseline.
    """
    split_rows = splits.split_ratings(read_valid_ratings(spark, data_dir))
    model = FactorModel.load(spark, data_dir)
    model_metrics = model.predict(
        splits.part(split_rows, splits.TEST), keep_unknown=True
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("prediction").alias("n_scored"),
        rmse(error()).alias("rmse_scored"),
        rmse_all_rows(error()).alias("rmse_all_rows"),
    )
    all_metrics = model_metrics.unionByName(
        build_baseline_report(split_rows).select("baseline_rmse"),
        allowMissingColumns=True,
    )
    baseline = col("baseline_rmse")
    return all_metrics.agg(
        *(F.max(column).alias(column) for column in all_metrics.columns)
    ).withColumns(
        {
            "improvement_pct": improvement_pct(baseline, col("rmse_all_rows")),
            "improvement_scored_pct": improvement_pct(baseline, col("rmse_scored")),
        }
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's error by user and movie activity band (rating count), with totals."""
    ratings = read_valid_ratings(spark, data_dir)
    model = FactorModel.load(spark, data_dir)
    users, movies = (
        factors.join(
            ratings.groupBy(key).agg(_band(F.count("*")).alias(f"{kind}_band")), key
        )
        for kind, key, factors in zip(
            ENTITY_KINDS, USER_MOVIE_KEY, (model.users, model.movies)
        )
    )
    segment_errors = (
        FactorModel(users, movies, model.rank)
        .predict(ratings)
        .withColumn("error", error())
        .groupBy("user_band", "movie_band")
        .agg(
            F.count("*").alias("n"),
            F.sum(col("error") * col("error")).alias("squared"),
            F.sum(F.abs("error")).alias("absolute"),
            F.sum("error").alias("signed"),
        )
    )
    totals = segment_errors.cube("user_band", "movie_band").agg(
        F.sum("n").alias("n_scored"),
        sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
        (F.sum("absolute") / F.sum("n")).alias("mae"),
        (F.sum("signed") / F.sum("n")).alias("mean_error"),
    )
    return totals.fillna("all", ["user_band", "movie_band"])


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's predictions with actual ratings, bucketed by predicted half star."""
    score = col("prediction")
    predicted_stars = (floor(clip_to_scale(score) * 2 + 0.5) / 2).alias(
        "predicted_stars"
    )
    return (
        _score_ratings(spark, data_dir)
        .groupBy(predicted_stars)
        .agg(
            F.count("*").alias("n_rows"),
            avg(score).alias("mean_score"),
            avg("rating").alias("mean_rating"),
            avg(liked().cast("int")).alias("share_liked"),
            count_if(~is_valid_rating(score)).alias("n_off_scale"),
        )
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Report approximate quantiles of the saved model's absolute error, per genre and overall (null genre).

    Each value is an observed error whose rank is off by at most 0.05% of the row count.
    """
    genres = read_table(spark, data_dir, "movies").select(
        "movie_id", genre_names().alias("genres")
    )
    overall_group = array(lit(None).cast("string"))
    genre = explode(coalesce(concat("genres", overall_group), overall_group)).alias(
        "genre"
    )
    scored = _score_ratings(spark, data_dir).join(genres, "movie_id", "left")
    summaries = (
        scored.select(genre, F.abs(error()).alias("error"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_scored"),
            percentile_approx("error", list(quantiles), QUANTILE_ACCURACY).alias(
                "abs_error"
            ),
        )
        .withColumn("quantile", lit(list(quantiles)))
    )
    quantile_rows = summaries.select(
        "genre", "n_scored", inline(arrays_zip("quantile", "abs_error"))
    )
    return quantile_rows.select("genre", "quantile", "n_scored", "abs_error")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of ratings the saved model cannot score due to an unknown user, movie or both."""
    model = FactorModel.load(spark, data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    for key, factors in zip(USER_MOVIE_KEY, (model.users, model.movies)):
        ratings = ratings.join(
            factors.select(key, lit(True).alias(f"known_{key}")), key, "left"
        )
    is_known_user = isnotnull("known_user_id")
    is_known_movie = isnotnull("known_movie_id")
    return ratings.groupBy(utc_month().alias("month")).agg(
        F.count("*").alias("n_rows"),
        count_if(is_known_user & is_known_movie).alias("n_scored"),
        count_if(~is_known_user & is_known_movie).alias("n_cold_user"),
        count_if(is_known_user & ~is_known_movie).alias("n_cold_movie"),
        count_if(~is_known_user & ~is_known_movie).alias("n_cold_both"),
        (count_if(is_known_user & is_known_movie) / F.count("*")).alias("coverage"),
        count_distinct(when(~is_known_user, col("user_id"))).alias("n_unknown_users"),
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (10, 50)
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG at each cutoff, treating liked test movies as relevant."""
    model = FactorModel.load(spark, data_dir)
    pairs = (
        read_valid_ratings(spark, data_dir)
        .groupBy(*USER_MOVIE_KEY)
        .agg(bool_or(liked()).alias("liked"))
    )
    pairs = materialize(
        pairs.withColumn("held_out", splits.assign_split() == splits.TEST)
    )
    relevant = pairs.filter("held_out AND liked").select(*USER_MOVIE_KEY)
    users = (
        relevant.groupBy("user_id")
        .agg(F.count("*").alias("n_relevant"))
        .join(model.users, "user_id")
    )
    recommendations = find_top_k_items(
        users.select("user_id", "features"),
        filter_to_catalogue(model.movies, read_table(spark, data_dir, "movies")),
        max(cutoffs),
        exclude=pairs.filter("NOT held_out").select(*USER_MOVIE_KEY),
    )
    position = col("position")
    hits = (
        recommendations.join(relevant, USER_MOVIE_KEY)
        .groupBy("user_id")
        .agg(
            *(count_if(position <= k).alias(f"hits_{k}") for k in cutoffs),
            *(
                F.sum(when(position <= k, 1 / log2(position + 1))).alias(f"gain_{k}")
                for k in cutoffs
            ),
        )
    )
    ideal_dcg_lookup = lit(
        list(accumulate(1 / math.log2(p + 2) for p in range(max(cutoffs))))
    )

    def metrics_at_k(k: int) -> Column:
        n_hits = zeroifnull(f"hits_{k}")
        dcg = zeroifnull(f"gain_{k}")
        ideal_dcg = ideal_dcg_lookup[least(col("n_relevant"), lit(k)).cast("int") - 1]
        return struct(
            lit(k).alias("k"),
            F.count("*").alias("n_users"),
            avg((n_hits > 0).cast("int")).alias("hit_rate"),
            avg(n_hits / k).alias("precision_at_k"),
            avg(n_hits / col("n_relevant")).alias("recall_at_k"),
            avg(dcg / ideal_dcg).alias("ndcg_at_k"),
        )

    mean_metrics = users.join(hits, "user_id", "left").agg(
        array(*map(metrics_at_k, cutoffs)).alias("rows")
    )
    return mean_metrics.select(inline("rows"))


def recommendation_exposure(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Report how often each catalogue movie is recommended and how many users have rated it."""
    exposure = (
        recommend_unseen_movies(spark, data_dir, k)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_lists"),
            count_if(col("position") == 1).alias("n_first"),
            avg("position").alias("mean_position"),
        )
    )
    n_raters = count_distinct("user_id").alias("n_raters")
    rater_counts = read_valid_ratings(spark, data_dir).groupBy("movie_id").agg(n_raters)
    movies = read_table(spark, data_dir, "movies").select("movie_id")
    report = movies.join(exposure, "movie_id", "left").join(
        rater_counts, "movie_id", "left"
    )
    return report.fillna(0, ["n_lists", "n_first", "n_raters"])


def _score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEY, "rating")
    return FactorModel.load(spark, data_dir).predict(ratings)


def _band(count: Column) -> Column:
    return coalesce(
        *(
            when(count >= min_count, label)
            for min_count, label in ACTIVITY_BANDS.items()
        )
    )
