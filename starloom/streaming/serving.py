"""Streaming jobs for the saved model: error monitoring, profile recommendations and incremental updates."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, sqrt, try_divide

from starloom.functions.errors import error
from starloom.functions.ratings import (
    ENTITY_KINDS,
    USER_MOVIE_KEY,
    assign_block,
    has_valid_timestamp,
    is_valid_rating,
    utc_day,
)
from starloom.functions.vectors import TIE_DECIMALS
from starloom.operators.fold_in import (
    equation_columns,
    build_normal_equations,
    solve,
    add_prior_penalty,
)
from starloom.operators.joins import salted_join
from starloom.operators.matching import find_top_k_items
from starloom.operators.model import (
    MOVIE_TABLE,
    FactorModel,
    filter_to_catalogue,
    infer_rank,
    read_factors,
)
from starloom.operators.ranking import with_preceding_aggregates
from starloom.runtime import materialize, resolve_output_folder, get_shuffle_partitions
from starloom.sources.store import MergedTable, VersionedStore
from starloom.sources.tables import read_table
from starloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    BatchUpdate,
    filter_in_order,
    read_table_stream,
    run,
)

SAVED_VECTOR_WEIGHT = 2.0
MAX_ROWS_PER_USER = 50_000


def _make_latest_vector_table(name: str, key: str) -> MergedTable:
    """Create a table that keeps the latest vector per ID. ``n_ratings`` only increases, so it serves as the version."""

    def get_latest_vectors(rows: DataFrame) -> DataFrame:
        features = max_by("features", "n_ratings").alias("features")
        return rows.groupBy(key).agg(F.max("n_ratings").alias("n_ratings"), features)

    return MergedTable(name, get_latest_vectors, lookup=key)


def _merge_pending_ratings(rows: DataFrame) -> DataFrame:
    """Sum ``n``, the occurrence count of each pending rating. Processed ratings are retracted with negative counts."""
    return (
        rows.groupBy(*USER_MOVIE_KEY, "rating")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


EQUATION_TABLES = {
    key: MergedTable.summed(f"{kind}_equations", key, lookup=key)
    for kind, key in zip(ENTITY_KINDS, USER_MOVIE_KEY)
}
VECTOR_TABLES = {
    key: _make_latest_vector_table(f"{kind}_vectors", key)
    for kind, key in zip(ENTITY_KINDS, USER_MOVIE_KEY)
}
FIRST_SEEN_TABLE = MergedTable(
    "first_seen",
    lambda rows: rows.groupBy(*USER_MOVIE_KEY).agg(F.min("since").alias("since")),
    lookup="user_id",
)
PENDING_TABLES = {
    key: MergedTable(f"waiting_for_{kind}", _merge_pending_ratings, lookup=f"{kind}_id")
    for key, kind in zip(USER_MOVIE_KEY, ENTITY_KINDS[::-1])
}
RECOMMENDATIONS_TABLE = MergedTable("recommendations")
ERROR_SUMS_TABLE = MergedTable.summed("error_sums", "day")

REQUEST_KEY = ["batch_id", "user_id"]


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming ratings with the saved model and maintain its metrics in ``daily_error``.

    Scoring runs within each micro-batch. To avoid skew, high-volume users' rows are scored in the tasks that read them.
    """
    store = VersionedStore(spark, resolve_output_folder(spark, output, "model-error"))
    model = FactorModel.load(spark, data_dir)

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        skewed_users = materialize(
            batch_df.groupBy("user_id")
            .count()
            .filter(col("count") > MAX_ROWS_PER_USER)
            .drop("count")
        )
        predictions = (
            model.predict(batch_df, keep_unknown=True)
            if skewed_users.isEmpty()
            else model.predict_apart(batch_df, skewed_users)
        )
        error_sums = predictions.groupBy(utc_day().alias("day")).agg(
            count("*").alias("n_rows"),
            count("prediction").alias("n_scored"),
            F.sum(error() * error()).alias("squared"),
            F.sum(error()).alias("signed"),
        )
        error_sums = materialize(
            ERROR_SUMS_TABLE.merge(error_sums.union(ERROR_SUMS_TABLE.read(store)))
            if store.version
            else error_sums
        )
        rmse = sqrt(try_divide("squared", "n_scored")).alias("rmse")
        mean_error = try_divide("signed", "n_scored").alias("mean_error")
        daily_metrics = error_sums.select("day", "n_rows", "n_scored", rmse, mean_error)
        return BatchUpdate(
            replace={ERROR_SUMS_TABLE.name: error_sums, "daily_error": daily_metrics}
        )

    ratings = read_table_stream(spark, data_dir, "ratings", pace)
    run(
        ratings.filter(is_valid_rating() & has_valid_timestamp()),
        store,
        process_batch,
        pace,
    )
    return store.read("daily_error")


def stream_profile_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` movies per profile batch and user, based on all of the user's submissions so far.

    Profile batches must arrive complete and in order. A user's normal equations are cumulative sums, so
    the results are the same whether a profile batch is processed alone or together with later ones.
    """
    store = VersionedStore(spark, resolve_output_folder(spark, output, "profile-lists"))
    movie_factors = read_factors(spark, data_dir, MOVIE_TABLE)
    candidates = filter_to_catalogue(
        movie_factors, read_table(spark, data_dir, "movies")
    )
    rank = infer_rank(movie_factors)
    equation_table = EQUATION_TABLES["user_id"]

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        update = BatchUpdate()
        profiles = filter_in_order(
            materialize(batch_df), "batch_id", store, update, pace
        )
        requests = profiles.select(*REQUEST_KEY).distinct()
        equation_deltas = build_normal_equations(
            profiles.filter(is_valid_rating()), movie_factors, REQUEST_KEY, rank
        )
        equation_deltas = materialize(
            requests.join(equation_deltas, REQUEST_KEY, "left").fillna(0)
        )
        first_seen = FIRST_SEEN_TABLE.merge(
            profiles.withColumnRenamed("batch_id", "since")
        )
        update.merge |= {
            equation_table: equation_table.merge(equation_deltas.drop("batch_id")),
            FIRST_SEEN_TABLE: first_seen,
        }
        if "last_batch_id" in store.notes:
            # Treat each user's stored state as one extra batch that precedes all the new ones.
            users = requests.select("user_id")
            last_batch_id = lit(store.notes["last_batch_id"])
            equation_deltas = equation_deltas.unionByName(
                equation_table.read(store, users).withColumn("batch_id", last_batch_id)
            )
            first_seen = first_seen.union(FIRST_SEEN_TABLE.read(store, users))
        request_vectors = _solve_cumulative_vectors(equation_deltas, rank).join(
            requests, REQUEST_KEY, "left_semi"
        )
        recommendations = find_top_k_items(
            request_vectors,
            candidates,
            k,
            _get_cumulative_seen(requests, first_seen),
            decimals=TIE_DECIMALS,
        )
        update.merge[RECOMMENDATIONS_TABLE] = recommendations
        return update

    run(
        read_table_stream(spark, data_dir, "profiles", pace), store, process_batch, pace
    )
    return RECOMMENDATIONS_TABLE.read(store)


def load_refreshed_model(base_model: FactorModel, store: VersionedStore) -> FactorModel:
    """Return ``base_model`` with the vectors written by :func:`stream_model_refresh` upserted."""
    if not store.version:
        return base_model
    user_factors, movie_factors = (
        _upsert_vectors(factors, VECTOR_TABLES[key].read(store), key)
        for key, factors in zip(USER_MOVIE_KEY, (base_model.users, base_model.movies))
    )
    return FactorModel(user_factors, movie_factors, base_model.rank)


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the model incrementally between retrains and return ``kind, id, features`` for the full model.

    This is online ALS. Each micro-batch adds its ratings to its users' normal equations, holding the
    movie vectors fixed, and solves for those users; it then does the same for its movies. Historical
    ratings are never reread, and saved vectors act as priors, limiting the effect of a single rating.
    A rating stays pending, across batches if necessary, until its counterpart user or movie has a vector.
    """
    store = VersionedStore(spark, resolve_output_folder(spark, output, "live-model"))
    base_model = FactorModel.load(spark, data_dir)
    ratings = read_table_stream(spark, data_dir, "ratings", pace).filter(
        is_valid_rating()
    )
    run(
        ratings.select(*USER_MOVIE_KEY, "rating"),
        store,
        lambda batch_df: _refresh_factors(materialize(batch_df), base_model, store),
        pace,
    )
    return load_refreshed_model(base_model, store).vectors()


def _refresh_factors(
    ratings: DataFrame, base_model: FactorModel, store: VersionedStore
) -> BatchUpdate:
    """Alternate between solving user and movie factors until an iteration resolves no pending rating.

    Stored pending ratings are read only if their counterpart user or movie has just been solved.
    """
    priors = dict(zip(USER_MOVIE_KEY, (base_model.users, base_model.movies)))
    rating_counts = ratings.withColumn("n", lit(1).cast("long"))
    pending = dict.fromkeys(USER_MOVIE_KEY, ratings)
    dequeued = dict.fromkeys(USER_MOVIE_KEY, rating_counts.limit(0))
    equation_deltas, solved_factors = {}, {}
    for key, other_key in cycle([USER_MOVIE_KEY, USER_MOVIE_KEY[::-1]]):
        if store.version and other_key in solved_factors:
            ready_counts = (
                PENDING_TABLES[key]
                .read(store, solved_factors[other_key].select(other_key))
                .join(dequeued[key], other_key, "left_anti")
            )
            ready_counts = materialize(ready_counts.select(*rating_counts.columns))
            ready_ratings = ready_counts.withColumn(
                "n", expr("explode(sequence(1L, n))")
            ).drop("n")
            pending[key], dequeued[key] = pending[key].union(ready_ratings), dequeued[
                key
            ].union(ready_counts)
        fixed_factors = priors[other_key]
        if store.version:
            fixed_factors = _upsert_vectors(
                fixed_factors,
                VECTOR_TABLES[other_key].read(store, pending[key].select(other_key)),
                other_key,
            )
        if other_key in solved_factors:
            fixed_factors = _upsert_vectors(
                fixed_factors, solved_factors[other_key], other_key
            )
        if (
            key in equation_deltas
            and pending[key].join(fixed_factors, other_key, "left_semi").isEmpty()
        ):
            break
        delta = materialize(
            build_normal_equations(pending[key], fixed_factors, [key], base_model.rank)
        )
        pending[key] = materialize(
            pending[key]
            .join(fixed_factors, other_key, "left_anti")
            .select(*ratings.columns)
        )
        equations = equation_deltas[key] = (
            EQUATION_TABLES[key].merge(equation_deltas[key].union(delta))
            if key in equation_deltas
            else delta
        )
        if store.version:
            equations = EQUATION_TABLES[key].merge(
                equations.union(EQUATION_TABLES[key].read(store, equations.select(key)))
            )
        solved_factors[key] = materialize(
            solve(
                add_prior_penalty(
                    equations, priors[key], base_model.rank, SAVED_VECTOR_WEIGHT
                ),
                base_model.rank,
            )
        )
    pending_deltas = {
        key: _merge_pending_ratings(
            pending[key]
            .selectExpr("*", "1L AS n")
            .union(dequeued[key].withColumn("n", -col("n")))
        )
        for key in USER_MOVIE_KEY
    }
    changes = (
        (EQUATION_TABLES, equation_deltas),
        (VECTOR_TABLES, solved_factors),
        (PENDING_TABLES, pending_deltas),
    )
    return BatchUpdate(
        merge={
            tables[key]: updates[key]
            for tables, updates in changes
            for key in USER_MOVIE_KEY
        }
    )


def _solve_cumulative_vectors(equation_deltas: DataFrame, rank: int) -> DataFrame:
    """Solve each request's vector from the user's normal equations, summed up to and including its batch."""
    sum_columns = equation_columns(rank)
    preceding_sums = with_preceding_aggregates(
        equation_deltas,
        ["batch_id"],
        ["user_id"],
        {f"earlier_{name}": name for name in sum_columns},
    )
    cumulative_sums = preceding_sums.selectExpr(
        *REQUEST_KEY, *(f"{name} + earlier_{name} AS {name}" for name in sum_columns)
    )
    return solve(cumulative_sums.filter("n_ratings > 0"), rank).drop("n_ratings")


def _get_cumulative_seen(requests: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return the movies the user had seen as of each request. Salting avoids skew from users with many requests."""
    salt = assign_block(
        "batch_id", blocks=get_shuffle_partitions(requests.sparkSession)
    )
    history = salted_join(requests, first_seen, "user_id", salt)
    return history.filter("since <= batch_id").select(*REQUEST_KEY, "movie_id")


def _upsert_vectors(
    existing_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    return existing_df.join(updates_df.select(key), key, "left_anti").union(
        updates_df.select(key, "features")
    )
