"""Upsert, deduplication and export jobs for the stored ratings and the movie catalogue."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    try_add,
    xxhash64,
    zeroifnull,
)

from starloom.functions import lines as layouts
from starloom.functions.ratings import USER_MOVIE_KEY, hash_bucket, is_valid_rating
from starloom.functions.text import normalize_text
from starloom.operators.current import (
    CURRENT_RATINGS,
    classify_change,
    current_ratings,
    get_latest_titles,
)
from starloom.operators.graph import find_connected_components, relabel_nodes
from starloom.operators.ranking import with_index
from starloom.runtime import (
    map_concurrently,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from starloom.sources.delivered import validate_lines, write_csv
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_table

SAMPLE_ONE_USER_IN = 10
SAMPLE_MIN_MOVIES = 20


def upsert_rating_lines(store: VersionedStore, lines: DataFrame) -> DataFrame:
    """Upsert ratings files into a store of current ratings and return the changed rows.

    Only changed ratings are written. A late-arriving record never overwrites a newer stored one,
    and reprocessing the same files is idempotent.
    """
    validated = validate_lines(lines, layouts.RATINGS)
    incoming = materialize(current_ratings(validated.good))
    existing = CURRENT_RATINGS.read(store, matching=incoming.select(*USER_MOVIE_KEY))
    existing = existing.select(
        *USER_MOVIE_KEY, struct("rated_at", "rating").alias("stored")
    )
    change_type = classify_change(
        col("stored").isNotNull(), struct("rated_at", "rating") > col("stored")
    )
    changes = incoming.join(existing, USER_MOVIE_KEY, "left").withColumn(
        "change", change_type
    )
    changes = materialize(changes.filter("change != 'kept'").drop("stored"))
    store.commit(
        {"quarantine": validated.quarantine},
        merge={CURRENT_RATINGS: changes.drop("change")},
    )
    return changes


def upsert_profiles(
    store: VersionedStore, profiles: DataFrame, received_at: int | None = None
) -> DataFrame:
    """Upsert profile batches into a store of current ratings and return the change log.

    Profiles have no timestamp. A changed rating gets ``received_at`` (default: now), or the stored
    timestamp plus one second if that is later, so it supersedes the stored rating.
    """
    latest = F.max(struct("batch_id", "line_no", "rating")).alias("last")
    incoming = profiles.filter(is_valid_rating()).groupBy(*USER_MOVIE_KEY).agg(latest)
    incoming = incoming.select(
        *USER_MOVIE_KEY, col("last.rating").alias("new_rating"), "last.batch_id"
    )
    existing = CURRENT_RATINGS.read(store, matching=incoming.select(*USER_MOVIE_KEY))
    old_rating = col("old_rating")
    new_rating = col("new_rating")
    change_log = materialize(
        incoming.join(
            existing.withColumnRenamed("rating", "old_rating"), USER_MOVIE_KEY, "left"
        ).withColumn(
            "change", classify_change(old_rating.isNotNull(), old_rating != new_rating)
        )
    )
    received_ts = lit(int(time.time()) if received_at is None else received_at)
    rated_at = greatest(received_ts, try_add("rated_at", lit(1)), "rated_at").alias(
        "rated_at"
    )
    changes = change_log.filter("change != 'kept'").select(
        *USER_MOVIE_KEY, new_rating.alias("rating"), rated_at
    )
    store.commit(merge={CURRENT_RATINGS: changes})
    return change_log.select(
        *USER_MOVIE_KEY, "old_rating", "new_rating", "batch_id", "change"
    )


def upsert_movie_lines(store: VersionedStore, lines: DataFrame) -> DataFrame:
    """Upsert catalogue files into the stored ``movies`` and return every movie with its change type."""
    validated = validate_lines(lines, layouts.MOVIES)
    existing, incoming = (
        movies.select("movie_id", struct("title", "genres").alias(name))
        for name, movies in (
            ("old", store.read("movies")),
            ("new", get_latest_titles(validated.good)),
        )
    )
    latest = coalesce("new", "old")
    change_type = classify_change(
        col("old").isNotNull(), ~latest.eqNullSafe(col("old"))
    )
    merged = existing.join(incoming, "movie_id", "full").select(
        "movie_id",
        latest["title"].alias("title"),
        latest["genres"].alias("genres"),
        change_type.alias("change"),
    )
    merged = materialize(merged)
    store.commit({"movies": merged.drop("change"), "quarantine": validated.quarantine})
    return merged


def latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the export to the latest rating per user and movie. A rerun overwrites the table."""
    latest = current_ratings(
        read_table(spark, data_dir, "ratings"), count("*").alias("n_rows")
    )
    store = VersionedStore(
        spark, resolve_output_folder(spark, output, "latest-ratings")
    )
    return store.publish("latest_ratings", latest)


def merge_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``rating_lines`` into the store at ``output`` and return the full merged table."""
    store = rating_store(spark, data_dir, output)
    existing = CURRENT_RATINGS.read(store)
    changes = upsert_rating_lines(store, read_table(spark, data_dir, "rating_lines"))
    unchanged = existing.join(
        changes.select(*USER_MOVIE_KEY), USER_MOVIE_KEY, "left_anti"
    )
    return unchanged.withColumn("change", lit("kept")).unionByName(changes)


def merge_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``profiles`` into the store at ``output`` and return the change log."""
    store = rating_store(spark, data_dir, output)
    return upsert_profiles(store, read_table(spark, data_dir, "profiles"))


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``movie_lines`` into the catalogue at ``output``, initializing it from ``movies`` if new."""
    store = VersionedStore(spark, resolve_output_folder(spark, output, "catalogue"))
    if "movies" not in store:
        store.commit({"movies": read_table(spark, data_dir, "movies")})
    return upsert_movie_lines(store, read_table(spark, data_dir, "movie_lines"))


@scratch_scope()
def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate movies listed under multiple ids and merge their ratings under the lowest id.

    Movies match on normalized title or external id, and matching is transitive. Writes the
    ``id_mapping``, the canonical ``movies`` and the current ``ratings`` under canonical ids to ``output``.
    Movies missing from the catalogue keep their original ids. Returns the mapping with statistics of
    the merged ratings.
    """
    catalogue = read_table(spark, data_dir, "movies")
    id_mapping = _resolve_canonical_ids(catalogue, read_table(spark, data_dir, "links"))
    ratings = read_table(spark, data_dir, "ratings").join(
        id_mapping, "movie_id", "left"
    )
    ratings = ratings.withColumn("movie_id", coalesce("canonical_movie_id", "movie_id"))
    canonical_movies = catalogue.join(
        id_mapping.filter("movie_id = canonical_movie_id"), "movie_id", "left_semi"
    )
    store = VersionedStore(spark, resolve_output_folder(spark, output, "merged-movies"))
    store.commit(
        {
            "id_mapping": id_mapping,
            "movies": canonical_movies,
            "ratings": current_ratings(ratings),
        }
    )
    rating_stats = store.read("ratings").groupBy(
        col("movie_id").alias("canonical_movie_id")
    )
    rating_stats = rating_stats.agg(
        count("*").alias("n_users"), avg("rating").alias("mean_rating")
    )
    report = store.read("id_mapping").join(rating_stats, "canonical_movie_id", "left")
    return report.select(
        *id_mapping.columns, zeroifnull("n_users").alias("n_users"), "mean_rating"
    )


def export_tuning_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Export a tuning sample: all current ratings for 10% of the users who rated enough movies.

    ``ratings.csv`` and ``movies.csv`` must not already exist under ``output``. Their part files
    use the input CSV format and are sorted by id when read in file name order.
    """
    folder = resolve_output_folder(spark, output, "tuning-sample")
    is_sampled = hash_bucket("user_id", seed=seed, buckets=SAMPLE_ONE_USER_IN) == 0
    ratings = materialize(
        current_ratings(read_table(spark, data_dir, "ratings").filter(is_sampled))
    )
    active_users = (
        ratings.groupBy("user_id").count().filter(col("count") >= SAMPLE_MIN_MOVIES)
    )
    sample = ratings.join(active_users.select("user_id"), "user_id", "left_semi")
    movies = read_table(spark, data_dir, "movies").join(sample, "movie_id", "left_semi")
    exports = (
        (sample.orderBy(*USER_MOVIE_KEY), layouts.RATINGS, f"{folder}/ratings.csv"),
        (movies.orderBy("movie_id"), layouts.MOVIES, f"{folder}/movies.csv"),
    )
    map_concurrently(spark, lambda export: write_csv(*export), exports)
    indexed = with_index(sample, "index", USER_MOVIE_KEY)
    return indexed.select((col("index") + 2).alias("line_no"), *sample.columns)


def rating_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> VersionedStore:
    """Open the store at ``output``, initializing it from the export's current ratings if it is new."""
    store = VersionedStore(spark, resolve_output_folder(spark, output, "rating-store"))
    if CURRENT_RATINGS.name not in store:
        store.commit(
            merge={
                CURRENT_RATINGS: current_ratings(read_table(spark, data_dir, "ratings"))
            }
        )
    return store


def _resolve_canonical_ids(catalogue: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``movie_id, canonical_movie_id, n_members``, linking each movie to one representative per match key."""
    match_keys = array(
        normalize_text("title"), "imdb_id", col("tmdb_id").cast("string")
    )
    keyed = catalogue.join(links, "movie_id", "left").select(
        xxhash64("movie_id").alias("a"), match_keys.alias("marks")
    )
    keyed = materialize(
        keyed.select("a", posexplode("marks").alias("kind", "mark")).filter(
            "mark != ''"
        )
    )
    representatives = keyed.groupBy("kind", "mark").agg(F.min("a").alias("b"))
    edges = (
        keyed.join(materialize(representatives), ["kind", "mark"])
        .filter("a != b")
        .select("a", "b")
    )
    nodes = catalogue.select("movie_id", xxhash64("movie_id").alias("group"))
    labeled_nodes = materialize(
        relabel_nodes(nodes, "group", find_connected_components(edges))
    )
    canonical_id = F.min("movie_id").alias("canonical_movie_id")
    member_count = count("*").alias("n_members")
    components = labeled_nodes.groupBy("group").agg(canonical_id, member_count)
    return materialize(labeled_nodes.join(components, "group").drop("group"))
