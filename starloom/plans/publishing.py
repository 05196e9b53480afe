"""Export a model for other tools and incrementally refresh recommendations between retrains."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    inline_outer,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starloom.functions.lines import RATINGS
from starloom.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from starloom.functions.vectors import TIE_DECIMALS
from starloom.operators.fold_in import fold_in
from starloom.operators.matching import find_top_k_items
from starloom.operators.model import (
    MOVIE_TABLE,
    USER_TABLE,
    FactorModel,
    filter_to_catalogue,
)
from starloom.plans.recommend import LIST_COLUMNS, commit_recommendations, with_titles
from starloom.runtime import (
    map_concurrently,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from starloom.sources.delivered import (
    validate_lines,
    filter_valid_ids,
    load_catalogue,
    load_profiles,
    load_ratings,
    read_lines,
)
from starloom.sources.files import HadoopFileSystem
from starloom.sources.lookups import build_pushdown_filter
from starloom.sources.store import MergedTable, VersionedStore
from starloom.sources.tables import read_table, table_path

MANIFEST_FILE = "model.json"
HISTORY_COLUMNS = [*USER_MOVIE_KEY, "rating"]
CHANGES_SCHEMA = "user_id bigint, movie_id bigint, old_position int, new_position int"
DELIVERED_TABLE = MergedTable("delivered", lookup="user_id")


def _get_latest_refreshes(rows: DataFrame) -> DataFrame:
    latest = max_by(struct("base", "version", "features", "list"), "version").alias(
        "latest"
    )
    return rows.groupBy("user_id").agg(latest).select("user_id", "latest.*")


# Each user's refitted vector and full list, which override their rows in the ``recommendations`` commit named in ``base``.
REFRESHED_TABLE = MergedTable("refreshed", _get_latest_refreshes, lookup="user_id")


def export_to_folder(
    spark: SparkSession, model_path: str, folder: str, overwrite: bool = False
) -> DataFrame:
    """Export a saved model in a stable, open format and return ``kind, id, dim, value`` read back from it.

    Writes ``user_factors.parquet`` and ``movie_factors.parquet`` to ``folder``, each with an id and
    ``features`` column. The manifest ``model.json`` (``rank, n_users, n_movies``) is written last and
    marks the export as complete. With ``overwrite``, any existing export is first moved into a
    ``_replaced-`` subfolder, which the caller is responsible for retaining or deleting.
    """
    model = FactorModel.load(spark, model_path)
    fs = HadoopFileSystem(spark, folder)
    tables = {USER_TABLE: model.users, MOVIE_TABLE: model.movies}
    export_names = MANIFEST_FILE, *(f"{table}.parquet" for table in tables)
    existing_names = [name for name in export_names if fs.exists(f"{folder}/{name}")]
    if existing_names and not overwrite:
        raise FileExistsError(f"{folder} already holds an export, finished or not")
    run_id = uuid.uuid4().hex
    staging_dir = f"{folder}/_draft-{run_id}"

    def write_and_count(table: str) -> int:
        tables[table].write.parquet(table_path(staging_dir, table))
        return read_table(spark, staging_dir, table).count()

    n_users, n_movies = map_concurrently(spark, write_and_count, tables)
    for name in existing_names:
        fs.move(f"{folder}/{name}", f"{folder}/_replaced-{run_id}/{name}")
    for table in tables:
        fs.move(table_path(staging_dir, table), table_path(folder, table))
    fs.remove(staging_dir)
    manifest = {"rank": model.rank, "n_users": n_users, "n_movies": n_movies}
    fs.create_text(f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
    return (
        read_export(spark, folder)
        .vectors()
        .select("kind", "id", posexplode("features").alias("dim", "value"))
    )


def export_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the saved model in ``data_dir`` for tools that do not use this library."""
    return export_to_folder(
        spark, data_dir, resolve_output_folder(spark, output, "export"), overwrite
    )


def read_export(spark: SparkSession, folder: str) -> FactorModel:
    """Load a model from a completed :func:`export_to_folder` export in ``folder``."""
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(f"{folder}/{MANIFEST_FILE}"):
        raise FileNotFoundError(f"{folder} holds no finished export")
    rank = json.loads(fs.read_text(f"{folder}/{MANIFEST_FILE}"))["rank"]
    return FactorModel(
        read_table(spark, folder, USER_TABLE),
        read_table(spark, folder, MOVIE_TABLE),
        rank,
    )


def served_lists(store: VersionedStore, users: DataFrame | None = None) -> DataFrame:
    """Return the stored recommendations with the latest refreshes applied, optionally filtered to ``users`` by ``user_id``."""
    recs = store.read("recommendations").select(*LIST_COLUMNS)
    if users is not None:
        recs = recs.filter(build_pushdown_filter(users)).join(
            users, "user_id", "left_semi"
        )
    if REFRESHED_TABLE.name not in store:
        return recs
    refreshed = REFRESHED_TABLE.read(store, users).filter(
        col("base") == _get_base_commit(store)
    )
    return _upsert_lists(
        recs, refreshed.select("user_id", inline_outer("list"))
    ).filter("movie_id IS NOT NULL")


@scratch_scope()
def refresh_lists(
    spark: SparkSession,
    model_path: str,
    catalogue_path: str,
    ratings_path: str,
    profiles_path: str,
    files_path: str,
    lists_path: str,
    k: int = 10,
) -> DataFrame:
    """Ingest new ratings files, refit the affected users, update their lists and return the changes.

    ``lists_path`` holds the top-``k`` ``recommendations`` and is initialised from the saved model if
    empty. A single commit then writes new lists and vectors for only the affected users to
    ``refreshed``, along with the ``changes``, ``delivered`` and ``quarantine`` tables. Read the
    result with :func:`served_lists`. Files that were already applied, identified by name and
    content hash, are skipped. An affected user with no usable rating keeps their saved vector.
    """
    model = FactorModel.load(spark, model_path)
    catalogue = load_catalogue(spark, catalogue_path)
    inputs = load_ratings(spark, ratings_path), load_profiles(spark, profiles_path)
    history = DataFrame.union(
        *(filter_valid_ids(validated).select(*HISTORY_COLUMNS) for validated in inputs)
    )
    store = VersionedStore(spark, lists_path)

    def build_recommendations(user_factors: DataFrame, seen: DataFrame) -> DataFrame:
        candidates = filter_to_catalogue(model.movies, catalogue)
        return with_titles(
            find_top_k_items(
                user_factors,
                candidates,
                k,
                seen.select(*USER_MOVIE_KEY),
                decimals=TIE_DECIMALS,
            ),
            catalogue,
        )

    if "recommendations" not in store:
        commit_recommendations(store, build_recommendations(model.users, history))
    lines, new_files = _find_unprocessed_lines(read_lines(spark, files_path), store)
    if new_files.isEmpty():
        return spark.createDataFrame([], CHANGES_SCHEMA)
    validated = validate_lines(lines, RATINGS)
    new_ratings = materialize(validated.good.select(*HISTORY_COLUMNS))
    affected_users = materialize(new_ratings.select("user_id").distinct())
    if DELIVERED_TABLE.name in store:
        history = history.union(DELIVERED_TABLE.read(store, affected_users))
    history = materialize(
        history.filter(build_pushdown_filter(affected_users))
        .join(affected_users, "user_id", "left_semi")
        .union(new_ratings)
    )

    new_factors = materialize(
        fold_in(
            history.filter(is_valid_rating()), model.movies, "user_id", model.rank
        ).drop("n_ratings")
    )
    new_recs = materialize(
        build_recommendations(
            _upsert_lists(
                model.users.join(affected_users, "user_id", "left_semi"), new_factors
            ),
            history,
        )
    )
    recs_by_user = new_recs.groupBy("user_id").agg(
        sort_array(collect_list(struct(*LIST_COLUMNS[1:]))).alias("list")
    )
    versioned_users = affected_users.withColumns(
        {"base": lit(_get_base_commit(store)), "version": lit(store.version + 1)}
    )
    refreshed = versioned_users.join(new_factors, "user_id", "left").join(
        recs_by_user, "user_id", "left"
    )
    quarantine = validated.quarantine.select("name", "line_no", "line", "reason")
    store.commit(
        replace={
            "changes": _diff_positions(served_lists(store, affected_users), new_recs)
        },
        append={"applied_files": new_files, "quarantine": quarantine},
        merge={REFRESHED_TABLE: refreshed, DELIVERED_TABLE: new_ratings},
    )
    return store.read("changes")


def refresh_served_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the top-10 recommendations from ``rating_lines`` and return the position changes."""
    paths = (
        table_path(data_dir, table)
        for table in ("movies", "ratings", "profiles", "rating_lines")
    )
    return refresh_lists(
        spark, data_dir, *paths, resolve_output_folder(spark, output, "served-lists")
    )


def _find_unprocessed_lines(
    lines: DataFrame, store: VersionedStore
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of files not yet ingested into ``store``, and the ``name, digest`` of those files."""
    lines = lines.withColumn(
        "name", col("file" if "file" in lines.columns else "file_id").cast("string")
    )
    files = lines.groupBy("name").agg(
        bit_xor(xxhash64("line_no", "line")).alias("digest")
    )
    if "applied_files" in store:
        files = files.join(store.read("applied_files"), ["name", "digest"], "left_anti")
    files = materialize(files)
    return lines.join(files, "name", "left_semi"), files


def _get_base_commit(store: VersionedStore) -> str:
    """Return the commit that wrote ``recommendations``. Rewriting that table invalidates all earlier refreshes."""
    return store.folders("recommendations")[0].split("/")[-2]


def _upsert_lists(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, "user_id", "left_anti").unionByName(updates)


def _diff_positions(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    before = old_recs.select(*USER_MOVIE_KEY, col("position").alias("old_position"))
    after = new_recs.select(*USER_MOVIE_KEY, col("position").alias("new_position"))
    return before.join(after, USER_MOVIE_KEY, "full").filter(
        ~col("old_position").eqNullSafe(col("new_position"))
    )
