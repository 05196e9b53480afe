"""A matrix factorization model that predicts ratings as the dot product of user and movie factors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from starloom.functions.ratings import ENTITY_KINDS, USER_MOVIE_KEY
from starloom.functions.vectors import dot
from starloom.runtime import broadcast_if_small, materialize
from starloom.sources.files import HadoopFileSystem
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_table, table_path

USER_TABLE = "user_factors"
MOVIE_TABLE = "movie_factors"
DEFAULT_RANK = 8


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` has columns ``user_id, features`` and ``movies`` has ``movie_id, features``."""

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by :meth:`save`, or a directory with both factor tables as plain Parquet."""
        store = VersionedStore(spark, str(path))
        if USER_TABLE in store:
            return cls.from_store(store)
        users, movies = (
            read_table(spark, path, table) for table in (USER_TABLE, MOVIE_TABLE)
        )
        return cls(users, movies, infer_rank(movies))

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> FactorModel:
        """Build a model from a ``kind, id, features`` table. The inverse of :meth:`vectors`."""
        users, movies = (
            vectors.filter(col("kind") == kind).select(
                col("id").alias(f"{kind}_id"), "features"
            )
            for kind in ENTITY_KINDS
        )
        return cls(users, movies, rank)

    @classmethod
    def from_store(cls, store: VersionedStore) -> FactorModel:
        return cls(store.read(USER_TABLE), store.read(MOVIE_TABLE), store.notes["rank"])

    @staticmethod
    def vacant_store(spark: SparkSession, path: str) -> VersionedStore:
        """Return the store at ``path``, raising ``FileExistsError`` if it already contains a model."""
        store = VersionedStore(spark, path)
        if USER_TABLE in store or HadoopFileSystem(spark, path).exists(
            table_path(path, USER_TABLE)
        ):
            raise FileExistsError(f"{path} already holds a model")
        return store

    def save(
        self, path: str, overwrite: bool = False, notes: Mapping[str, Any] | None = None
    ) -> FactorModel:
        """Save everything needed for prediction to ``path`` and return the stored model.

        Replacing an existing model requires ``overwrite``; the previous version remains on disk.
        """
        spark = self.users.sparkSession
        return self.commit_to(
            (
                VersionedStore(spark, path)
                if overwrite
                else self.vacant_store(spark, path)
            ),
            notes,
        )

    def commit_to(
        self,
        store: VersionedStore,
        notes: Mapping[str, Any] | None = None,
        **other_tables: DataFrame,
    ) -> FactorModel:
        """Commit this model and ``other_tables`` to ``store`` atomically."""
        store.commit(
            {USER_TABLE: self.users, MOVIE_TABLE: self.movies, **other_tables},
            notes={**(notes or {}), "rank": self.rank},
        )
        return self.from_store(store)

    def predict(
        self, pairs: DataFrame, keep_unknown: bool = False, column: str = "prediction"
    ) -> DataFrame:
        """Add the unclipped prediction to each row with a ``user_id`` and a ``movie_id``.

        Rows with an unknown user or movie are dropped, or get a null prediction with ``keep_unknown``.
        Extra columns in the factor tables are passed through. Nothing here depends on the joins' output
        partitioning, so adaptive query execution can split partitions skewed by a hot user or movie.
        """
        how = "left" if keep_unknown else "inner"
        users = self.users.withColumnRenamed("features", "user_features")
        movies = self.movies.withColumnRenamed("features", "movie_features")
        extra_columns = [
            *self.users.drop(*USER_MOVIE_KEY, "features").columns,
            *self.movies.drop(*USER_MOVIE_KEY, "features").columns,
        ]
        prediction = dot("user_features", "movie_features", self.rank).alias(column)
        joined = pairs.join(users, "user_id", how).join(movies, "movie_id", how)
        return joined.select(*pairs.columns, *extra_columns, prediction)

    def predict_apart(self, pairs: DataFrame, hot_users: DataFrame) -> DataFrame:
        """Run :meth:`predict`, keeping all rows and handling ``hot_users`` separately to avoid join skew.

        ``hot_users`` should be small and materialized. Their factors are broadcast, so their rows are not shuffled by user.
        """
        hot_users = broadcast_if_small(hot_users)
        hot_factors = broadcast_if_small(
            materialize(self.users.join(hot_users, "user_id", "left_semi"))
        )
        regular_predictions = self.predict(
            pairs.join(hot_users, "user_id", "left_anti"), keep_unknown=True
        )
        hot_predictions = replace(self, users=hot_factors).predict(
            pairs.join(hot_users, "user_id", "left_semi"), keep_unknown=True
        )
        return regular_predictions.unionByName(hot_predictions)

    def vectors(self) -> DataFrame:
        """Return the union of the user and movie factors as ``kind, id, features``."""
        users, movies = (
            factors.select(
                lit(kind).alias("kind"), col(f"{kind}_id").alias("id"), "features"
            )
            for kind, factors in zip(ENTITY_KINDS, (self.users, self.movies))
        )
        return users.union(movies)


def read_factors(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a single factor table from the model at ``path``, for jobs that do not need both."""
    store = VersionedStore(spark, str(path))
    return store.read(table) if table in store else read_table(spark, path, table)


def filter_to_catalogue(movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep the factors of movies that are in ``catalogue`` and can therefore be recommended."""
    return movies.join(catalogue.select("movie_id"), "movie_id", "left_semi")


def infer_rank(factors: DataFrame) -> int:
    """Return the length of the ``features`` vectors, or ``DEFAULT_RANK`` for an empty table, where any rank is valid."""
    row = factors.select(size("features")).head()
    return row[0] if row else DEFAULT_RANK
