"""The ``pyspark.ml`` ALS estimator, used as a baseline for starloom's own solver."""

from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col

from starloom.functions.ratings import ENTITY_KINDS
from starloom.operators.dense_ids import dense_ids
from starloom.operators.model import FactorModel
from starloom.runtime import materialize


def fit_with_mllib(ratings, rank, **params):
    """Fit MLlib ALS on 32-bit surrogate ids and return the factors keyed by the original ids."""
    id_mapping = materialize(dense_ids(ratings))
    ids = {
        kind: id_mapping.filter(col("kind") == kind).selectExpr(
            f"id {kind}_id", f"dense_id {kind}"
        )
        for kind in ENTITY_KINDS
    }
    estimator = ALS(
        rank=rank,
        userCol="user",
        itemCol="movie",
        numUserBlocks=8,
        numItemBlocks=8,
        **params,
    )
    als_model = estimator.fit(
        ratings.join(ids["user"], "user_id").join(ids["movie"], "movie_id")
    )
    user_factors, movie_factors = (
        factors.withColumnRenamed("id", kind)
        .join(ids[kind], kind)
        .select(f"{kind}_id", col("features").cast("array<double>"))
        for kind, factors in zip(
            ENTITY_KINDS, (als_model.userFactors, als_model.itemFactors)
        )
    )
    return FactorModel(materialize(user_factors), materialize(movie_factors), rank)
