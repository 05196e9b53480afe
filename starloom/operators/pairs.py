"""Weighted user-movie pairs, the representation used to train and evaluate models.

All ratings of a user and movie are aggregated into one row with their count ``n``, mean ``rating``
and ``spread``, the sum of squared deviations from that mean. Squared errors equal those computed
over the original rows, and repeated ratings of the same movie add no downstream cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop, when, zeroifnull

from starloom.functions.ratings import USER_MOVIE_KEY


def aggregate_weighted_pairs(
    ratings: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate ratings by user, movie and any additional grouping columns in ``extra_keys``."""
    return ratings.groupBy(*USER_MOVIE_KEY, *extra_keys).agg(
        count("*").alias("n"),
        avg("rating").alias("rating"),
        (var_pop("rating") * count("*")).alias("spread"),
    )


def n_rows(condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts the rating rows the pairs represent."""
    return zeroifnull(F.sum("n" if condition is None else when(condition, col("n"))))


def mean_rating() -> Column:
    """Return an aggregate expression for the mean rating, weighted by each pair's row count."""
    return F.sum(col("n") * col("rating")) / F.sum("n")


def squared_error(prediction: Column) -> Column:
    """Return the squared error of ``prediction``, summed over a pair's rating rows."""
    residual = prediction - col("rating")
    return col("n") * residual * residual + col("spread")


def pair_rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the RMSE over rating rows with a non-null prediction."""
    return sqrt(
        F.sum(squared_error(prediction)) / F.sum(when(prediction.isNotNull(), col("n")))
    )
