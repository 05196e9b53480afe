"""Fold in new users or movies: compute their factors from their ratings and the other side's fixed factors.

The normal equations for each id are plain sums, so they support partial aggregation under any skew,
are additive across batches and reach the Python UDF as one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from starloom.functions import arrays, ridge

DEFAULT_REG_PARAM = 0.1


def equation_columns(rank: int) -> list[str]:
    """Return the names of the additive columns produced by :func:`build_normal_equations`."""
    return list(_build_equation_terms(rank))


def build_equation_aggregates(rank: int) -> list[Column]:
    """Build aggregates over ``rating`` and ``features``: the count, moments and upper triangle of the Gram matrix."""
    return [expr(f"sum({term})") for term in _build_equation_terms(rank).values()]


def build_normal_equations(
    ratings: DataFrame, fixed_factors: DataFrame, keys: Sequence[str], rank: int
) -> DataFrame:
    """Inner-join ``ratings`` to ``fixed_factors`` (an id and ``features``) and sum the equation terms by ``keys``."""
    (join_key,) = set(fixed_factors.columns) - {"features"}
    sums = (
        aggregate.alias(name)
        for name, aggregate in zip(
            equation_columns(rank), build_equation_aggregates(rank)
        )
    )
    return ratings.join(fixed_factors, join_key).groupBy(*keys).agg(*sums)


def add_prior_penalty(
    equations: DataFrame, priors: DataFrame, rank: int, weight: float
) -> DataFrame:
    """Add the penalty ``weight * |x - features|^2`` for the ids present in ``priors``."""
    (join_key,) = set(priors.columns) - {"features"}
    penalized_columns = {}
    for dim in range(rank):
        penalized_columns[f"moment_{dim}"] = expr(
            f"moment_{dim} + {weight} * zeroifnull(features[{dim}])"
        )
        penalized_columns[f"gram_{dim}_{dim}"] = expr(
            f"gram_{dim}_{dim} + nvl2(features, {weight}, 0)"
        )
    return (
        equations.join(priors, join_key, "left")
        .withColumns(penalized_columns)
        .drop("features")
    )


def solve(
    equations: DataFrame, rank: int, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Solve the normal equations, returning the keys, ``n_ratings`` and the solution as ``features``.

    The vector ``x`` minimises ``sum((rating - x.v)^2) + reg_param * n_ratings * |x|^2``.
    """
    column_names = equation_columns(rank)
    upper = np.triu_indices(rank)

    def solve_batch(sums: pa.Array) -> pa.Array:
        rows = arrays.flat(sums).reshape(-1, 1 + rank + len(upper[0]))
        gram = np.empty((len(rows), rank, rank))
        gram[..., upper[0], upper[1]] = gram[..., upper[1], upper[0]] = rows[
            ..., 1 + rank :
        ]
        moment = rows[..., 1 : 1 + rank]
        n_ratings = rows[..., 0]
        return arrays.to_list_array(
            ridge.solve_normal_equations(gram, moment, reg_param * n_ratings).vectors
        )

    features = arrow_udf(solve_batch, "array<double>")(
        expr(f"array({', '.join(column_names)})")
    )
    return equations.withColumn("features", features).drop(*column_names[1:])


def fold_in(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    key: str,
    rank: int,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Return ``key, n_ratings, features`` for every id with at least one rating that joins to ``fixed_factors``."""
    return solve(
        build_normal_equations(ratings, fixed_factors, [key], rank), rank, reg_param
    )


def _build_equation_terms(rank: int) -> dict[str, str]:
    moments = {f"moment_{i}": f"rating * features[{i}]" for i in range(rank)}
    gram = {
        f"gram_{i}_{j}": f"features[{i}] * features[{j}]"
        for i, j in zip(*np.triu_indices(rank))
    }
    return {"n_ratings": "1", **moments, **gram}
