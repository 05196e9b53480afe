"""Expressions over named ``array<double>`` columns of a known length.

They are spelled out term by term because Spark interprets its higher-order array functions,
while plain arithmetic stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, rint, sqrt, when

TIE_DECIMALS = 9


def dot(left_col: str, right_col: str, rank: int) -> Column:
    return expr(
        " + ".join(f"{left_col}[{dim}] * {right_col}[{dim}]" for dim in range(rank))
    )


def distance(left_col: str, right_col: str, rank: int) -> Column:
    diffs = (f"({left_col}[{dim}] - {right_col}[{dim}])" for dim in range(rank))
    return sqrt(expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def projection(vector_col: str, direction: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"{vector_col}[{dim}] * {x:.17e}D" for dim, x in enumerate(direction)
        )
    )


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return array(*(expr(f"avg({vector_col}[{dim}])") for dim in range(rank)))


def unit_vector(vector_col: str, rank: int) -> Column:
    """L2-normalize ``vector_col`` so that dot products are cosine similarities. Zero vectors become null."""
    norm = sqrt(dot(vector_col, vector_col, rank))
    return when(norm > 0, array(*(col(vector_col)[dim] / norm for dim in range(rank))))


def tie_key(score: Column | str, decimals: int = TIE_DECIMALS) -> Column:
    """Return a rounded sort key so that scores differing only by floating-point noise compare equal."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * 10.0**decimals)
