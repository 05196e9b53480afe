"""Aggregate expressions for prediction error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop


def error(prediction_col: str = "prediction") -> Column:
    """Return the predicted minus the actual rating, or null for a row that could not be scored."""
    return col(prediction_col) - col("rating")


def rmse(errors: Column) -> Column:
    """Compute the root mean squared error over the scored rows."""
    return sqrt(avg(errors * errors))


def rmse_all_rows(errors: Column) -> Column:
    """Compute RMSE counting unscored rows as zero error, which understates the error of low-coverage models."""
    return sqrt(try_divide(F.sum(errors * errors), count("*")))


def constant_rmse(ratings: Column, prediction: Column) -> Column:
    """Compute the RMSE of a constant prediction from the mean and variance of ``ratings``.

    ``prediction`` can be an aggregate computed in the same pass, so a baseline needs no second scan.
    """
    return sqrt(var_pop(ratings) + F.pow(avg(ratings) - prediction, 2))


def improvement_pct(baseline_error: Column, model_error: Column) -> Column:
    """Return the percentage reduction in error relative to the baseline, or null if ``baseline_error`` is 0."""
    return try_divide(100 * (baseline_error - model_error), baseline_error)
