"""Contiguous 32-bit ids for tools that require them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, raise_error, when

from starloom.functions.ratings import explode_user_and_movie
from starloom.operators.ranking import with_index

MAX_DENSE_ID = 2**31 - 1


def dense_ids(pairs: DataFrame) -> DataFrame:
    """Return ``kind, id, dense_id, n_rows``, indexing users and movies separately from 0 in id order."""
    ids = (
        pairs.select(explode_user_and_movie())
        .groupBy("kind", "id")
        .agg(count("*").alias("n_rows"))
    )
    dense_id = when(col("index") <= MAX_DENSE_ID, col("index").cast("int")).otherwise(
        raise_error("more ids than 32 bits can number")
    )
    indexed = with_index(ids, "index", ["id"], by=["kind"])
    return indexed.select("kind", "id", dense_id.alias("dense_id"), "n_rows")
