"""File pruning and predicate pushdown for key lookups on tables sorted by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starloom.functions import arrays
from starloom.sources.files import HadoopFileSystem

KEY_RANGES_DIR = "_key_ranges"
MAX_PUSHED_KEYS = 2_000


def write_key_ranges(spark: SparkSession, folder: str, key: str) -> None:
    """Write each file's min and max ``key`` to a metadata subfolder that readers of ``folder`` ignore."""
    by_file = (
        spark.read.parquet(folder)
        .selectExpr("_metadata.file_name", f"bigint({key}) AS key")
        .groupBy("file_name")
    )
    by_file.agg(F.min("key").alias("low"), F.max("key").alias("high")).write.parquet(
        f"{folder}/{KEY_RANGES_DIR}/files"
    )


def prune_files_by_key(folders: list[str], keys: DataFrame) -> list[str]:
    """Return the files whose key range contains a value in ``keys``, a single-column DataFrame of any size.

    Folders without key ranges are returned unpruned. The ranges are collected to the driver, where
    they take no more memory than a file listing.
    """
    spark = keys.sparkSession
    fs = HadoopFileSystem(spark, folders[0])
    paths = []
    bounds = []
    unindexed_folders = [
        folder for folder in folders if not fs.exists(f"{folder}/{KEY_RANGES_DIR}")
    ]
    for folder in (folder for folder in folders if folder not in unindexed_folders):
        ranges = spark.read.schema("file_name string, low long, high long").parquet(
            f"{folder}/{KEY_RANGES_DIR}/files"
        )
        for file_name, *key_range in ranges.dropna().collect():
            paths.append(f"{folder}/{file_name}")
            bounds.append(key_range)
    if not paths:
        return unindexed_folders
    min_keys, max_keys = np.array(bounds).T

    def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(min_keys), bool)
        for batch in batches:
            values = np.sort(arrays.to_numpy_array(batch[0]))
            has_match |= np.searchsorted(values, min_keys) < np.searchsorted(
                values, max_keys, side="right"
            )
        yield pa.record_batch({"file": np.flatnonzero(has_match)})

    return unindexed_folders + [
        paths[i]
        for (i,) in keys.dropna()
        .mapInArrow(match_files, "file long")
        .distinct()
        .collect()
    ]


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build an ``IN`` predicate that lets the scan skip row groups and pages within files.

    Returns an always-true filter if there are no keys or more than ``MAX_PUSHED_KEYS`` distinct keys.
    """
    values = keys.dropna().distinct().head(MAX_PUSHED_KEYS + 1)
    if not 0 < len(values) <= MAX_PUSHED_KEYS:
        return lit(True)
    return expr(
        f"{keys.columns[0]} IN ({', '.join(str(value) for (value,) in values)})"
    )
