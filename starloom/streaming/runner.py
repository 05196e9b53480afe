"""Run file-based streaming jobs with exactly-once semantics.

A job writes each micro-batch to a :class:`VersionedStore` in a single commit that also records the
batch ID. Spark replays an interrupted batch; if its commit had already succeeded, the replay is
skipped. The Spark checkpoint is kept inside the store so that the two stay in sync.

Jobs must not drop late rows, so Spark watermarks are not used. State is kept in the store's tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from starloom.runtime import scratch_scope
from starloom.sources.files import PARQUET_SUFFIX, HadoopFileSystem
from starloom.sources.store import MergedTable, VersionedStore
from starloom.sources.tables import LINES_SCHEMA, SCHEMAS, table_path
from starloom.sources.text import with_line_locations, number_lines, with_serial_numbers


@dataclass(frozen=True)
class Pace:
    """Trigger and retention settings. By default a job processes all available files in one batch and returns.

    With an ``interval`` such as ``"1 minute"`` it keeps polling for new files. After each batch, it deletes
    the folders it wrote that its last ``keep_versions`` commits no longer reference. A job that requires
    ordered input fails on out-of-order rows, or writes them to ``out_of_order`` if ``set_aside`` is true.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int = 3
    set_aside: bool = False


AVAILABLE_NOW = Pace()
OUT_OF_ORDER_TABLE = MergedTable("out_of_order")


@dataclass
class BatchUpdate:
    """The changes produced by one micro-batch, passed to :meth:`VersionedStore.commit`."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    merge: dict[MergedTable, DataFrame] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    return (
        _create_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[table])
        .parquet(_to_source_glob(spark, table_path(data_dir, table)))
    )


def read_line_stream(
    spark: SparkSession, source: str, trigger_config: Pace
) -> DataFrame:
    """Stream lines from CSV files, or from a table of lines if ``source`` ends in ``.parquet``.

    Pass each micro-batch through :func:`number_batch_lines`. A source file's lines must not span multiple Parquet files.
    """
    reader = _create_stream_reader(spark, trigger_config)
    path = _to_source_glob(spark, source)
    if source.rstrip("/").endswith(PARQUET_SUFFIX):
        return reader.schema(LINES_SCHEMA).parquet(path)
    return with_line_locations(reader.text(path, lineSep="\n"))


def number_batch_lines(
    batch_df: DataFrame, store: VersionedStore, update: BatchUpdate
) -> DataFrame:
    """Return the micro-batch with ``file_id, line_no, line``. CSV file IDs continue from the previous batch."""
    if "file_id" in batch_df.columns:
        return batch_df
    last_file_id = store.notes.get("n_files", 0)
    lines = number_lines(with_serial_numbers(batch_df), first_file_id=last_file_id + 1)
    update.notes["n_files"] = lines.agg(F.max("file_id")).first()[0] or last_file_id
    return lines


def filter_in_order(
    batch_df: DataFrame,
    key: str,
    store: VersionedStore,
    update: BatchUpdate,
    trigger_config: Pace,
) -> DataFrame:
    """Return the rows whose ``key`` exceeds the high-water mark of earlier batches.

    Other rows would produce incorrect results, so they raise ``ValueError`` or, with ``set_aside``, go to ``out_of_order``.
    """
    metadata_key = f"last_{key}"
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return batch_df
    high_water_mark = store.notes.get(metadata_key, min_key - 1)
    update.notes[metadata_key] = max(max_key, high_water_mark)
    if min_key > high_water_mark:
        return batch_df
    if not trigger_config.set_aside:
        raise ValueError(
            f"{key} {min_key} arrived after {high_water_mark}; a pace with set_aside goes on without it"
        )
    update.merge[OUT_OF_ORDER_TABLE] = batch_df.filter(col(key) <= high_water_mark)
    return batch_df.filter(col(key) > high_water_mark)


def run(
    stream_df: DataFrame,
    store: VersionedStore,
    process_batch: Callable[[DataFrame], BatchUpdate],
    trigger_config: Pace,
) -> None:
    """Commit the result of ``process_batch`` for every micro-batch until the stream ends or is stopped."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("micro_batch", -1):
            # This batch is already committed, but Spark's state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            update = process_batch(batch_df)
            notes = {**update.notes, "micro_batch": batch_id}
            store.commit(update.replace, merge=update.merge, notes=notes)
        store.expire(trigger_config.keep_versions)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.path}/_checkpoint")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    # By default Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )


def _to_source_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the file source accepts only directories and globs."""
    if not HadoopFileSystem(spark, path).is_file(path):
        return path
    folder, separator, file_name = path.rpartition("/")
    return f"{folder}{separator}{{{file_name}}}"
