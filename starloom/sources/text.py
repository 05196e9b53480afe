"""Assign line numbers to text files read in splits, without materializing or shuffling the text.

A task knows a line's position within its split, but not how many lines precede the split. Lines
are therefore counted per split, and the cumulative sum of those few counts gives each split's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.operators.ranking import with_preceding_aggregates
from starloom.runtime import broadcast_if_small, materialize, clone_session

SPLIT_KEY = ["file", "split"]
LINE_KEY = [*SPLIT_KEY, "serial"]
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
ROW_INDEX_MASK = (1 << 33) - 1
MAX_BROADCAST_SPLITS = 1_000_000


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` and apply :func:`with_line_locations`."""
    return with_line_locations(spark.read.text(path, lineSep="\n"))


def with_line_locations(text_df: DataFrame) -> DataFrame:
    """Return ``file, split, serial, line`` for a text scan, with ``serial`` consecutive within each split.

    ``serial`` is computed only if the query uses it. Streaming input omits it, as it must be added per micro-batch.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    return lines if lines.isStreaming else with_serial_numbers(lines)


def with_serial_numbers(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "serial", monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` and apply :func:`number_lines`.

    Spark sizes splits by the cores currently available, so the partition count is pinned to keep both scans consistent.
    """
    n_splits = spark.conf.get(MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return number_lines(
        scan_text(clone_session(spark, {MIN_PARTITIONS_KEY: n_splits}), path)
    )


def number_lines(lines: DataFrame, first_file_id: int = 1) -> DataFrame:
    """Return ``file_id, file, line_no, line``, assigning file IDs in path order.

    The first scan counts the lines in each split. The result is a second scan joined to the split offsets.
    """
    split_counts = lines.groupBy(*SPLIT_KEY).agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    offsets = broadcast_if_small(
        materialize(_starts(materialize(split_counts), first_file_id)),
        MAX_BROADCAST_SPLITS,
    )
    return lines.join(offsets, SPLIT_KEY).selectExpr(
        "file_id", "file", "serial + shift AS line_no", "line"
    )


class LineScanSummary:
    """Counts all lines in a single scan and retains ``columns`` for those matching ``condition``.

    The input must have line locations. Other lines are aggregated to one row per split and ``kind`` before the shuffle.
    """

    def __init__(
        self, lines: DataFrame, condition: Column, columns: list[str], kind: Column
    ) -> None:
        selected_fields = when(condition, struct("serial", *columns))
        groups = lines.groupBy(
            *SPLIT_KEY, selected_fields.alias("kept"), kind.alias("kind")
        )
        self._groups = materialize(
            groups.agg(F.min("serial").alias("first"), count("*").alias("n"))
        )
        split_counts = self._groups.groupBy(*SPLIT_KEY).agg(
            F.min("first").alias("first"), F.sum("n").alias("n")
        )
        self._starts = _starts(split_counts, first_file_id=1)

    @property
    def chosen(self) -> DataFrame:
        """``file_id, file, line_no`` and the retained columns of the lines matching the condition."""
        lines = self._groups.filter("kept IS NOT NULL").join(self._starts, SPLIT_KEY)
        return lines.selectExpr(
            "file_id", "file", "first + shift AS line_no", "kept.*"
        ).drop("serial")

    @property
    def kinds(self) -> DataFrame:
        """``file_id, file, kind, n, first_line_no``: the line count and first line number per file and kind."""
        groups = self._groups.join(self._starts, SPLIT_KEY).groupBy(
            "file_id", "file", "kind"
        )
        return groups.agg(
            F.sum("n").alias("n"), expr("min(first + shift) AS first_line_no")
        )


def _starts(split_counts: DataFrame, first_file_id: int) -> DataFrame:
    """Return each split's ``file_id`` and ``shift``, the offset that converts ``serial`` to a line number."""
    first_split_columns = F.min("split").alias("split"), lit(1).alias("opens")
    split_counts = split_counts.join(
        split_counts.groupBy("file").agg(*first_split_columns), SPLIT_KEY, "left"
    )
    running_totals = with_preceding_aggregates(
        split_counts, SPLIT_KEY, sums={"lines_before": "n", "files_before": "opens"}
    )
    file_offsets = running_totals.filter("opens = 1").selectExpr(
        "file", "lines_before base", f"files_before + {first_file_id} file_id"
    )
    return running_totals.join(file_offsets, "file").selectExpr(
        *SPLIT_KEY, "file_id", "lines_before - base - first + 1 AS shift"
    )
