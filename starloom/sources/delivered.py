"""Load and validate input data delivered as CSV files, tables of raw lines or typed tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starloom.functions import lines as layouts
from starloom.functions.lines import OFF_SCALE, CsvLayout, parse_lines
from starloom.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from starloom.operators.current import get_latest_titles
from starloom.runtime import materialize
from starloom.sources.files import HadoopFileSystem
from starloom.sources.tables import LINES_SCHEMA, SCHEMAS
from starloom.sources.text import (
    LINE_KEY,
    LineScanSummary,
    read_numbered_lines,
    scan_text,
)

log = logging.getLogger(__name__)

TEXT = "text"
LINE_TABLE = "line table"
TYPED_TABLE = "typed table"


@dataclass(frozen=True)
class ValidatedRows:
    """Rows with a ``problem`` column that holds the validation error, or null for valid rows."""

    rows: DataFrame

    @property
    def good(self) -> DataFrame:
        return self.rows.filter(col("problem").isNull()).drop("problem", "line")

    @property
    def quarantine(self) -> DataFrame:
        """The source location, raw text and rejection reason of each invalid line."""
        source_cols = (
            "archive_id",
            "member",
            "file_id",
            "file",
            "name",
            "line_no",
            "line",
        )
        available_cols = (
            column for column in source_cols if column in self.rows.columns
        )
        invalid_rows = self.rows.filter(col("problem").isNotNull())
        return invalid_rows.select(*available_cols, col("problem").alias("reason"))

    def left_out(self) -> dict[str, int]:
        """Count the invalid rows by rejection reason."""
        return dict(
            self.rows.filter(col("problem").isNotNull())
            .groupBy("problem")
            .count()
            .collect()
        )

    def fail_if_malformed(self) -> None:
        row = self.quarantine.head()
        if row:
            raise ValueError(f"Malformed line: {row.asDict()}")


@dataclass(frozen=True)
class ValidatedText(ValidatedRows):
    """Validated lines from text files. Line numbers are computed only for invalid lines.

    ``good`` is a plain scan with no shuffle, join or materialization. ``lines`` also includes the
    headers, flagged by ``is_header``, because they count towards line numbers.
    """

    lines: DataFrame

    @classmethod
    def of(cls, raw_lines: DataFrame, layout: CsvLayout) -> ValidatedText:
        lines = parse_lines(raw_lines, layout).withColumn(
            "is_header", _is_header(layout)
        )
        return cls(lines.filter("NOT is_header").drop(*LINE_KEY, "is_header"), lines)

    @property
    def quarantine(self) -> DataFrame:
        return self._tally.chosen.withColumnRenamed("problem", "reason")

    @property
    def files(self) -> DataFrame:
        """Line counts for each non-empty file: ``file_id, file, n_headers, n_good, n_bad``."""
        counts = (
            expr(f"sum(if(kind = '{kind}', n, 0)) AS n_{kind}")
            for kind in ("headers", "good", "bad")
        )
        return self._tally.kinds.groupBy("file_id", "file").agg(*counts)

    @cached_property
    def _tally(self) -> LineScanSummary:
        line_type = expr(
            "CASE WHEN is_header THEN 'headers' WHEN problem IS NULL THEN 'good' ELSE 'bad' END"
        )
        return LineScanSummary(
            self.lines, line_type == "bad", ["line", "problem"], line_type
        )


def detect_source_format(spark: SparkSession, path: str) -> str:
    """Detect whether ``path`` (a file, folder or glob) contains text, a line table or a typed table."""
    if not HadoopFileSystem(spark, path).is_parquet(path):
        return TEXT
    return LINE_TABLE if "line" in spark.read.parquet(path).columns else TYPED_TABLE


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id, line_no, line`` from a line table or from UTF-8 text files.

    Text files are numbered from 1 in path order, and each path is kept in the ``file`` column.
    """
    if detect_source_format(spark, path) != TEXT:
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return read_numbered_lines(spark, path)


def validate_lines(lines: DataFrame, layout: CsvLayout) -> ValidatedRows:
    """Parse and validate lines, skipping the first line (the header) of each file."""
    return ValidatedRows(parse_lines(lines.filter(col("line_no") > 1), layout))


def load_ratings(spark: SparkSession, path: str) -> ValidatedRows:
    """Load ``user_id, movie_id, rating`` for training, dropping header lines wherever they appear."""
    source_format = detect_source_format(spark, path)
    layout = layouts.UNTIMED_RATINGS
    if source_format == TEXT:
        return ValidatedText.of(scan_text(spark, path), layout)
    if source_format == LINE_TABLE:
        return ValidatedRows(
            parse_lines(read_lines(spark, path).filter(~_is_header(layout)), layout)
        )
    return ValidatedRows(
        _validate_rating_scale(spark.read.schema(SCHEMAS["ratings"]).parquet(path))
    )


def load_profiles(spark: SparkSession, path: str) -> ValidatedRows:
    """Load ``batch_id, line_no, user_id, movie_id, rating``. Each CSV file is one batch.

    A row whose only error is an off-scale rating keeps its ids, since it still identifies a movie
    the user has seen.
    """
    if detect_source_format(spark, path) == TYPED_TABLE:
        return ValidatedRows(
            _validate_rating_scale(spark.read.schema(SCHEMAS["profiles"]).parquet(path))
        )
    rows = validate_lines(read_lines(spark, path), layouts.PROFILES).rows
    batch_id = col("file_id").alias("batch_id")
    return ValidatedRows(
        rows.select(batch_id, "line_no", *USER_MOVIE_KEY, "rating", "problem")
    )


def load_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Load ``movie_id, title, genres``. CSV input is deduplicated by id, keeping the last valid line."""
    if detect_source_format(spark, path) == TYPED_TABLE:
        return spark.read.schema(SCHEMAS["movies"]).parquet(path)
    validated = validate_lines(read_lines(spark, path), layouts.MOVIES)
    log.info("Catalogue lines left out: %s", validated.left_out())
    return materialize(get_latest_titles(validated.good).drop("n_lines"))


def filter_valid_ids(validated: ValidatedRows) -> DataFrame:
    """Return the rows with valid ids, including those with an off-scale rating."""
    return validated.rows.filter(
        col("problem").isNull() | (col("problem") == OFF_SCALE)
    )


def _is_header(layout: CsvLayout) -> Column:
    """Check whether ``line`` is the header, allowing an optional BOM and trailing CR."""
    header_variants = [
        f"{bom}{layout.header}{cr}" for bom in ("", "\ufeff") for cr in ("", "\r")
    ]
    return coalesce(col("line").isin(header_variants), lit(False))


def _validate_rating_scale(df: DataFrame) -> DataFrame:
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    problem = (
        when(~has_ids, layouts.BAD_VALUE)
        .when(is_valid_rating(), None)
        .otherwise(OFF_SCALE)
    )
    return df.withColumn("problem", problem)


def write_csv(df: DataFrame, layout: CsvLayout, path: str) -> None:
    """Write ``df`` to a new folder of UTF-8 CSV files in ``layout``, with headers and RFC 4180 quoting."""
    df.select(*layout.fields).toDF(*layout.header.split(",")).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, layout: CsvLayout, path: str) -> DataFrame:
    """Read files written by :func:`write_csv`, distinguishing empty strings from nulls."""
    schema = ", ".join(
        f"{name} {field_type.sql_type}" for name, field_type in layout.fields.items()
    )
    options = {
        "escape": '"',
        "nullValue": "\0",
        "multiLine": layout.quoting,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, schema, header=True, **options)
