"""Jobs that validate raw CSV files and ingest them into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.functions import lines as layouts
from starloom.functions.lines import parse_lines, strip_bom, strip_trailing_cr
from starloom.functions.ratings import USER_MOVIE_KEY, integer_divide
from starloom.operators.current import get_latest_titles
from starloom.runtime import resolve_output_folder, scratch_scope
from starloom.sources.delivered import (
    ValidatedRows,
    ValidatedText,
    validate_lines,
    read_lines,
)
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_table, table_path
from starloom.sources.text import scan_text

LINES_PER_CHUNK = 100_000


def ingest_ratings(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse ratings files, or a table of their lines, into ``ratings`` and ``quarantine``.

    The first line of each file is dropped, and duplicates are kept. With ``strict``, a malformed
    line fails the job before anything is written.
    """
    validated = validate_lines(read_lines(spark, source), layouts.RATINGS)
    ratings = validated.good.select(
        "file_id", "line_no", *USER_MOVIE_KEY, "rating", "rated_at"
    )
    return _commit_with_quarantine(
        VersionedStore(spark, output), "ratings", ratings, validated, strict
    )


@scratch_scope()
def import_ratings(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load a bulk CSV export into a plain ``ratings`` table and return a per-file report.

    Unlike :func:`ingest_ratings`, this assigns line numbers only to malformed lines, which go to
    ``quarantine``, so valid lines stream directly into the table. Headers are optional and are dropped
    wherever they appear. The report is stored as ``files`` and has ``file_id, file, n_headers,
    n_good, n_bad``. With ``strict``, a malformed line fails the job before anything is written.
    """
    validated = ValidatedText.of(scan_text(spark, source), layouts.RATINGS)
    if strict:
        validated.fail_if_malformed()
    tables = {
        "ratings": validated.good,
        "quarantine": validated.quarantine,
        "files": validated.files,
    }
    return VersionedStore(spark, output).commit(tables).read("files")


def ingest_profiles(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse profile files into ``profiles`` and ``quarantine``. Each file becomes a batch."""
    validated = validate_lines(read_lines(spark, source), layouts.PROFILES)
    profiles = validated.good.select(
        col("file_id").alias("batch_id"), "line_no", *USER_MOVIE_KEY, "rating"
    )
    return _commit_with_quarantine(
        VersionedStore(spark, output), "profiles", profiles, validated, strict
    )


def ingest_catalogue(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse catalogue files into ``movies`` and ``quarantine``, keeping the latest record per movie id."""
    validated = validate_lines(read_lines(spark, source), layouts.MOVIES)
    return _commit_with_quarantine(
        VersionedStore(spark, output),
        "movies",
        get_latest_titles(validated.good),
        validated,
        strict,
    )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the ratings files staged in ``rating_lines``, quarantining malformed lines."""
    source = table_path(data_dir, "rating_lines")
    return ingest_ratings(
        spark, source, resolve_output_folder(spark, output, "ratings")
    )


def ingest_profile_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the profile files staged in ``profile_lines``, quarantining malformed lines."""
    source = table_path(data_dir, "profile_lines")
    return ingest_profiles(
        spark, source, resolve_output_folder(spark, output, "profiles")
    )


def ingest_catalogue_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the catalogue files staged in ``movie_lines`` and deduplicate to one full title per movie."""
    source = table_path(data_dir, "movie_lines")
    return ingest_catalogue(
        spark, source, resolve_output_folder(spark, output, "catalogue")
    )


def drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the first line of the first ratings file as the header and drop every occurrence in all files.

    The comparison ignores the BOM and trailing CR. Null lines are also dropped; other lines are unchanged.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    first_lines = lines.filter(col("line_no") == 1)
    header = first_lines.agg(min_by(_strip_bom_and_cr(), "file_id")).first()[0]
    return lines.filter(
        col("line").isNotNull() & ~_strip_bom_and_cr().eqNullSafe(header)
    )


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ratings file's line counts by error type, and its number of out-of-order lines.

    Sort order is checked within chunks of lines and then across chunk boundaries, so a large file
    is spread across tasks.
    """
    lines = parse_lines(
        read_table(spark, data_dir, "rating_lines"),
        layouts.RATINGS,
        _strip_bom_and_cr(),
    )
    problem = col("problem")
    lines = lines.select(
        "file_id",
        "line_no",
        "problem",
        integer_divide("line_no", LINES_PER_CHUNK).alias("chunk"),
        when(problem.isNull(), struct(*USER_MOVIE_KEY)).alias("pair"),
    )
    problem_types = (
        layouts.BLANK,
        layouts.HEADER,
        layouts.FIELD_COUNT,
        layouts.BAD_VALUE,
        layouts.OFF_SCALE,
    )
    count_exprs = {
        "n_lines": count("*"),
        **{f"n_{name}": count_if(problem == name) for name in problem_types},
        "n_valid": count("pair"),
    }
    valid_line_no = when(problem.isNull(), col("line_no"))
    chunk_stats = (
        lines.withColumn(
            "unsorted",
            col("pair")
            < _last_preceding_value("pair", ["file_id", "chunk"], "line_no"),
        )
        .groupBy("file_id", "chunk")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            count_if((col("line_no") == 1) & (problem == layouts.HEADER)).alias(
                "headers"
            ),
            count_if("unsorted").alias("unsorted"),
            min_by("pair", valid_line_no).alias("first_pair"),
            max_by("pair", valid_line_no).alias("last_pair"),
        )
    )
    is_boundary_unsorted = col("first_pair") < _last_preceding_value(
        "last_pair", ["file_id"], "chunk"
    )
    return (
        chunk_stats.withColumn("unsorted_seam", is_boundary_unsorted)
        .groupBy("file_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            (F.sum("headers") > 0).alias("has_header"),
            (F.sum("unsorted") + count_if("unsorted_seam")).alias("n_unsorted"),
        )
    )


def _commit_with_quarantine(
    store: VersionedStore,
    table: str,
    df: DataFrame,
    validated: ValidatedRows,
    strict: bool,
) -> DataFrame:
    if strict:
        validated.fail_if_malformed()
    return store.commit({table: df, "quarantine": validated.quarantine}).read(table)


def _strip_bom_and_cr() -> Column:
    return strip_bom(strip_trailing_cr(col("line")))


def _last_preceding_value(column: str, by: list[str], order: str) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(column, ignorenulls=True).over(preceding_window)
