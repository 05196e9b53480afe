"""Streaming ingestion of ratings files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from starloom.functions.lines import RATINGS
from starloom.functions.ratings import SECONDS_PER_DAY, has_valid_timestamp, utc_month
from starloom.operators.ranking import with_preceding_aggregates
from starloom.runtime import materialize, resolve_output_folder
from starloom.sources.delivered import ValidatedRows, validate_lines
from starloom.sources.store import MergedTable, VersionedStore
from starloom.sources.tables import table_path
from starloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    BatchUpdate,
    filter_in_order,
    number_batch_lines,
    read_line_stream,
    run,
)


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*RATINGS.fields).agg(
        F.min("first_file_id").alias("first_file_id")
    )


DISTINCT_RATINGS_TABLE = MergedTable("ratings", _deduplicate_ratings)
MONTHLY_TOTALS_TABLE = MergedTable.summed("months", "month")
LATE_RATINGS_TABLE = MergedTable("late_ratings")
QUARANTINE_TABLE = MergedTable("quarantine")


def load_arriving_ratings(
    spark: SparkSession, source: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest and deduplicate ratings from incoming files, however far apart the duplicates arrive.

    ``source`` is a directory of CSV files or a table of lines. Invalid lines are written to ``quarantine``.
    """
    store = VersionedStore(spark, output)

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        update = BatchUpdate()
        validated = validate_lines(number_batch_lines(batch_df, store, update), RATINGS)
        valid_ratings = validated.good.withColumnRenamed("file_id", "first_file_id")
        update.merge[DISTINCT_RATINGS_TABLE] = _deduplicate_ratings(valid_ratings)
        update.merge[QUARANTINE_TABLE] = validated.quarantine
        return update

    run(read_line_stream(spark, source, pace), store, process_batch, pace)
    return DISTINCT_RATINGS_TABLE.read(store)


def total_arriving_months(
    spark: SparkSession,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    grace_days: int = 120,
) -> DataFrame:
    """Maintain monthly rating totals from files that arrive in order, routing late rows to ``late_ratings``.

    A row is late if it is more than ``grace_days`` older than the latest row of all earlier files.
    Spark's built-in watermark advances per micro-batch and silently drops late rows. This one
    advances per file, so results do not depend on batch boundaries, and late rows are retained.
    """
    store = VersionedStore(spark, output)

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        update = BatchUpdate()
        parsed_df = materialize(
            validate_lines(number_batch_lines(batch_df, store, update), RATINGS).rows
        )
        validated = ValidatedRows(
            filter_in_order(parsed_df, "file_id", store, update, pace)
        )
        valid_ratings = validated.good.filter(has_valid_timestamp())
        previous_max_time = lit(store.notes.get("newest_rated_at")).cast("bigint")
        file_max_times = valid_ratings.groupBy("file_id").agg(
            F.max("rated_at").alias("newest")
        )
        file_max_times = with_preceding_aggregates(
            file_max_times, ["file_id"], maxima={"before": "newest"}
        )
        update.notes["newest_rated_at"] = file_max_times.agg(
            greatest(previous_max_time, F.max("newest"))
        ).first()[0]

        watermark = greatest(previous_max_time, "before") - grace_days * SECONDS_PER_DAY
        is_late = coalesce(col("rated_at") < watermark, lit(False))
        joined_df = valid_ratings.join(file_max_times, "file_id")
        update.merge[LATE_RATINGS_TABLE] = joined_df.filter(is_late).select(
            *valid_ratings.columns
        )
        update.merge[QUARANTINE_TABLE] = validated.quarantine
        update.merge[MONTHLY_TOTALS_TABLE] = joined_df.groupBy(
            utc_month().alias("month")
        ).agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            F.sum(when(~is_late, col("rating"))).alias("total"),
        )
        return update

    run(read_line_stream(spark, source, pace), store, process_batch, pace)
    return (
        MONTHLY_TOTALS_TABLE.read(store)
        .withColumn("mean_rating", try_divide("total", "n_on_time"))
        .drop("total")
    )


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest ``rating_lines`` as a stream and deduplicate the ratings."""
    source = table_path(data_dir, "rating_lines")
    return load_arriving_ratings(
        spark, source, resolve_output_folder(spark, output, "ratings"), pace
    )


def stream_late_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate ``rating_lines`` by month as a stream, with a 120-day watermark."""
    source = table_path(data_dir, "rating_lines")
    return total_arriving_months(
        spark, source, resolve_output_folder(spark, output, "months"), pace
    )
