"""Tables maintained incrementally from the ratings stream. Late and out-of-order rows are always accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
)

from starloom.functions.ratings import (
    USER_MOVIE_KEY,
    SECONDS_PER_DAY,
    has_valid_timestamp,
    liked,
    is_valid_rating,
    integer_divide,
)
from starloom.operators.current import CURRENT_RATINGS, current_ratings
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize, resolve_output_folder
from starloom.sources.store import MergedTable, VersionedStore
from starloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    BatchUpdate,
    read_table_stream,
    run,
)

SESSION_GAP_SECONDS = 1_800
CHART_WEEKS = 4
CHART_LENGTH = 10
DAYS_PER_WEEK = 7
PERIODS_PER_BITMASK = 64


def fuse_sessions(spans: DataFrame) -> DataFrame:
    """Merge each user's activity intervals that overlap or fall within the session gap.

    Intervals that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This limits the window to one row per user and bucket, however many ratings the user has.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"),
    )
    buckets = spans.groupBy(
        "user_id", integer_divide("started_at", SESSION_GAP_SECONDS)
    ).agg(*aggregations)
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens", col("started_at") - previous_max_end > SESSION_GAP_SECONDS
        )
        .withColumn(
            "session",
            count_if("opens").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("user_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def build_period_bitmasks(ratings: DataFrame) -> DataFrame:
    """Encode each rating's chart periods as a bitmask, returning ``user_id, movie_id, word, periods``.

    A period's bit is indexed by its last week. A rating's bits usually fit in one 64-bit word but may span two.
    """
    week = integer_divide("rated_at", DAYS_PER_WEEK * SECONDS_PER_DAY).cast("int")
    first_word, last_word = (
        integer_divide(week + offset, PERIODS_PER_BITMASK).cast("int")
        for offset in (0, CHART_WEEKS - 1)
    )
    words = ratings.select(
        *USER_MOVIE_KEY,
        week.alias("week"),
        explode(sequence(first_word, last_word)).alias("word"),
    )
    base_mask = f"{2**CHART_WEEKS - 1}L"
    shift = f"(week - word * {PERIODS_PER_BITMASK})"
    period_mask = expr(
        f"if({shift} < 0, shiftright({base_mask}, -{shift}), shiftleft({base_mask}, {shift}))"
    )
    return words.select(*USER_MOVIE_KEY, "word", period_mask.alias("periods"))


def unite_periods(words: DataFrame) -> DataFrame:
    return words.groupBy(*USER_MOVIE_KEY, "word").agg(
        bit_or("periods").alias("periods")
    )


def count_users_per_period(words: DataFrame) -> DataFrame:
    """Return ``period, movie_id, n_users`` from bitmasks, which must be disjoint for each user-movie pair.

    Identical bitmasks are grouped first so that each is exploded only once.
    """
    mask_counts = words.groupBy("movie_id", "word", "periods").count()
    exploded_df = mask_counts.withColumn(
        "bit", explode(lit(list(range(PERIODS_PER_BITMASK))))
    )
    period = col("word") * PERIODS_PER_BITMASK + col("bit") - (CHART_WEEKS - 1)
    grouped = exploded_df.filter("getbit(periods, bit) = 1").groupBy(
        period.alias("period"), "movie_id"
    )
    return grouped.agg(F.sum("count").alias("n_users"))


SESSIONS_TABLE = MergedTable("sessions", fuse_sessions)
COUNTED_PERIODS_TABLE = MergedTable("counted_periods", unite_periods, lookup="user_id")
PERIOD_USERS_TABLE = MergedTable.summed(
    "period_users", "period", "movie_id", lookup="period"
)
MOVIE_VOTES_TABLE = MergedTable.summed("movie_votes", "movie_id")


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating per user and movie. A late-arriving older row never overwrites a newer one."""
    store = VersionedStore(
        spark, resolve_output_folder(spark, output, "latest-ratings")
    )
    ratings = read_table_stream(spark, data_dir, "ratings", pace)
    run(
        ratings,
        store,
        lambda batch_df: BatchUpdate(
            merge={CURRENT_RATINGS: current_ratings(batch_df)}
        ),
        pace,
    )
    return CURRENT_RATINGS.read(store)


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running rating averages in ``movie_stats``. A newer rating retracts the user's previous one."""
    store = VersionedStore(spark, resolve_output_folder(spark, output, "movie-stats"))

    def to_vote_deltas(ratings: DataFrame, sign: int) -> DataFrame:
        n_liked = sign * liked().cast("bigint")
        columns = lit(sign).cast("bigint"), sign * col("rating"), n_liked
        return ratings.select("movie_id", *columns).toDF(
            "movie_id", "n_users", "total", "n_liked"
        )

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        upserts = materialize(current_ratings(batch_df))
        votes = to_vote_deltas(upserts, +1)
        if store.version:
            stored_ratings = CURRENT_RATINGS.read(
                store, matching=upserts.select(*USER_MOVIE_KEY)
            )
            stored_ratings = stored_ratings.select(
                *USER_MOVIE_KEY, struct("rated_at", "rating").alias("old")
            )
            is_newer = isnull("old") | (struct("rated_at", "rating") > col("old"))
            upserts = materialize(
                upserts.join(stored_ratings, USER_MOVIE_KEY, "left").filter(is_newer)
            )
            retractions = upserts.filter(isnotnull("old")).select(
                "movie_id", "old.rating"
            )
            votes = (
                to_vote_deltas(upserts, +1)
                .union(to_vote_deltas(retractions, -1))
                .union(MOVIE_VOTES_TABLE.read(store))
            )
        vote_totals = materialize(MOVIE_VOTES_TABLE.merge(votes))
        mean_rating = (col("total") / col("n_users")).alias("mean_rating")
        stats = vote_totals.select("movie_id", "n_users", mean_rating, "n_liked")
        tables = {MOVIE_VOTES_TABLE.name: vote_totals, "movie_stats": stats}
        return BatchUpdate(replace=tables, merge={CURRENT_RATINGS: upserts.drop("old")})

    run(read_table_stream(spark, data_dir, "ratings", pace), store, process_batch, pace)
    return store.read("movie_stats")


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's ratings. A late row may extend a session or merge two sessions."""
    store = VersionedStore(spark, resolve_output_folder(spark, output, "sessions"))
    spans = (
        read_table_stream(spark, data_dir, "ratings", pace)
        .filter(is_valid_rating() & has_valid_timestamp())
        .selectExpr(
            "user_id",
            "rated_at started_at",
            "rated_at ended_at",
            "1L n_ratings",
            "rating total",
        )
    )
    run(
        spans,
        store,
        lambda batch_df: BatchUpdate(merge={SESSIONS_TABLE: fuse_sessions(batch_df)}),
        pace,
    )
    sessions = SESSIONS_TABLE.read(store)
    return sessions.withColumn("mean_rating", col("total") / col("n_ratings")).drop(
        "total"
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``chart``, the top movies by distinct users over four-week periods that slide weekly.

    Each micro-batch adds only users not yet counted for a movie and period, and re-ranks only the affected
    periods. Stored bitmasks record the periods in which each user has already been counted for a movie.
    """
    store = VersionedStore(spark, resolve_output_folder(spark, output, "trending"))

    def process_batch(batch_df: DataFrame) -> BatchUpdate:
        new_masks = materialize(unite_periods(build_period_bitmasks(batch_df)))
        if store.version:
            stored_masks = COUNTED_PERIODS_TABLE.read(
                store, matching=new_masks.drop("periods")
            )
            joined_df = new_masks.join(
                stored_masks.withColumnRenamed("periods", "counted"),
                [*USER_MOVIE_KEY, "word"],
                "left",
            )
            uncounted_masks = joined_df.select(
                *USER_MOVIE_KEY,
                "word",
                expr("periods & ~zeroifnull(counted)").alias("periods"),
            )
            new_masks = materialize(uncounted_masks.filter("periods != 0"))
        count_deltas = materialize(count_users_per_period(new_masks))
        user_counts = count_deltas
        affected_periods = count_deltas.select("period").distinct()
        if store.version:
            user_counts = PERIOD_USERS_TABLE.merge(
                PERIOD_USERS_TABLE.read(store, matching=affected_periods).union(
                    count_deltas
                )
            )
        period_start = date_from_unix_date(col("period") * DAYS_PER_WEEK).alias(
            "period_start"
        )
        top_movies = top_k_per_group(
            user_counts, ["period"], [desc("n_users"), asc("movie_id")], CHART_LENGTH
        )
        chart = top_movies.select(period_start, "position", "movie_id", "n_users")
        if store.version:
            chart = chart.union(
                store.read("chart").join(
                    affected_periods.select(period_start), "period_start", "left_anti"
                )
            )
        return BatchUpdate(
            replace={"chart": chart},
            merge={PERIOD_USERS_TABLE: count_deltas, COUNTED_PERIODS_TABLE: new_masks},
        )

    run(
        read_table_stream(spark, data_dir, "ratings", pace).filter(
            is_valid_rating() & has_valid_timestamp()
        ),
        store,
        process_batch,
        pace,
    )
    return store.read("chart")
