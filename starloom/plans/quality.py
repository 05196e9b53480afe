"""Data quality checks to run before training a model or serving a profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.ratings import (
    USER_MOVIE_KEY,
    has_valid_timestamp,
    is_valid_rating,
    integer_divide,
)
from starloom.operators import graph
from starloom.operators.pairs import n_rows, aggregate_weighted_pairs
from starloom.operators.rings import find_rings
from starloom.runtime import materialize
from starloom.sources.gate import audit_input
from starloom.sources.tables import read_valid_ratings, read_table, table_path

MIN_EVIDENCE_MOVIES = 10
SHARED_MIN_DISPUTED_SHARE = 0.25
BURST_MIN_MOVIES_PER_MINUTE = 60
LOCKSTEP_MIN_ACCOUNTS = 3
COMPONENT_MAX_SHARE_OF_LARGEST = 0.1


def summarise_pairs(pairs: DataFrame) -> DataFrame:
    """Return exact rating, user, movie and pair counts, plus the matrix density, from weighted pairs."""
    counts = pairs.agg(
        n_rows().alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        F.count("*").alias("n_pairs"),
    )
    matrix_size = col("n_users").cast("double") * col("n_movies")
    return counts.withColumn("density", try_divide("n_pairs", matrix_size))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the density of ``ratings``, including invalid ratings."""
    return summarise_pairs(
        aggregate_weighted_pairs(read_table(spark, data_dir, "ratings"))
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in ``ratings`` that fail each data quality check. A row may fail several checks."""
    ratings = read_table(spark, data_dir, "ratings")
    distinct_rows = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("copies"))
    flagged = _with_exists_flag(
        distinct_rows, read_table(spark, data_dir, "movies"), "catalogued"
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    total_rows = zeroifnull(F.sum("copies"))
    checks = {
        "null_rating": count_rows_where(col("rating").isNull()),
        "off_scale": count_rows_where(~is_valid_rating()),
        "off_step": count_rows_where(is_valid_rating() & (col("rating") % 0.5 != 0)),
        "bad_time": count_rows_where(col("rated_at").isNull() | ~has_valid_timestamp()),
        "not_in_catalogue": count_rows_where(~col("catalogued")),
        "repeated_row": total_rows - F.count("*"),
        "rated_again": F.count("*") - count_distinct(*USER_MOVIE_KEY),
    }
    totals = flagged.agg(
        total_rows.alias("n_all"),
        *(count.alias(name) for name, count in checks.items()),
    )
    report = totals.unpivot("n_all", list(checks), "check_name", "n_rows")
    return report.select(
        "check_name", "n_rows", try_divide("n_rows", "n_all").alias("share")
    )


def id_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables contain each movie id, to find rated movies missing a title, link or vector."""
    count_tables = {
        "n_ratings": "ratings",
        "n_tags": "tags",
        "n_profile_rows": "profiles",
    }
    flag_tables = {
        "in_catalogue": "movies",
        "has_link": "links",
        "has_features": "movie_factors",
    }
    id_dfs = (
        read_table(spark, data_dir, table).select(
            "movie_id", lit(table).alias("source")
        )
        for table in (*count_tables.values(), *flag_tables.values())
    )
    source = col("source")
    audit = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("movie_id")
        .agg(
            *(
                count_if(source == table).alias(name)
                for name, table in count_tables.items()
            ),
            *(
                bool_or(source == table).alias(name)
                for name, table in flag_tables.items()
            ),
        )
    )
    return audit.withColumn("recommendable", col("in_catalogue") & col("has_features"))


def profile_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid ratings, unknown movies and overlap with existing ratings for each batch and user."""
    profiles = read_table(spark, data_dir, "profiles")
    history = (
        read_table(spark, data_dir, "ratings")
        .select(*USER_MOVIE_KEY)
        .distinct()
        .join(profiles.select("user_id").distinct(), "user_id", "left_semi")
    )
    pairs = profiles.groupBy("batch_id", *USER_MOVIE_KEY).agg(
        F.count("*").alias("n_rows"), count_if(is_valid_rating()).alias("n_valid")
    )
    pairs = _with_exists_flag(
        pairs, read_table(spark, data_dir, "movies"), "catalogued"
    )
    pairs = _with_exists_flag(
        pairs, read_table(spark, data_dir, "movie_factors"), "has_features"
    )
    pairs = _with_exists_flag(pairs, history, "rated_before", USER_MOVIE_KEY)
    user_stats = pairs.groupBy("batch_id", "user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_valid")).alias("n_invalid"),
        F.count("*").alias("n_movies"),
        count_if(~col("catalogued")).alias("n_uncatalogued"),
        count_if(~col("has_features")).alias("n_without_features"),
        count_if("rated_before").alias("n_rated_before"),
    )
    return _with_exists_flag(
        user_stats, history.select("user_id").distinct(), "id_in_use", ["user_id"]
    )


def find_suspicious_accounts(ratings: DataFrame) -> DataFrame:
    """Return one row per suspicious account and ``reason``, with the following metric as ``evidence``.

    ================== ====================================================================
    ``shared``         fraction of its movies with ratings at least one star apart
    ``constant_stars`` the single rating value it gives to every movie
    ``burst``          maximum number of movies rated within one clock minute
    ``lockstep``       number of accounts with identical movies and ratings
    ``ring``           size of its ring (accounts rating the same movies alike in an hour)
    ``closed_circle``  number of accounts in its small, isolated connected component
    ================== ====================================================================
    """
    pairs = materialize(
        ratings.groupBy(*USER_MOVIE_KEY).agg(
            F.count("*").alias("n"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )
    account_stats = materialize(
        pairs.groupBy("user_id").agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_movies"),
            avg((col("highest") - col("lowest") >= 1).cast("int")).alias("disputed"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            bit_xor(xxhash64("movie_id", "highest")).alias("fingerprint"),
        )
    )
    active_accounts = account_stats.filter(col("n_movies") >= MIN_EVIDENCE_MOVIES)
    duplicate_fingerprints = (
        active_accounts.groupBy("fingerprint")
        .count()
        .filter(col("count") >= LOCKSTEP_MIN_ACCOUNTS)
    )
    bursts = (
        ratings.filter(has_valid_timestamp())
        .groupBy("user_id", integer_divide("rated_at", 60))
        .agg(count_distinct("movie_id").alias("movies"))
        .filter(col("movies") >= BURST_MIN_MOVIES_PER_MINUTE)
    )
    user_components = graph.components(pairs).filter("kind = 'user'")
    max_component_size = user_components.agg(zeroifnull(F.max("n_users"))).first()[0]
    small_component_users = user_components.filter(
        col("n_users").between(2, COMPONENT_MAX_SHARE_OF_LARGEST * max_component_size)
    )
    evidence_by_reason = {
        "shared": active_accounts.filter(
            col("disputed") >= SHARED_MIN_DISPUTED_SHARE
        ).select("user_id", "disputed"),
        "constant_stars": active_accounts.filter("lowest = highest").select(
            "user_id", "lowest"
        ),
        "burst": bursts.groupBy("user_id").agg(F.max("movies")),
        "lockstep": active_accounts.join(duplicate_fingerprints, "fingerprint").select(
            "user_id", "count"
        ),
        "ring": find_rings(ratings).select("user_id", "ring_size"),
        "closed_circle": small_component_users.select("id", "n_users"),
    }
    flagged_dfs = (
        df.toDF("user_id", "evidence").select(
            "user_id", lit(reason).alias("reason"), col("evidence").cast("double")
        )
        for reason, df in evidence_by_reason.items()
    )
    account_counts = account_stats.select("user_id", "n_ratings", "n_movies")
    return reduce(DataFrame.union, flagged_dfs).join(account_counts, "user_id")


def strict_training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input would pass strict-mode validation for training, without raising on failure."""
    table_by_source = {
        "ratings": "ratings",
        "profiles": "profiles",
        "rating_lines": "ratings",
        "profile_lines": "profiles",
    }
    reports = (
        audit_input(spark, table_path(data_dir, source), table).select(
            lit(source).alias("source"), "*"
        )
        for source, table in table_by_source.items()
    )
    return reduce(DataFrame.union, reports).drop("file")


def detect_rating_manipulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shared, automated and colluding accounts, whose ratings would distort a model."""
    return find_suspicious_accounts(read_valid_ratings(spark, data_dir))


def _with_exists_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    flag_name: str,
    join_keys: list[str] | None = None,
) -> DataFrame:
    """Add a boolean column ``flag_name`` for whether the row's key is in ``lookup_df``, whose keys must be unique."""
    join_keys = join_keys or ["movie_id"]
    lookup_keys = lookup_df.select(*join_keys, lit(True).alias(flag_name))
    return df.join(lookup_keys, join_keys, "left").select(
        *df.columns, isnotnull(flag_name).alias(flag_name)
    )
