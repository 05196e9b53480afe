"""Screen pending ratings for abuse before merging them into the current ratings store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from starloom.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from starloom.operators.current import CURRENT_RATINGS, current_ratings
from starloom.operators.rings import RingRules, find_rings
from starloom.plans.quality import find_suspicious_accounts
from starloom.plans.stores import rating_store
from starloom.runtime import materialize
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_valid_ratings, read_table

WAITING = "unscreened_ratings"
HELD_BACK = "held_back"


def screen_ratings(
    store: VersionedStore, pending: DataFrame, rules: RingRules = RingRules()
) -> DataFrame:
    """Upsert the ``pending`` ratings of accounts outside collusion rings into the current ratings store.

    Returns every row with ``ring_id, ring_size``, ``verdict`` and ``is_current`` (whether it was admitted
    and is now the current rating for its user and movie). Out-of-range ratings are ``invalid`` and valid
    ratings from ring members are ``quarantined``; both are appended to ``held_back`` in the same commit.
    Only rows missing from the store are written, so screening is idempotent.
    """
    ring_verdict = when(isnull("ring_id"), "admitted").otherwise("quarantined")
    verdict = when(is_valid_rating(), ring_verdict).otherwise("invalid")
    screened = materialize(
        pending.join(find_rings(pending, rules), "user_id", "left").withColumn(
            "verdict", verdict
        )
    )
    is_admitted = col("verdict") == "admitted"
    version = struct("rated_at", "rating")

    incoming = materialize(current_ratings(screened.filter(is_admitted)))
    existing = CURRENT_RATINGS.read(
        store, matching=incoming.select(*USER_MOVIE_KEY)
    ).select(*USER_MOVIE_KEY, version.alias("stored"))
    current = materialize(
        incoming.join(existing, USER_MOVIE_KEY, "left").filter(
            isnull("stored") | (version >= col("stored"))
        )
    )
    upserts = current.filter(~version.eqNullSafe(col("stored"))).drop("stored")
    rejected = screened.filter(~is_admitted)
    if HELD_BACK in store:
        rejected = materialize(rejected.exceptAll(store.read(HELD_BACK)))
    if HELD_BACK not in store or not upserts.isEmpty() or not rejected.isEmpty():
        store.commit(append={HELD_BACK: rejected}, merge={CURRENT_RATINGS: upserts})

    with_current_version = screened.join(
        current.select(*USER_MOVIE_KEY, version.alias("current")),
        USER_MOVIE_KEY,
        "left",
    )
    return with_current_version.select(
        *screened.columns,
        (is_admitted & version.eqNullSafe(col("current"))).alias("is_current"),
    )


def screen_rating_rings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RingRules = RingRules(),
) -> DataFrame:
    """Screen ``unscreened_ratings`` for collusion rings and merge the admitted rows into the store at ``output``."""
    return screen_ratings(
        rating_store(spark, data_dir, output),
        read_table(spark, data_dir, WAITING),
        rules,
    )


def ring_impact_by_movie(
    spark: SparkSession, data_dir: str, rules: RingRules = RingRules()
) -> DataFrame:
    """Measure how collusion rings in ``unscreened_ratings`` shift each movie's mean rating.

    Each account's latest pending rating of a movie counts as one vote. ``shift`` is the mean of all votes
    minus the mean of the non-ring votes, in stars, and is null if the movie has no non-ring votes.
    """
    pending = read_table(spark, data_dir, WAITING)
    latest_ratings = current_ratings(pending).join(
        find_rings(pending, rules), "user_id", "left"
    )
    in_ring = isnotnull("ring_id")
    non_ring_mean = avg(when(~in_ring, col("rating")))
    movie_stats = latest_ratings.groupBy("movie_id").agg(
        count_distinct("ring_id").alias("n_rings"),
        count_if(in_ring).alias("n_ring_votes"),
        count_if(~in_ring).alias("n_other_votes"),
        avg(when(in_ring, col("rating"))).alias("ring_mean"),
        non_ring_mean.alias("other_mean"),
        (avg("rating") - non_ring_mean).alias("shift"),
    )
    return movie_stats.filter("n_rings > 0")


def flag_waiting_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shared, automated and colluding accounts in ``unscreened_ratings``, with supporting evidence."""
    return find_suspicious_accounts(read_valid_ratings(spark, data_dir, WAITING))
