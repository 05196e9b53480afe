"""Exact detection of coordinated rating rings that avoids all-pairs comparison in hot windows.

Matches outside hot windows are counted directly (``coincidences``), which resolves most links. The steps below
apply only to accounts that could gain another link from their ratings in hot windows.

Time is bucketed into slots as long as the maximum gap, and a *window* is two adjacent slots for one movie
and rating. Matching ratings share a window, so accounts are compared only within windows. A window is *hot*
if its size (``crowd``) exceeds ``MAX_QUIET_CROWD``. Two optimisations handle this skew without losing links:

* Each account skips its largest hot windows, as long as they cover fewer movies than a link requires.
  All accounts order windows the same way, so linked accounts are still compared in their smallest matching
  window (prefix filtering; Chaudhuri et al., 2006). A new release that everybody rates therefore adds no cost.
* Accounts in a hot window are first compared with only two hub accounts. This merges a large ring into one
  connected component in linear time, and accounts in the same component are not compared again.

The remaining comparisons use a salted join to spread hot windows across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.functions.ratings import (
    USER_MOVIE_KEY,
    has_valid_timestamp,
    is_valid_rating,
    integer_divide,
)
from starloom.operators.coincidences import count_matches
from starloom.operators.graph import find_connected_components, relabel_nodes
from starloom.operators.joins import salted_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import keeps_only_result, materialize

MAX_QUIET_CROWD = 64
PAIRS_PER_TILE = 1_000_000


@dataclass(frozen=True)
class RingRules:
    """Thresholds for matching ratings and linking accounts.

    Two ratings match if they have the same movie and value and are at most ``max_gap`` seconds apart.
    Two accounts are linked if they match on at least ``min_movies`` movies, regardless of their other ratings.
    """

    max_gap: int = 3_600
    min_movies: int = 5

    def __post_init__(self) -> None:
        if self.max_gap < 1 or self.min_movies < 1:
            raise ValueError(f"max_gap and min_movies must be positive: {self}")


@keeps_only_result
def find_rings(ratings: DataFrame, rules: RingRules = RingRules()) -> DataFrame:
    """Return ``user_id, ring_id, ring_size`` for each account in a ring (a connected component of linked accounts).

    ``ring_id`` is the ring's lowest user id. Rows with an out-of-range rating or no valid timestamp are ignored.
    """
    ratings = ratings.filter(is_valid_rating() & has_valid_timestamp()).dropna(
        subset=USER_MOVIE_KEY
    )
    match_counts = materialize(
        count_matches(
            ratings, rules.max_gap, MAX_QUIET_CROWD, at_least=min(2, rules.min_movies)
        )
    )
    linked_pairs = match_counts.filter(
        (col("one") != col("other")) & (col("n_movies") >= rules.min_movies)
    )
    edges = linked_pairs.select(
        xxhash64("one").alias("a"), xxhash64("other").alias("b")
    )
    accounts = linked_pairs.select(explode(array("one", "other")).alias("user_id"))
    candidate_accounts = materialize(_find_candidate_accounts(match_counts, rules))
    if not candidate_accounts.isEmpty():
        components = _groups(
            ratings.join(candidate_accounts, "user_id", "left_semi"), rules
        )
        edges = edges.union(components.select(xxhash64("user_id"), "node"))
        accounts = accounts.union(components.select("user_id"))
    accounts = accounts.distinct().withColumn("node", xxhash64("user_id"))
    members = materialize(
        relabel_nodes(accounts, "node", find_connected_components(edges))
    )
    rings = members.groupBy("node").agg(
        F.min("user_id").alias("ring_id"), count("*").alias("ring_size")
    )
    return members.join(materialize(rings.filter("ring_size > 1")), "node").drop("node")


def _find_candidate_accounts(match_counts: DataFrame, rules: RingRules) -> DataFrame:
    """Return accounts whose hot-window movie count plus highest match count elsewhere reaches ``min_movies``.

    ``match_counts`` omits pairs with a single match, so every account is assumed to have at least one.
    """
    is_hot_count = col("one") == col("other")
    account_counts = match_counts.withColumn("user_id", explode(array("one", "other")))
    n_hot_movies, max_other_matches = (
        F.max(when(condition, col("n_movies")))
        for condition in (is_hot_count, ~is_hot_count)
    )
    upper_bounds = account_counts.groupBy("user_id").agg(
        (n_hot_movies + greatest(max_other_matches, lit(1))).alias("most")
    )
    return upper_bounds.filter(col("most") >= rules.min_movies).select("user_id")


def _groups(ratings: DataFrame, rules: RingRules) -> DataFrame:
    """Return ``user_id, node``, where ``node`` identifies the account's connected component by one member's hash."""
    activity = _aggregate_slot_activity(ratings, rules)
    prefix_rows = activity.filter("NOT sits_out").withColumn("label", col("node"))
    accounts = activity.select("user_id", "node").distinct()
    hot_rows = prefix_rows.filter(col("crowd") > MAX_QUIET_CROWD)
    if not hot_rows.isEmpty():
        hub_components = materialize(
            find_connected_components(
                _verify_candidate_pairs(_build_hub_pairs(hot_rows), activity, rules)
            )
        )
        prefix_rows = materialize(relabel_nodes(prefix_rows, "label", hub_components))
        accounts = relabel_nodes(accounts, "node", hub_components)

    pairs = materialize(_find_candidate_pairs(prefix_rows, rules))
    is_confirmed = col("n_movies") >= rules.min_movies
    edges = pairs.filter(is_confirmed).selectExpr("one.label AS a", "other.label AS b")
    edges = edges.union(
        _verify_candidate_pairs(pairs.filter(~is_confirmed), activity, rules)
    )
    return materialize(
        relabel_nodes(accounts, "node", find_connected_components(edges))
    )


def _aggregate_slot_activity(ratings: DataFrame, rules: RingRules) -> DataFrame:
    """Return each account's ``first`` and ``last`` timestamp per slot, once per shared window containing the slot.

    Accounts with too few movies in shared windows are dropped. The rest get ``n_visits``, their row count,
    and ``n_unseen``, the number of movies in the rows that prefix filtering skips (``sits_out``).
    """
    slot = integer_divide("rated_at", rules.max_gap).alias("slot")
    slots = ratings.groupBy("user_id", "movie_id", "rating", slot)
    slots = materialize(
        slots.agg(F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    )
    windows = array(
        *(
            struct("movie_id", "rating", (col("slot") - offset).alias("slot"))
            for offset in (0, 1)
        )
    )
    activity = slots.select(
        "user_id", explode(windows).alias("window"), "first", "last"
    )
    window_stats = activity.groupBy("window").agg(
        count("*").alias("crowd"), expr("min(user_id) < max(user_id) AS shared")
    )
    activity = materialize(
        activity.join(
            materialize(window_stats.filter("shared").drop("shared")), "window"
        )
    )

    sort_key = struct("crowd", "window")
    user_movies = activity.groupBy("user_id", "window.movie_id").agg(
        F.max(sort_key).alias("heat")
    )
    hottest_movies = top_k_per_group(
        user_movies, ["user_id"], [desc("heat")], rules.min_movies
    ).groupBy("user_id")
    is_skipped = (col("position") < rules.min_movies) & (
        col("heat.crowd") > MAX_QUIET_CROWD
    )
    cutoffs = hottest_movies.agg(
        F.min("heat").alias("limit"),
        count_if(is_skipped).alias("n_unseen"),
        count("*").alias("n"),
    )
    activity_counts = activity.groupBy("user_id").agg(count("*").alias("n_visits"))
    accounts = materialize(
        cutoffs.filter(col("n") == rules.min_movies).join(activity_counts, "user_id")
    )
    derived_columns = {
        "node": xxhash64("user_id"),
        "sits_out": (sort_key > col("limit")) & (col("crowd") > MAX_QUIET_CROWD),
    }
    return materialize(
        activity.join(accounts, "user_id")
        .withColumns(derived_columns)
        .drop("limit", "n")
    )


def _build_hub_pairs(hot_rows: DataFrame) -> DataFrame:
    """Pair each account in a hot window with the window's two hubs: its lowest and highest node."""
    members = hot_rows.select("window", "node", _account_struct().alias("member"))
    hubs = members.groupBy("window").agg(
        array(min_by("member", "node"), max_by("member", "node")).alias("hubs")
    )
    pairs = members.join(materialize(hubs), "window").select(
        "member", explode("hubs").alias("hub")
    )
    return (
        pairs.filter("member != hub")
        .selectExpr("least(member, hub) one", "greatest(member, hub) other")
        .distinct()
    )


def _find_candidate_pairs(prefix_rows: DataFrame, rules: RingRules) -> DataFrame:
    """Return ``one, other, n_movies`` for accounts in different components that may be linked.

    ``n_movies`` counts only the matches that prefix filtering did not skip. In each window, only accounts
    outside the largest component are on the probe side of the join.
    """
    component_sizes = prefix_rows.groupBy("window", "label").count()
    largest_components = materialize(
        component_sizes.groupBy("window").agg(
            F.max(struct("count", "label"))["label"].alias("main")
        )
    )
    probe_rows = prefix_rows.join(largest_components, "window").filter("label != main")
    probe_rows = materialize(
        probe_rows.select(
            "window", "crowd", "main", _account_struct().alias("stray"), "first", "last"
        )
    )
    other_rows = prefix_rows.select(
        "window", _account_struct().alias("met"), *_other_time_columns()
    )
    n_salts = least("crowd", ceil(F.pow("crowd", 2) / PAIRS_PER_TILE))
    matches = salted_join(
        probe_rows, other_rows, "window", pmod("stray.node", n_salts)
    ).filter(_match_condition(rules))
    matches = matches.filter(
        "stray.label != met.label AND (met.label = main OR stray.node < met.node)"
    )
    pairs = matches.groupBy(
        least("stray", "met").alias("one"), greatest("stray", "met").alias("other")
    )
    pairs = pairs.agg(count_distinct("window.movie_id").alias("n_movies"))
    return pairs.filter(
        col("n_movies") + greatest("one.n_unseen", "other.n_unseen") >= rules.min_movies
    )


def _verify_candidate_pairs(
    pairs: DataFrame, activity: DataFrame, rules: RingRules
) -> DataFrame:
    """Return the labels ``a, b`` of linked pairs, probing ``other`` with the rows of ``one``, which has fewer."""
    node_activity = activity.select("node", "window", "first", "last")
    probe_rows = (
        pairs.select("one", "other", "one.node")
        .join(node_activity, "node")
        .withColumn("node", col("other.node"))
    )
    matches = probe_rows.join(
        activity.select("node", "window", *_other_time_columns()), ["node", "window"]
    ).filter(_match_condition(rules))
    match_counts = matches.groupBy("one", "other").agg(
        count_distinct("window.movie_id").alias("n_movies")
    )
    return match_counts.filter(col("n_movies") >= rules.min_movies).selectExpr(
        "one.label AS a", "other.label AS b"
    )


def _account_struct() -> Column:
    """Return a struct of the account fields used in a pair. The account with fewer activity rows sorts first."""
    return struct("n_visits", "node", "label", "n_unseen")


def _other_time_columns() -> tuple[Column, Column]:
    return col("first").alias("other_first"), col("last").alias("other_last")


def _match_condition(rules: RingRules) -> Column:
    """Check that the closest timestamps of two rows are within ``max_gap``, which always holds in the same slot."""
    return (
        greatest(col("first") - col("other_last"), col("other_first") - col("last"))
        <= rules.max_gap
    )
