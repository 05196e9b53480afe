"""Tests for detecting rings of colluding accounts. All accounts are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import count

from starloom.operators import rings
from starloom.operators.current import CURRENT_RATINGS
from starloom.operators.rings import RingRules, find_rings
from starloom.plans.screening import (
    HELD_BACK,
    ring_impact_by_movie,
    screen_rating_rings,
)
from starloom.sources.store import VersionedStore
from starloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_rows, write_tables


def reference_rings(rows, rules):
    """Return ``(user_id, ring_id, ring_size)`` tuples by brute-force pairwise comparison of each movie's ratings."""
    ratings_by_movie = defaultdict(list)
    movies_by_pair = defaultdict(set)
    for user, movie, rating, time in rows:
        ratings_by_movie[movie].append((user, rating, time))
    for movie, ratings in ratings_by_movie.items():
        for (a, rating, time), (b, other_rating, other_time) in combinations(
            sorted(ratings), 2
        ):
            if (
                a != b
                and rating == other_rating
                and abs(time - other_time) <= rules.max_gap
            ):
                movies_by_pair[a, b].add(movie)
    ring_by_user = {}
    for (a, b), movies in movies_by_pair.items():
        if len(movies) >= rules.min_movies:
            merged = ring_by_user.get(a, {a}) | ring_by_user.get(b, {b})
            ring_by_user.update(dict.fromkeys(merged, merged))
    return [
        (user, min(members), len(members)) for user, members in ring_by_user.items()
    ]


@pytest.mark.parametrize("quiet_crowd", [1, 12, 1_000])
def test_find_rings_matches_brute_force_with_background_ratings(
    spark, monkeypatch, quiet_crowd
):
    monkeypatch.setattr(rings, "MAX_QUIET_CROWD", quiet_crowd)
    monkeypatch.setattr(rings, "PAIRS_PER_TILE", 100)
    rng = random.Random(quiet_crowd)
    rules = RingRules(max_gap=10, min_movies=3)

    def make_rating(user):
        return (
            user,
            int(rng.expovariate(0.08)),
            rng.choice([4.0, 5.0]),
            rng.randint(1, 150),
        )

    rows = [make_rating(user) for user in range(300) for _ in range(rng.randint(1, 9))]
    for ring_size in (2, 2, 3, 8, 40):
        shared_ratings = [make_rating(None)[1:] for _ in range(5)]
        for user in rng.sample(range(400), ring_size):
            rows += [
                (user, movie, rating, time + rng.randint(0, 12))
                for movie, rating, time in rng.sample(shared_ratings, 4)
            ]
    expected = reference_rings(rows, rules)
    assert len({ring_id for _, ring_id, _ in expected}) > 2 and len(expected) < 150
    assert_same_rows(
        collect_rows(
            find_rings(spark.createDataFrame(rows, SCHEMAS["ratings"]), rules)
        ),
        expected,
    )


def test_hot_movie_large_ring_and_hot_user_avoid_join_explosion(spark, monkeypatch):
    pair_counts, original_join = [], rings.salted_join
    monkeypatch.setattr(
        rings,
        "salted_join",
        lambda *args: pair_counts.append(original_join(*args).count())
        or original_join(*args),
    )
    hot_movie_df = spark.range(20_000).selectExpr(
        "id user_id", "0L movie_id", "5D rating", "1000 + id % 60 rated_at"
    )
    background_df = spark.range(100_000).selectExpr(
        "id div 5", "100 + id", "3D", "1000L"
    )
    hot_user_df = (
        spark.range(100_000)
        .filter("id % 5 > 0")
        .selectExpr("-1L", "100 + id", "3D", "1000L")
    )
    ring_df = spark.range(60_000).selectExpr(
        "50000 + id div 6", "1 + id % 6", "0.5D", "9000 + id % 3000"
    )
    result_df = find_rings(
        hot_movie_df.union(background_df).union(hot_user_df).union(ring_df)
    )
    assert collect_rows(result_df.groupBy("ring_id", "ring_size").agg(count("*"))) == [
        (50_000, 10_000, 10_000)
    ]
    assert sum(pair_counts) < 400_000


def test_screening_is_idempotent_and_retains_rejected_ratings(spark, tmp_path, output):
    ring_rows = [
        (user, movie, 5.0, 100 + user) for user in (7, 8) for movie in range(1, 6)
    ]
    other_rows = [
        (1, 1, 2.0, 9),
        (1, 1, 2.0, 9),
        (1, 2, 1.0, None),
        (2, 1, 4.0, None),
        (2, 2, 0.0, 9),
        (8, 9, None, 9),
    ]
    tables = {
        "ratings": [(1, 1, 3.0, 5), (1, 2, 3.0, 5), (7, 1, 1.0, 5)],
        "unscreened_ratings": ring_rows + other_rows,
    }
    data_dir = write_tables(tmp_path / "first", tables)
    expected = [(*row, 7, 2, "quarantined", False) for row in ring_rows]
    expected += [
        (*row, None, None, "admitted", row[:2] != (1, 2)) for row in other_rows[:4]
    ]
    expected += [
        (*other_rows[4], None, None, "invalid", False),
        (*other_rows[5], 7, 2, "invalid", False),
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(screen_rating_rings(spark, data_dir, output)), expected
        )
    store = VersionedStore(spark, output)
    assert store.version == 2
    assert_same_rows(
        collect_rows(store.read(HELD_BACK)),
        [row[:-1] for row in expected if row[-2] != "admitted"],
    )
    assert_same_rows(
        collect_rows(CURRENT_RATINGS.read(store)),
        [other_rows[0], other_rows[3], *tables["ratings"][1:]],
    )
    assert collect_rows(
        ring_impact_by_movie(spark, data_dir).filter("movie_id = 1")
    ) == [(1, 1, 2, 2, 5.0, 3.0, 1.0)]

    second_data_dir = write_tables(
        tmp_path / "second", tables | {"unscreened_ratings": [(3, 1, 99.0, 1)]}
    )
    screen_rating_rings(spark, second_data_dir, output)
    assert VersionedStore(spark, output).read(HELD_BACK).count() == len(ring_rows) + 3
