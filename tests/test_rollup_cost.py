"""Tests that the rollup counts distinct users per cell without expanding to one row per user and cell."""

from starloom.plans.statistics import genre_decade_rollup
from tests.support import write_tables


def test_counts_distinct_users_across_multiple_bitmask_words(spark, tmp_path):
    movies = [
        (movie, f"Film ({1900 + 10 * (movie % 2)})", f"genre {movie}")
        for movie in range(70)
    ]
    ratings = [
        (user, movie, 4.0, 1) for movie in range(70) for user in range(movie + 1)
    ] * 2
    rollup_df = genre_decade_rollup(
        spark, write_tables(tmp_path, {"movies": movies, "ratings": ratings})
    )
    decades = ("1900s", "1910s")
    expected = {
        (f"genre {movie}", decade): movie + 1
        for movie in range(70)
        for decade in (decades[movie % 2], None)
    }
    expected |= {(None, "1900s"): 69, (None, "1910s"): 70, (None, None): 70}
    assert {
        (row.genre, row.decade): row.n_users for row in rollup_df.collect()
    } == expected
    assert (
        "count(distinct"
        not in rollup_df._jdf.queryExecution().optimizedPlan().toString()
    )
