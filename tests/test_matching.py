import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.arrays import top_k_per_row
from starloom.plans.recommend import (
    recommend_all_users,
    recommend_diverse,
    recommend_for_user,
    recommend_new_users,
    serve_profiles,
)
from starloom.sources.store import VersionedStore
from tests.support import (
    assert_same_rows,
    solve_least_squares,
    filter_valid_ratings,
    collect_rows,
    top,
)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 30),
    st.sampled_from([None, 1]),
)
def test_top_k_per_row_matches_full_sort(seed, n_columns, k, decimals):
    rng = np.random.default_rng(seed)
    scores = rng.integers(0, 40, (5, n_columns)) / 27
    scores[rng.random(scores.shape) < np.linspace(0, 1, 5)[:, None]] = -np.inf
    sort_keys = scores if decimals is None else scores.round(decimals)
    expected = [
        (row, column, position)
        for row in range(5)
        for position, column in enumerate(
            np.argsort(-sort_keys[row], kind="stable")[:k], 1
        )
        if np.isfinite(scores[row, column])
    ]
    assert list(zip(*top_k_per_row(scores, k, decimals))) == expected


def test_recommend_for_user_returns_batch_results_with_formatted_lines(spark, odd_dir):
    user = 2**62
    batch_rows = collect_rows(
        recommend_all_users(spark, odd_dir)
        .filter(f"user_id = {user}")
        .orderBy("position")
    )
    expected = [(*row, f"{row[1]:2d}: {row[3] or ''}") for row in batch_rows]
    assert (
        expected and collect_rows(recommend_for_user(spark, odd_dir, user)) == expected
    )
    assert collect_rows(recommend_for_user(spark, odd_dir, 12345)) == []


def test_diverse_recommendations_enforce_genre_cap(spark, odd, odd_dir):
    genres = {
        movie: set((names or "").split("|")) - {""} for movie, _, names in odd["movies"]
    }
    seen = {row[:2] for row in odd["ratings"]} | {row[2:4] for row in odd["profiles"]}
    expected = []
    for user, vector in odd["user_factors"]:
        candidates = {
            m: v
            for m, v in odd["movie_factors"]
            if m in genres and (user, m) not in seen
        }
        selected = []
        for base_position, movie, score in top(vector, candidates, 50):
            if len(selected) < 10 and all(
                sum(g in genres[m] for m in selected) < 3 for g in genres[movie]
            ):
                selected.append(movie)
                expected.append((user, len(selected), movie, base_position, score))
    assert any(position != base for _, position, _, base, _ in expected)
    assert_same_rows(collect_rows(recommend_diverse(spark, odd_dir)), expected)


def test_new_user_recommendations_use_only_profile_ratings(spark, odd, odd_dir, output):
    titles = {movie: title for movie, title, _ in odd["movies"]}
    movie_factors = dict(odd["movie_factors"])
    seen = {row[2:4] for row in odd["profiles"]}
    expected = [
        (user, position, movie, titles[movie], score)
        for user, vector in solve_least_squares(
            filter_valid_ratings(odd["profiles"]), movie_factors
        ).items()
        for position, movie, score in top(
            vector,
            {
                m: v
                for m, v in movie_factors.items()
                if m in titles and (user, m) not in seen
            },
            50,
            9,
        )
    ]
    assert_same_rows(
        collect_rows(recommend_new_users(spark, odd_dir, output)), expected
    )
    assert collect_rows(VersionedStore(spark, output).read("unserved")) == [
        (903, "no valid rating of a known movie")
    ]


def test_serve_profiles_accepts_csv_profiles_and_catalogue(
    spark, odd_dir, tmp_path, output
):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,One,\n2,"Two, The",\n4,Four,\n'
    )
    (tmp_path / "batch.csv").write_text(
        "userId,movieId,rating\n77,1,4\n77,4,9.5\n78,x,1"
    )
    paths = (str(tmp_path / name) for name in ("movies.csv", "batch.csv"))
    recommendations_df = serve_profiles(spark, odd_dir, *paths, output)
    assert collect_rows(recommendations_df.drop("score")) == [(77, 1, 2, "Two, The")]
