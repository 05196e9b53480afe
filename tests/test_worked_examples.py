"""Test jobs on small datasets against hand-calculated expected results."""

from datetime import date
from math import sqrt

import pytest

from starloom.jobs import discover_jobs
from tests.support import (
    assert_same_rows,
    bucket,
    make_line_rows,
    collect_rows,
    write_tables,
    make_zip,
)

# Movie IDs chosen so that ratings by users 1 and 2 fall into the corresponding split.
TRAIN, VALIDATION, TEST = (
    next(
        movie_id
        for movie_id in range(100, 999)
        if {bucket(1, movie_id), bucket(2, movie_id)} <= split_buckets
    )
    for split_buckets in (set(range(6)), {6, 7}, {8, 9})
)
TABLES = {
    "ratings": [
        (1, TRAIN, 1.0, 30),
        (1, TRAIN, 3.0, None),
        (2, TRAIN, 5.0, 10),
        (1, VALIDATION, 2.0, 20),
        (1, TEST, 4.0, 40),
        (3, TEST, 99.0, 50),
    ],
    "profiles": [(1, 1, 9, TRAIN, 4.0)],
    "movies": [(TRAIN, "Lamp, The (1999) ", "b|a|b|"), (7, None, None)],
    "links": [(TRAIN, "007", None)],
    "tags": [(1, TRAIN, "x", 1), (1, TRAIN, None, 2), (5, TRAIN, "", None)],
    "archives": [
        (1, "a.zip", make_zip(("d/ratings.csv", "header\r\n1,2,3,4\n\n"))),
        (2, "b.zip", b"not a zip"),
    ],
}


def expected_bias_errors(damping):
    """Return the bias model's expected absolute errors on the validation and test splits.

    The training mean is 3, the only training movie has bias 0, and user 1's two residuals sum to -2.
    """
    prediction = 3 - 2 / (2 + damping)
    return abs(prediction - 2), abs(prediction - 4)


def vector(*values):
    return [*map(float, values), *[0.0] * (8 - len(values))]


# Predicted ratings for TRAIN, VALIDATION and TEST are 2, 6 and 3.5 for user 1, and 4.25, 0 and 1 for user 2.
HEADER = "userId,movieId,rating,timestamp"
FULL_TABLES = TABLES | {
    "ratings": [*TABLES["ratings"], (1, TEST, 4.0, 40)],
    "movies": [*TABLES["movies"], (TEST, "Moth", "b")],
    "user_factors": [(1, vector(1)), (2, vector(0, 1))],
    "movie_factors": [
        (TRAIN, vector(2, 4.25)),
        (VALIDATION, vector(6)),
        (TEST, vector(3.5, 1)),
    ],
    "profiles": [*TABLES["profiles"], (2, 1, 1, TRAIN, None), (2, 2, 1, 8, 7.0)],
    "tags": [
        *TABLES["tags"],
        (2, TRAIN, " X ", 3),
        (2, TRAIN, "x", 4),
        (2, TRAIN, "a", 5),
    ],
    "rating_lines": make_line_rows(
        {4: [HEADER, "1,2,3.5,4\r", f"{HEADER}\r", "1,2,9,4"], 6: ["5,5,5,5", None]}
    ),
    "movie_lines": make_line_rows(
        {1: ["h", "1,Old,a", "2,No, comma,a"], 2: ["h", '1,"Lamp, ""The""",']}
    ),
    "profile_lines": make_line_rows({3: ["7,1,1", "7,2,4.5", "7,2,4.5", "7,2"]}),
}
# Prediction errors for the six valid rows are 1, -1, -0.75, 4, -0.5 and -0.5. The four latest ratings average 3.
EXPECTED_ERROR_METRICS = 6, sqrt(19.0625 / 6), 7.75 / 6, 2.25 / 6
FULL_EXPECTED = {
    "predict_ratings": [
        (1, TRAIN, 1.0, 2.0, 1.0),
        (1, TRAIN, 3.0, 2.0, -1.0),
        (2, TRAIN, 5.0, 4.25, -0.75),
        (1, VALIDATION, 2.0, 6.0, 4.0),
        *[(1, TEST, 4.0, 3.5, -0.5)] * 2,
    ],
    "evaluate_saved_model": [(2, 2, 0.5, 0.5, 4 - 11 / 4, 60.0, 60.0)],
    "error_by_segment": [
        (user, movie, *EXPECTED_ERROR_METRICS)
        for user in ("1-9", "all")
        for movie in ("1-9", "all")
    ],
    "prediction_calibration": [
        (2.0, 2, 2.0, 2.0, 0.0, 0),
        (3.5, 2, 3.5, 4.0, 1.0, 0),
        (4.5, 1, 4.25, 5.0, 1.0, 0),
        (5.0, 1, 6.0, 2.0, 0.0, 1),
    ],
    "cold_start_report": [
        (date(1970, 1, 1), 5, 5, 0, 0, 0, 1.0, 0),
        (None, 1, 1, 0, 0, 0, 1.0, 0),
    ],
    "ranking_metrics": [(k, 1, 1.0, 1 / k, 1.0, 1.0) for k in (10, 50)],
    "recommendation_exposure": [
        (TRAIN, 0, 0, None, 2),
        (TEST, 1, 1, 1.0, 1),
        (7, 0, 0, None, 0),
    ],
    "genre_decade_rollup": [
        *[
            (*key, 3, 2, 1, 3.0)
            for key in [("a", "1990s"), ("b", "1990s"), ("a", None), (None, "1990s")]
        ],
        *[(genre, "unknown", 2, 1, 1, 4.0) for genre in ("b", None)],
        *[(genre, None, 5, 2, 2, 3.4) for genre in ("b", None)],
    ],
    "top_movies_by_genre": [
        ("a", 1, TRAIN, "Lamp, The (1999) ", 2, 81 / 27),
        ("b", 1, TEST, "Moth", 1, 79 / 26),
        ("b", 2, TRAIN, "Lamp, The (1999) ", 2, 81 / 27),
    ],
    "user_stats": [
        (1, 5, 3, 2.8, sqrt(6.8 / 4), 20, 40, "b"),
        (2, 1, 1, 5.0, None, 10, 10, "a"),
    ],
    "movie_top_tags": [(TRAIN, 1, "x", 2), (TRAIN, 2, "a", 1)],
    "id_consistency_audit": [
        (TRAIN, 3, 6, 2, True, True, True, True),
        (VALIDATION, 1, 0, 0, False, False, True, False),
        (TEST, 3, 0, 0, True, False, True, True),
        (7, 0, 0, 0, True, False, False, False),
        (8, 0, 0, 1, False, False, False, False),
    ],
    "profile_batch_check": [
        (1, 9, 1, 0, 1, 0, 0, 0, False),
        (2, 1, 2, 2, 2, 1, 1, 1, True),
    ],
    "ratings_quality_report": [
        *[(check, 0, 0.0) for check in ("null_rating", "off_step")],
        *[
            (check, 1, 1 / 7)
            for check in (
                "off_scale",
                "bad_time",
                "not_in_catalogue",
                "repeated_row",
                "rated_again",
            )
        ],
    ],
    "split_summary": [
        ("train", 4, 3, 1, 3.25, 0),
        ("validation", 1, 1, 1, 2.0, 1),
        ("test", 2, 1, 1, 4.0, 2),
    ],
    "split_holdout": [
        *[
            (user_id, TRAIN, rating, "train")
            for user_id, rating in [(1, 1.0), (1, 3.0), (2, 5.0)]
        ],
        (1, VALIDATION, 2.0, "train" if bucket(1, VALIDATION) == 6 else "test"),
        *[(1, TEST, 4.0, "test")] * 2,
    ],
    "strict_training_gate": [
        ("ratings", None, 7, 0, 1, None, True),
        ("profiles", 1, 1, 0, 0, None, True),
        ("profiles", 2, 2, 1, 1, 1, False),
        ("rating_lines", 4, 3, 1, 1, 3, False),
        ("rating_lines", 6, 1, 1, 0, 2, False),
        ("profile_lines", 3, 3, 1, 0, 4, False),
    ],
    "drop_repeated_headers": [
        (4, 2, "1,2,3.5,4\r"),
        (4, 4, "1,2,9,4"),
        (6, 1, "5,5,5,5"),
    ],
    "ingest_rating_files": [(4, 2, 1, 2, 3.5, 4)],
    "ingest_catalogue_files": [(1, 'Lamp, "The"', None, 2)],
    "ingest_profile_files": [(3, 2, 7, 2, 4.5), (3, 3, 7, 2, 4.5)],
}


@pytest.mark.parametrize("job", FULL_EXPECTED)
def test_job_matches_expected_output_with_model_and_raw_files(spark, tmp_path, job):
    assert_same_rows(
        collect_rows(discover_jobs()[job](spark, write_tables(tmp_path, FULL_TABLES))),
        FULL_EXPECTED[job],
    )


def test_unscored_rows_lower_overall_rmse_but_not_scored_rmse(spark, tmp_path):
    """Check cold-start metrics when user 2, who rates TEST 1.0, and the VALIDATION movie have no factor vectors."""
    table_overrides = {
        "ratings": [*TABLES["ratings"], (2, TEST, 1.0, 60), (2, VALIDATION, 4.0, 70)],
        "user_factors": FULL_TABLES["user_factors"][:1],
        "movie_factors": FULL_TABLES["movie_factors"][::2],
    }
    data_dir = write_tables(tmp_path, FULL_TABLES | table_overrides)
    model_rmses = (0.5, sqrt(0.25 / 2))
    baseline_rmse = sqrt((1 + 4) / 2)
    improvement_pcts = [
        100 * (baseline_rmse - rmse) / baseline_rmse for rmse in model_rmses[::-1]
    ]
    assert_same_rows(
        collect_rows(discover_jobs()["evaluate_saved_model"](spark, data_dir)),
        [(2, 1, *model_rmses, baseline_rmse, *improvement_pcts)],
    )
    expected_monthly_rows = [
        (date(1970, 1, 1), 6, 2, 2, 1, 1, 2 / 6, 1),
        (None, 1, 1, 0, 0, 0, 1.0, 0),
    ]
    assert_same_rows(
        collect_rows(discover_jobs()["cold_start_report"](spark, data_dir)),
        expected_monthly_rows,
    )
