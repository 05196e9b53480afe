"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql.functions import col, rand, when

from starloom.jobs import discover_jobs
from starloom.operators.model import FactorModel
from tests.support import session_setting


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    "job",
    [
        "evaluate_saved_model",
        "error_by_segment",
        "explain_recommendations",
        "genre_decade_rollup",
        "profile_batch_check",
        "ranking_metrics",
        "recommend_by_genre",
        "recommendation_exposure",
        "user_stats",
    ],
)
def test_no_cross_joins_forced_broadcasts_or_row_udfs(
    spark, odd_dir, nothing_is_small, job
):
    plan = get_executed_plan(discover_jobs()[job](spark, odd_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_executed_plan(
            discover_jobs()["prediction_calibration"](spark, odd_dir)
        )
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


@pytest.mark.parametrize("job", ["movie_top_tags", "top_movies_by_genre"])
def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(discover_jobs()[job](spark, odd_dir)),
    )


def test_scoring_uses_skew_join_for_hot_user(spark, odd_dir, nothing_is_small):
    skewed_user_id = (
        when(col("id") % 3 == 0, 1).otherwise(col("id") % 1000).alias("user_id")
    )
    ratings_df = spark.range(0, 60_000, 1, 8).select(
        skewed_user_id, (col("id") % 50).alias("movie_id"), rand(1)
    )
    scored_df = FactorModel.load(spark, odd_dir).predict(ratings_df)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"
        ),
    ):
        scored_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[user_id", get_executed_plan(scored_df)
    )
