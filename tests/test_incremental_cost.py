"""Tests that I/O and storage scale with the changed data and that skewed keys are spread across tasks."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starloom import runtime
from starloom.operators import graph
from starloom.operators.current import CURRENT_RATINGS
from starloom.operators.model import FactorModel
from starloom.plans import recommend
from starloom.sources import store as store_module
from starloom.sources.store import VersionedStore
from starloom.streaming import deliveries, ratings, serving
from starloom.streaming.runner import Pace
from tests.support import collect_rows, session_setting, write_tables
from tests.test_query_plans import get_executed_plan
from tests.test_streaming import (
    ONE_FILE_PER_BATCH,
    write_stream_folder,
    group_by_first_column,
)


def unit_vector(dim):
    return [float(dim == index) for index in range(8)]


def test_small_batch_pushes_key_filter_down_to_state_scan(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    store = VersionedStore(spark, output)
    for part in range(2):
        columns = (
            "id % 50000 user_id",
            f"2 * id + {part} movie_id",
            "3D rating",
            "1L rated_at",
        )
        ratings_df = spark.range(200_000).selectExpr(*columns)
        store.commit(merge={CURRENT_RATINGS: ratings_df})
    result_df = CURRENT_RATINGS.read(
        store, spark.createDataFrame([(7,), (9,)], "user_id long")
    )
    assert len(result_df.collect()) == 16
    assert "In(user_id, [7,9])" in get_executed_plan(result_df)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = CURRENT_RATINGS.read(
            store, spark.createDataFrame([(7,), (9,)], "user_id long")
        )
        result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400_000 / 10


def test_large_batch_prunes_files_without_matching_users(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    store = VersionedStore(spark, output)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "40"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        for movie in range(2):
            ratings_df = spark.range(200_000).selectExpr(
                "id user_id", f"{movie}L movie_id", "3D rating", "1L rated_at"
            )
            store.commit(merge={CURRENT_RATINGS: ratings_df})
    users_df = spark.range(6_000).selectExpr("id + 60000 * (id div 2000) AS user_id")
    result_df = CURRENT_RATINGS.read(store, users_df)
    assert result_df.count() == 12_000 and len(result_df.inputFiles()) <= 6 < 40 == len(
        store.read("ratings").inputFiles()
    )
    assert (
        CURRENT_RATINGS.read(
            store, users_df.selectExpr("-1 - user_id AS user_id")
        ).inputFiles()
        == []
    )


def test_stream_retention_bounds_folder_count(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    data_dir = write_stream_folder(
        tmp_path, {}, "ratings", [[(user, 1, 4.0, 5)] for user in range(8)]
    )
    stats_df = ratings.stream_movie_stats(
        spark, data_dir, output, Pace(files_per_batch=1, keep_versions=1)
    )
    assert collect_rows(stats_df) == [(1, 8, 4.0, 8)]
    assert len(list(Path(output).glob("*-*"))) == 1
    assert VersionedStore(spark, output).superseded_folders() == []


def test_folders_from_other_runs_are_listed_but_not_expired(spark, output):
    old_folders = (
        VersionedStore(spark, output).commit({"table": spark.range(1)}).folders("table")
    )
    store = VersionedStore(spark, output).commit({"table": spark.range(2)})
    store.expire(keep_versions=1)
    assert store.superseded_folders() == old_folders and Path(old_folders[0]).exists()


def test_out_of_order_file_can_be_quarantined(spark, odd, tmp_path, output):
    first, second, third, *_ = (
        lines for lines in group_by_first_column(odd["rating_lines"]) if len(lines) > 1
    )
    data_dir = write_stream_folder(
        tmp_path, odd, "rating_lines", [second, first, third]
    )
    deliveries.stream_late_ratings(
        spark, data_dir, output, Pace(files_per_batch=1, set_aside=True)
    )
    store = VersionedStore(spark, output)
    assert {row.file_id for row in store.read("out_of_order").collect()} == {
        first[0][0]
    }
    assert store.notes["last_file_id"] == third[0][0]


def test_rating_stays_pending_until_movie_has_factors(spark, tmp_path, output):
    tables = {
        "user_factors": [(1, unit_vector(0))],
        "movie_factors": [(10, unit_vector(1))],
    }
    batches = [[(2, 20, 5.0, 1), (2, 30, 4.0, 1), (9, 90, 3.0, 1)], [(1, 20, 4.0, 2)]]
    data_dir = write_stream_folder(tmp_path, tables, "ratings", batches)
    factors_df = serving.stream_model_refresh(
        spark, data_dir, output, ONE_FILE_PER_BATCH
    )
    factors = {row.id: row.features for row in factors_df.collect()}
    store = VersionedStore(spark, output)
    assert (
        factors.keys() == {1, 2, 10, 20, 30}
        and factors[2][0] > 0
        and factors[30][0] > 0
    )
    assert collect_rows(serving.PENDING_TABLES["user_id"].read(store)) == [
        (9, 90, 3.0, 1)
    ]
    assert {
        row.user_id
        for row in spark.read.parquet(store.folders("waiting_for_movie")[-1]).collect()
    } == {2}


def test_k_core_of_long_chain_writes_edges_once(spark, monkeypatch):
    written_columns = []
    original_write = runtime.ScratchTable.write
    monkeypatch.setattr(
        runtime.ScratchTable,
        "write",
        lambda self, df: written_columns.append(df.columns) or original_write(self, df),
    )
    chain = [(user, user + offset) for user in range(4) for offset in (0, 1)]
    assert graph.compute_k_core(
        spark.createDataFrame(chain, "user_id long, movie_id long"), 2, 2
    ).isEmpty()
    assert (
        written_columns.count(["user_id", "movie_id"]) == 1 and len(written_columns) > 4
    )


@pytest.fixture
def nothing_is_small(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.shuffle.partitions", "16"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"
        ),
    ):
        yield


def test_skewed_batch_is_spread_across_tasks(spark, nothing_is_small):
    requests_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, -1, id) batch_id", "id user_id", "array(1D) features"
    )
    movies_df = spark.range(5).selectExpr("id movie_id", "array(double(id)) features")
    top_k_df = recommend.find_top_k_items(
        requests_df, movies_df, 1, requests_df.selectExpr("batch_id", "4L movie_id")
    )
    hot_key_rows = (
        top_k_df.withColumn("task", spark_partition_id())
        .filter("batch_id = -1")
        .collect()
    )
    assert {row.movie_id for row in hot_key_rows} == {3} and len(
        {row.task for row in hot_key_rows}
    ) > 4


def test_explanations_use_skew_join_for_hot_user(spark, tmp_path, nothing_is_small):
    movie_factors = list(
        enumerate(np.random.default_rng(0).normal(size=(6_000, 8)).tolist())
    )
    tables = {
        "user_factors": [(user, unit_vector(user % 8)) for user in range(400)],
        "movie_factors": movie_factors,
        "movies": [(movie, None, None) for movie, _ in movie_factors],
        "ratings": [
            (0 if i < 5_000 else i % 400, i % 6_000, 5.0, 1) for i in range(15_000)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    explanations_df = recommend.explain_recommendations(spark, data_dir)
    assert (
        len(explanations_df.collect())
        == 10 * FactorModel.load(spark, data_dir).users.count()
    )
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[user_id[^,]*\], ",
        get_executed_plan(explanations_df),
    )
