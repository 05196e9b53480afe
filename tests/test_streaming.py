"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs import discover_jobs
from starloom.sources import store as store_module
from starloom.sources.store import VersionedStore
from starloom.sources.tables import read_table
from starloom.streaming import deliveries, ratings, serving
from starloom.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    solve_least_squares,
    filter_valid_ratings,
    collect_rows,
    top,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_stream_folder(folder, tables, stream_table, batches):
    """Write a data folder in which ``stream_table`` has one file per batch, with increasing modification times."""
    for table, rows in tables.items():
        if table != stream_table:
            write_table(folder / f"{table}.parquet", table, rows)
    for index, rows in enumerate(batches):
        path = folder / f"{stream_table}.parquet" / f"{index}.parquet"
        write_table(path, stream_table, rows)
        os.utime(path, (1_700_000_000 + index,) * 2)
    return str(folder)


def group_by_first_column(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
        )
    ]


def run_with_restarts(job, spark, data_dir, output, monkeypatch):
    """Inject a failure just before the second commit and another just after it, then run the job to completion."""
    original_commit = VersionedStore.commit
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    for fail_after_commit in (False, True):

        def failing_commit(store, *args, fail_after_commit=fail_after_commit, **kwargs):
            if store.version != 1:
                return original_commit(store, *args, **kwargs)
            if fail_after_commit:
                original_commit(store, *args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            patch.setattr(VersionedStore, "commit", failing_commit)
            job(spark, data_dir, output, ONE_FILE_PER_BATCH)
    return job(spark, data_dir, output, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "job",
    [
        "stream_latest_ratings",
        "stream_movie_stats",
        "stream_model_error",
        "stream_trending_movies",
        "stream_rating_sessions",
    ],
)
def test_rating_streams_match_batch_results_after_restarts(
    spark, odd, odd_dir, tmp_path, output, monkeypatch, job
):
    data_dir = write_stream_folder(
        tmp_path, odd, "ratings", [odd["ratings"][start::4] for start in range(4)]
    )
    assert_matches_sql(
        run_with_restarts(discover_jobs()[job], spark, data_dir, output, monkeypatch),
        odd_dir,
        job,
    )


def test_ratings_are_deduplicated_regardless_of_file_order(
    spark, odd, odd_dir, tmp_path, output, monkeypatch
):
    data_dir = write_stream_folder(
        tmp_path, odd, "rating_lines", group_by_first_column(odd["rating_lines"])[::-1]
    )
    result_df = run_with_restarts(
        deliveries.stream_rating_files, spark, data_dir, output, monkeypatch
    )
    assert_matches_sql(result_df, odd_dir, "stream_rating_files")
    assert VersionedStore(spark, output).read("quarantine").count() == 20


def test_late_ratings_are_recorded_exactly_once(
    spark, odd, odd_dir, tmp_path, output, monkeypatch
):
    data_dir = write_stream_folder(
        tmp_path, odd, "rating_lines", group_by_first_column(odd["rating_lines"])
    )
    monthly_df = run_with_restarts(
        deliveries.stream_late_ratings, spark, data_dir, output, monkeypatch
    )
    assert_matches_sql(monthly_df, odd_dir, "stream_late_ratings")
    late_df = VersionedStore(spark, output).read("late_ratings")
    assert late_df.count() == sum(row.n_late for row in monthly_df.collect())
    assert [row.movie_id for row in late_df.filter("file_id = 50").collect()] == [3]


def test_order_sensitive_stream_rejects_out_of_order_files(
    spark, odd, tmp_path, output
):
    data_dir = write_stream_folder(
        tmp_path, odd, "rating_lines", group_by_first_column(odd["rating_lines"])[1::-1]
    )
    with pytest.raises(StreamingQueryException, match="file_id 10 arrived after 20"):
        deliveries.stream_late_ratings(spark, data_dir, output, ONE_FILE_PER_BATCH)


def test_csv_files_are_loaded_incrementally(spark, tmp_path, output):
    folder = Path(tmp_path, "in")
    folder.mkdir()
    (folder / "b.csv").write_text("header\n1,1,4,7\nbad\n")
    deliveries.load_arriving_ratings(spark, str(folder), output)
    (folder / "a.csv").write_text("header\n1,1,4.0,7\n1,1,4,8\n")
    result_df = deliveries.load_arriving_ratings(spark, str(folder), output)
    assert_same_rows(collect_rows(result_df), [(1, 1, 4.0, 7, 1), (1, 1, 4.0, 8, 2)])
    assert collect_rows(
        VersionedStore(spark, output).read("quarantine").drop("file")
    ) == [(1, 3, "bad", "field_count")]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    data_dir = write_stream_folder(tmp_path, {}, "ratings", [[(1, 1, 4.0, 5)]])
    ratings.stream_latest_ratings(spark, data_dir, output)
    restored_path = tmp_path / "ratings.parquet" / "restored.parquet"
    write_table(restored_path, "ratings", [(2, 1, 3.0, 5)])
    os.utime(restored_path, (1_000_000_000,) * 2)
    assert ratings.stream_latest_ratings(spark, data_dir, output).count() == 2


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path, output):
    data_dir = write_stream_folder(tmp_path, {}, "ratings", [[(1, 1, 4.0, 5)]])
    write_table(tmp_path / "next.parquet", "ratings", [(1, 1, 2.0, 6)])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            VersionedStore(spark, output).version < version
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ratings.stream_latest_ratings,
            spark,
            data_dir,
            output,
            Pace(interval="1 second"),
        )
        try:
            wait_for_version(1)
            os.link(
                tmp_path / "next.parquet", tmp_path / "ratings.parquet" / "next.parquet"
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_rows(future.result()) == [(1, 1, 2.0, 6)]


def test_profile_recommendations_do_not_use_future_batches(
    spark, odd, odd_dir, tmp_path, output, monkeypatch
):
    catalogue = {row[0] for row in odd["movies"]}
    movie_factors = dict(odd["movie_factors"])
    expected = []
    for batch_id, user in {(row[0], row[2]) for row in odd["profiles"]}:
        history = [
            row for row in odd["profiles"] if row[0] <= batch_id and row[2] == user
        ]
        candidates = {
            m: v
            for m, v in movie_factors.items()
            if m in catalogue - {row[3] for row in history}
        }
        for vector in solve_least_squares(
            filter_valid_ratings(history), movie_factors
        ).values():
            expected += [
                (batch_id, user, *entry) for entry in top(vector, candidates, 10, 9)
            ]
    job = serving.stream_profile_recommendations
    assert_same_rows(collect_rows(job(spark, odd_dir)), expected)
    micro_batches = [
        [row for row in odd["profiles"] if row[0] in batch_ids]
        for batch_ids in ([1], [2, 3], range(4, 10))
    ]
    data_dir = write_stream_folder(tmp_path, odd, "profiles", micro_batches)
    assert_same_rows(
        collect_rows(run_with_restarts(job, spark, data_dir, output, monkeypatch)),
        expected,
    )
