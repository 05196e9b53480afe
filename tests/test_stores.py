from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from starloom import runtime
from starloom.functions.lines import MOVIES, RATINGS
from starloom.operators.current import CURRENT_RATINGS
from starloom.plans import stores
from starloom.plans.preparation import dense_id_index
from starloom.sources import store as store_module
from starloom.sources.delivered import read_csv
from starloom.sources.store import MergedTable, VersionedStore
from starloom.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = VersionedStore(spark, output).commit(
        {"a": spark.range(1), "b": spark.range(1)}, notes={"n": 1}
    )
    failing_df = spark.range(1).select(raise_error("lost").cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.commit({"a": spark.range(5), "b": failing_df}, notes={"n": 2})
    reopened = VersionedStore(spark, output)
    assert (reopened.version, reopened.notes, reopened.read("a").count()) == (
        1,
        {"n": 1},
        1,
    )
    assert reopened.commit({"a": spark.range(3)}).read("a").count() == 3


def test_conflicting_concurrent_commit_is_rejected(spark, output):
    first = VersionedStore(spark, output)
    second = VersionedStore(spark, output)
    first.commit(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit(notes={"by": "second"})
    assert VersionedStore(spark, output).notes == {"by": "first"}


def test_latest_version_is_resolved_after_each_commit(spark, output):
    for version in range(1, 10):
        assert (
            VersionedStore(spark, output).commit(notes={"n": version}).version
            == version
        )


def test_compaction_preserves_merged_table_contents(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    table = MergedTable("sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    store = VersionedStore(spark, output)
    for size in range(1, 8):
        store.commit(
            merge={table: spark.range(size).withColumn("n", lit(1).cast("long"))}
        )
        assert len(store.folders("sums")) == size.bit_count()
        assert_same_rows(
            collect_rows(table.read(store)), [(key, size - key) for key in range(size)]
        )


def test_scratch_table_retains_only_latest_write(spark):
    scratch = runtime.ScratchTable(spark)
    first_df = scratch.write(spark.range(3))
    folder = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert scratch.write(first_df.filter("id > 0")).count() == 2
    assert not folder.exists()


def test_non_adaptive_session_inherits_settable_configs(spark):
    SparkSession.builder.config("spark.executor.memory", "3g").config(
        "fs.example.key", "set"
    ).getOrCreate()
    non_adaptive_session = runtime.create_non_adaptive_session(spark)
    assert non_adaptive_session.conf.get("fs.example.key") == "set"
    assert non_adaptive_session.conf.get(
        "spark.sql.adaptive.enabled"
    ) != spark.conf.get("spark.sql.adaptive.enabled")


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = runtime.materialize(spark.range(1))
    with runtime.scratch_scope():
        scoped_file = Path(
            runtime.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 1


@pytest.mark.parametrize("job", [stores.merge_rating_files, stores.merge_profiles])
def test_merge_is_idempotent(spark, odd_dir, output, job):
    assert {row.change for row in job(spark, odd_dir, output).collect()} >= {
        "inserted",
        "updated",
    }
    before = collect_rows(CURRENT_RATINGS.read(VersionedStore(spark, output)))
    assert {row.change for row in job(spark, odd_dir, output).collect()} == {"kept"}
    assert_same_rows(
        collect_rows(CURRENT_RATINGS.read(VersionedStore(spark, output))), before
    )


def test_profile_upsert_overwrites_only_matching_ratings(spark, output):
    stored_rows = [(1, 1, 5.0, 9_000), (1, 2, 5.0, None), (2, 1, 4.0, 7)]
    store = VersionedStore(spark, output)
    store.commit(
        merge={CURRENT_RATINGS: spark.createDataFrame(stored_rows, SCHEMAS["ratings"])}
    )
    profile_rows = [(1, 2, 1, 1, 1.0), (1, 3, 1, 2, 2.0), (1, 4, 2, 1, None)]
    profiles_df = spark.createDataFrame(profile_rows, SCHEMAS["profiles"])
    stores.upsert_profiles(store, profiles_df, received_at=100)
    assert_same_rows(
        collect_rows(CURRENT_RATINGS.read(store)),
        [(1, 1, 1.0, 9_001), (1, 2, 2.0, 100), stored_rows[2]],
    )


def test_catalogue_upsert_is_idempotent_and_quarantines_invalid_lines(
    spark, odd_dir, output
):
    first_run = collect_rows(
        stores.upsert_catalogue(spark, odd_dir, output).drop("change")
    )
    second_run = collect_rows(stores.upsert_catalogue(spark, odd_dir, output))
    assert_same_rows(second_run, [(*row, "kept") for row in first_run])
    assert VersionedStore(spark, output).read("quarantine").count() == 8


def test_latest_ratings_rerun_overwrites_table(spark, odd_dir, small_dir, output):
    stores.latest_ratings(spark, small_dir, output)
    assert_matches_sql(
        stores.latest_ratings(spark, odd_dir, output), odd_dir, "latest_ratings"
    )


def test_tuning_sample_round_trips_in_order(spark, odd, odd_dir, output, monkeypatch):
    monkeypatch.setattr(stores, "SAMPLE_ONE_USER_IN", 1)
    sample = collect_rows(
        stores.export_tuning_sample(spark, odd_dir, output)
        .orderBy("line_no")
        .drop("line_no")
    )
    assert_same_rows(
        collect_rows(read_csv(spark, RATINGS, f"{output}/ratings.csv")), sample
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output, "ratings.csv").glob("part-*"))
    ]
    assert all(part[0] == RATINGS.header for part in parts)
    written_keys = [
        tuple(map(int, line.split(",")[:2])) for part in parts for line in part[1:]
    ]
    assert written_keys == [row[:2] for row in sample]
    sampled_movies = [
        movie for movie in odd["movies"] if movie[0] in {row[1] for row in sample}
    ]
    assert_same_rows(
        collect_rows(read_csv(spark, MOVIES, f"{output}/movies.csv")), sampled_movies
    )


def test_dense_ids_are_stored_in_separate_user_and_movie_tables(spark, odd_dir, output):
    index_df = dense_id_index(spark, odd_dir, output)
    store = VersionedStore(spark, output)
    assert_same_rows(
        collect_rows(store.read("user_ids")) + collect_rows(store.read("movie_ids")),
        collect_rows(index_df),
    )
