import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from starloom.operators import graph, splits
from starloom.operators.ranking import with_preceding_aggregates
from starloom.plans import ingest
from starloom.plans.preparation import (
    dense_core,
    rating_graph_components,
    split_three_way,
)
from starloom.sources.store import VersionedStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bucket,
    filter_valid_ratings,
    collect_rows,
    session_setting,
)


def reference_components(edges):
    components = []
    for user, movie in set(edges):
        endpoints = {("user", user), ("movie", movie)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    return [
        (kind, node, min(users), len(users), len(component) - len(users))
        for component in components
        for users in [[node for kind, node in component if kind == "user"]]
        for kind, node in component
    ]


def reference_k_core(edges, min_movies, min_users):
    while True:
        user_degrees, movie_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        remaining_edges = {
            (u, m)
            for u, m in edges
            if user_degrees[u] >= min_movies and movie_degrees[m] >= min_users
        }
        if remaining_edges == edges:
            return [(u, m, user_degrees[u], movie_degrees[m]) for u, m in edges]
        edges = remaining_edges


def test_preceding_aggregates_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        ("hot" if step % 3 else f"key {step % 7}", step, rng.randint(-9, 9))
        for step in range(200)
    ]
    df = spark.createDataFrame(rows, "key string, step int, value int")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = collect_rows(
            with_preceding_aggregates(
                df, ["step"], ["key"], {"sum": "value"}, {"max": "value"}
            )
        )
    preceding = [
        [v for k, s, v in rows if k == key and s < step] for key, step, _ in rows
    ]
    assert_same_rows(
        actual,
        [
            (*row, sum(values), max(values, default=None))
            for row, values in zip(rows, preceding)
        ],
    )


def test_connected_components_match_reference(spark, odd, odd_dir):
    edges = [
        row[:2]
        for row in filter_valid_ratings(odd["ratings"])
        + filter_valid_ratings(odd["profiles"])
    ]
    assert_same_rows(
        collect_rows(rating_graph_components(spark, odd_dir)),
        reference_components(edges),
    )


def test_connected_components_handle_long_paths_and_overlapping_user_and_movie_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "BATCHES_PER_CONTRACTION", 1)
    edges = [(step // 2, (step + 1) // 2) for step in range(400)] + [
        (900, 901),
        (901, 900),
        (901, 902),
    ]
    edges_df = spark.createDataFrame(edges, "user_id long, movie_id long")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        assert_same_rows(
            collect_rows(graph.components(edges_df)), reference_components(edges)
        )


def test_k_core_matches_reference(spark, odd, odd_dir):
    expected = reference_k_core(
        {row[:2] for row in filter_valid_ratings(odd["ratings"])}, 20, 5
    )
    assert expected
    assert_same_rows(collect_rows(dense_core(spark, odd_dir)), expected)


def test_k_core_prunes_entire_dangling_path(spark):
    cycle = {(user, movie) for user in (1, 2) for movie in (1, 2)}
    dangling_path = {(2 + (step + 1) // 2, 2 + step // 2) for step in range(9)}
    edges_df = spark.createDataFrame(
        sorted(cycle | dangling_path), "user_id long, movie_id long"
    )
    assert_same_rows(
        collect_rows(graph.compute_k_core(edges_df, 2, 2)),
        [(*edge, 2, 2) for edge in cycle],
    )


@pytest.mark.parametrize("job", [dense_core, rating_graph_components])
def test_graph_jobs_handle_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_audit_detects_out_of_order_rows_across_chunks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_CHUNK", 3)
    assert_matches_sql(
        ingest.audit_rating_files(spark, odd_dir), odd_dir, "audit_rating_files"
    )


def test_split_uses_weights_and_seed_and_partitions_output(spark, odd, odd_dir, output):
    split_three_way(spark, odd_dir, output, weights={"train": 0.7, "test": 0.3}, seed=4)
    (folder,) = VersionedStore(spark, output).folders("splits")
    expected = [
        (*row, "ratings")
        for row in filter_valid_ratings(odd["ratings"])
        if bucket(*row[:2], seed=4) >= 7
    ]
    assert_same_rows(collect_rows(spark.read.parquet(f"{folder}/split=test")), expected)


def test_split_proportions_follow_arbitrary_positive_weights(spark):
    pairs_df = spark.range(30_000).select(
        col("id").alias("user_id"), lit(1).alias("movie_id")
    )
    sizes = dict(
        pairs_df.groupBy(splits.assign_split({"a": 1, "b": 2})).count().collect()
    )
    assert sizes["a"] == pytest.approx(10_000, rel=0.03)
    with pytest.raises(ValueError, match="positive"):
        splits.assign_split({"a": 1, "b": 0})
