"""Test hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

from math import floor, isfinite

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import negatives, rtree
from starloom.llm.negatives import MiningConfig, mine_hard_negatives
from starloom.llm.queries import HARD_NEGATIVES_SQL, hard_negatives
from starloom.llm.rtree import UNBOUNDED, RangeQueries, RTree, TopKSearch
from tests.llm.support import sort_rows

EDGE_CASE_ROWS = [
    (1000, None, 1),
    (1010, [1.0, None, 1.0], 1),
    (1020, [np.nan, 1.0, 1.0], 1),
    (1030, [np.inf, 1.0, 1.0], 1),
    (1040, [1.0, 1.0, 1.0], None),
    (None, [1.0, 1.0, 1.0], 1),
    (1050, [], 1),
    (1060, [0.5], 2),
    (1070, [0.5, 0.5, 0.0, 9.0], 0),
    (1080, [0.5, 0.5, 0.5], 77),
    (-1090, [-1.0, 0.0, 0.0], 88),
    (1100, [1.0, 0.0, 0.0], 88),
]


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("id", "vector", "serial", "score", "rank")),
    )


def reference_triples(rows, rules):
    valid_rows = [
        (i, [floor(rules.scale * x) for x in vector], label)
        for i, vector, label in rows
        if None not in (i, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector, strict=False)), i, label)
            for i, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (score, i)
            for score, i, label in scored
            if label == anchor_label and i != anchor_id
        ]
        for positive_score, positive_id in positives[: rules.n_positives]:
            low, high = (
                rules.min_percent * positive_score,
                rules.max_percent * positive_score,
            )
            candidates = [
                (score, i)
                for score, i, label in scored
                if label != anchor_label and low <= 100 * score <= high
            ]
            for rank, (score, negative_id) in enumerate(
                candidates[: rules.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize("scale", [4, 2**27 + 1])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, monkeypatch, scale
):
    for module, name, value in [
        (rtree, "LEAF_SIZE", 4),
        (rtree, "FANOUT", 3),
        (negatives, "QUEUE_CELLS", 300),
    ]:
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(negatives, "VALUES_PER_SHARD", 200)
    monkeypatch.setattr(negatives, "VALUES_PER_BLOCK", 70)
    rng = np.random.default_rng(0)
    rows = [
        (i, (rng.integers(-4, 5, 3) / 4).tolist(), int(rng.integers(3)))
        for i in range(240)
    ]
    rows += (
        [(i, [0.5, 0.25, 0.5], 1) for i in range(240, 360)] + rows[:11] + EDGE_CASE_ROWS
    )
    rules = MiningConfig(n_positives=3, n_negatives=4, scale=scale)
    actual = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") % 10 == 0, rules
    ).collect()
    assert len(actual) > 300 and sort_rows(actual) == sort_rows(
        reference_triples(rows, rules)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:6]])
def test_empty_or_invalid_input_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, rows), lit(True)).collect() == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{medium_dir}/embeddings.parquet'"
    )
    expected = connection.sql(HARD_NEGATIVES_SQL)
    actual = hard_negatives(spark, medium_dir)
    assert actual.columns == expected.columns and actual.count() == 250
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_bounding_boxes_are_tight_and_search_prunes_most_rows():
    rng = np.random.default_rng(1)
    ids = np.arange(60_000)
    labels = rng.integers(2, size=60_000)
    vectors = rng.integers(-999, 999, (60_000, 3))
    tree = RTree.pack(ids, labels, vectors)
    points = np.column_stack([tree.labels, tree.vectors])
    for low, high, (start, stop), is_leaf in zip(
        tree.lows, tree.highs, tree.spans, tree.is_leaf, strict=True
    ):
        assert (low == (points if is_leaf else tree.lows)[start:stop].min(axis=0)).all()
        assert (
            high == (points if is_leaf else tree.highs)[start:stop].max(axis=0)
        ).all()

    lows = np.tile([1 - UNBOUNDED, 0], (20, 1))
    highs = np.tile([UNBOUNDED, 400_000], (20, 1))
    search = TopKSearch(
        tree,
        RangeQueries(ids[:20], labels[:20], vectors[:20], lows, highs),
        5,
        same_label=False,
    )
    matches = search.run()
    assert search.n_scored < 0.2 * 20 * len(ids)
    for query_idx, range_idx in np.ndindex(lows.shape):
        scores = vectors @ vectors[query_idx]
        eligible = np.flatnonzero(
            (labels != labels[query_idx]) & (scores <= highs[query_idx, range_idx])
        )
        expected_ids = eligible[np.argsort(-scores[eligible], kind="stable")[:5]]
        assert (
            matches.ids[matches.slots == 2 * query_idx + range_idx].tolist()
            == expected_ids.tolist()
        )


def test_raises_when_scores_overflow_int64():
    zero = np.zeros(1, np.int64)
    large_vector = np.array([[2**32, 1]])
    with pytest.raises(OverflowError, match="64 bits"):
        TopKSearch(
            RTree.pack(zero, zero, large_vector),
            RangeQueries(zero, zero, large_vector, zero[None], zero[None]),
            1,
            same_label=True,
        )
