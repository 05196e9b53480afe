"""Tests that ring detection does not materialize chance matches between accounts as rows."""

import numpy as np
import pyarrow as pa

from starloom.operators import coincidences, rings
from starloom.operators.rings import find_rings
from starloom.sources.tables import SCHEMAS
from tests.support import collect_rows


def test_normal_traffic_materializes_few_rows(spark, scratch_sizes, monkeypatch):
    monkeypatch.setattr(coincidences, "RATINGS_PER_GROUP", 1_000)
    columns = (
        "id div 6 user_id",
        "id % 6 movie_id",
        "4D rating",
        "1 + pmod(hash(id), 2000000L) rated_at",
    )
    boundary = coincidences.GAPS_PER_SPAN * rings.RingRules().max_gap
    ring_rows = [
        (user, movie, 1.0, time)
        for movie in range(5)
        for user, time in ((-2, boundary - 1), (-1, boundary + 3_599))
    ]
    ratings_df = (
        spark.range(6_000)
        .selectExpr(*columns)
        .union(spark.createDataFrame(ring_rows, SCHEMAS["ratings"]))
    )
    assert sorted(collect_rows(find_rings(ratings_df))) == [(-2, -2, 2), (-1, -2, 2)]
    assert max(scratch_sizes) < 300


def test_matches_compress_to_under_five_bytes_each():
    rng, n = np.random.default_rng(0), 50_000
    left_users, right_users, movies = rng.integers(60_000, size=(3, n))
    buckets = coincidences._bucket_matches(
        coincidences._to_match_array(left_users, right_users, np.sort(movies % 100)), 2
    )["matches"]
    assert (
        sum(len(pa.compress(bucket.as_buffer(), "lz4")) for bucket in buckets) < 5 * n
    )
