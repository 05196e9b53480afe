import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.linking import PairVerifier, find_bucket_collisions, link_collisions
from starloom.llm.pigeonhole import (
    allocate_thresholds,
    build_bucket_members,
    group_correlated_bits,
)
from starloom.llm.queries import near_duplicate_groups, read
from starloom.llm.simhash import drop_simhash_duplicates, simhash_groups
from starloom.runtime import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    components,
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = components(list(set(fingerprints)), lambda a, b: (a ^ b).bit_count() <= 3)
    member_ids = [
        [
            i
            for (i, _), other in zip(rows, fingerprints, strict=True)
            if other in groups[fp]
        ]
        for fp in fingerprints
    ]
    group_ids = [
        min(filter(lambda i: i is not None, group), default=None)
        for group in member_ids
    ]
    return [
        (i, fp, group_id)
        for (i, _), fp, group_id in zip(rows, fingerprints, group_ids, strict=True)
    ]


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (100 + i, apply_random_edits(generate_text(i % 3, 600), i % 7, i))
        for i in range(60)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (None, generate_text(0, 600).upper().replace("É", "é")),
    ]


def test_groups_match_brute_force(spark, corpus):
    actual = simhash_groups(documents(spark, corpus)).collect()
    assert sort_rows(
        (i, fp % 2**64, group_id) for i, fp, group_id in actual
    ) == sort_rows(reference_groups(corpus))


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    deduplicated_df = drop_simhash_duplicates(documents(spark, corpus))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = {
        (fp, i) for i, fp, group_id in reference_groups(corpus) if i == group_id
    }
    assert sort_rows(
        (reference_fingerprint(row.text), row.doc_id)
        for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    expected = reference_groups(
        read(spark, small_dir).select("doc_id", "text").collect()
    )
    actual = near_duplicate_groups(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (i, f"{fp:016x}", group_id) for i, fp, group_id in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_partitions", [2, 4])
def test_components_are_complete_when_buckets_exceed_tile_size(spark, n_partitions):
    rng = random.Random(n_partitions)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = list(
        {
            rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(0, 63, 2), 4))
            for _ in range(700)
        }
    )
    nodes = materialize(
        spark.createDataFrame([(fp,) for fp in fingerprints], "node long")
    )

    def make_hamming_predicate(rows):
        values = rows["node"].to_numpy()
        return lambda a, b: np.bitwise_count(values[a] ^ values[b]) <= 3

    members = find_bucket_collisions(build_bucket_members(nodes, 3, n_partitions))
    assert members.agg(F.max("size")).first()[0] > 12
    component_ids = dict(
        link_collisions(
            members, PairVerifier(make_hamming_predicate, tile_size=4)
        ).collect()
    )
    expected = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {fp: component_ids.get(fp, fp) for fp in fingerprints} == {
        fp: min(expected[fp]) for fp in fingerprints
    }


def test_allocate_thresholds_picks_cheapest_valid_allocation():
    costs = list(
        np.cumsum(np.random.default_rng(1).exponential(size=(3, 50, 5)) ** 3, axis=2)
    )
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        valid = (levels for levels in product(range(5), repeat=3) if sum(levels) == 4)
        cheapest = min(
            valid,
            key=lambda levels: sum(
                cost[i, level] for cost, level in zip(costs, levels, strict=True)
            ),
        )
        assert (thresholds + 1).tolist() == list(cheapest)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (rng.random((2000, 4)) < 0.5)[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.2
    )
    groups = group_correlated_bits(bits.T.astype(float) @ bits / 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
