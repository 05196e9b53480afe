from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import digests
from starloom.llm.digests import (
    compare_digests,
    compute_entropy_ranks,
    fingerprint_documents,
    digest_similarity,
    make_digests,
)
from starloom.llm.queries import read, similarity_digests
from starloom.llm.texts import mix64
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_text


def reference_entropy_class(window):
    entropy = -sum(
        n / len(window) * log2(n / len(window)) for n in Counter(window).values()
    )
    return entropy / log2(len(window)) * (digests.N_CLASSES - 1)


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_entropy_ranks(
        documents(spark, [(i, generate_text(i, 500)) for i in range(20)])
    )


def test_sliding_entropy_matches_per_window_computation():
    texts = [generate_text(1, 40).encode(), b"short", b"a" * 40 + bytes(range(60))]
    _, classes, starts = digests._compute_entropy_classes(texts)
    for text, start in zip(texts, starts, strict=True):
        expected = [
            reference_entropy_class(text[i : i + digests.WINDOW])
            for i in range(len(text) - digests.WINDOW + 1)
        ]
        assert classes[start : start + len(expected)] == pytest.approx(
            expected, abs=1.01
        )
    assert np.sum(classes < digests.N_CLASSES) == sum(
        max(0, len(text) - digests.WINDOW + 1) for text in texts
    )


def test_most_frequent_entropy_class_ranks_last(spark):
    assert (
        compute_entropy_ranks(
            documents(spark, [(1, "a" * 100), (2, "ab" * 20)])
        ).argmax()
        == 0
    )


@pytest.mark.parametrize("n_words", [150, 3000])
def test_similarity_is_proportional_to_overlap(ranks, n_words):
    text = generate_text(1, n_words).encode()
    other = generate_text(2, n_words).encode()
    mixed_texts = [
        text[: len(text) * k // 3] + other[len(other) * k // 3 :] for k in range(4)
    ]
    base_digest, *mixed_digests = make_digests([text, *mixed_texts], ranks)
    assert [
        compare_digests(base_digest, digest) for digest in mixed_digests
    ] == pytest.approx([0, 1 / 3, 2 / 3, 1], abs=0.17)
    assert compare_digests(base_digest, mixed_digests[1]) == pytest.approx(
        compare_digests(mixed_digests[1], base_digest)
    )


def reference_bloom_filters(text, ranks):
    """Return the set bit positions of each Bloom filter.

    Each run of consecutive windows votes for its rarest window, and the selected features are inserted one at a time.
    """
    size, (_, classes, (start,)) = digests.WINDOW, digests._compute_entropy_classes(
        [text]
    )
    classes = classes[start : start + len(text) - size + 1]
    rank_by_offset = {
        offset: ranks[entropy_class]
        for offset, entropy_class in enumerate(classes)
        if entropy_class >= digests.MIN_ENTROPY_CLASS
    }
    runs = (
        [i for i in range(run_start, run_start + size) if i in rank_by_offset]
        for run_start in range(1 - size, len(text))
    )
    votes = Counter(min(run, key=rank_by_offset.get) for run in runs if run)
    features = dict.fromkeys(
        text[i : i + size] for i in sorted(votes) if votes[i] >= digests.MIN_VOTES
    )
    filters = []
    for index, feature in enumerate(features):
        if index % digests.FEATURES_PER_FILTER == 0:
            filters.append(set())
        feature_hash = np.zeros(1, np.uint64)
        for chunk in np.frombuffer(feature, "<u8"):
            feature_hash = mix64(feature_hash + chunk)
        filters[-1] |= {
            int(feature_hash[0]) >> 11 * k & 2047
            for k in range(digests.BITS_PER_FEATURE)
        }
    return filters


def reference_similarity(left, right):
    def score_overlap(a, b):
        max_overlap = min(len(a), len(b))
        expected = len(a) * len(b) / 2048
        cutoff = min(
            expected
            + 3 * (expected * (1 - len(a) / 2048) * (1 - len(b) / 2048)) ** 0.5,
            max_overlap - 1,
        )
        return max_overlap * max(len(a & b) - cutoff, 0) / (max_overlap - cutoff)

    best_scores = [
        max(score_overlap(a, b) for b in candidates)
        for filters, candidates in ((left, right), (right, left))
        for a in filters
    ]
    return sum(best_scores) / sum(map(len, left + right))


def test_bloom_filters_and_similarity_match_brute_force(ranks):
    body = generate_text(1, 1500)
    texts = [
        text.encode()
        for text in (
            body,
            f"{body[:5000]}{'-' * 300}{generate_text(2, 400)}{body[:900]}",
            generate_text(3, 12),
        )
    ]
    actual = make_digests(texts, ranks)
    expected = [reference_bloom_filters(text, ranks) for text in texts]
    for digest, filters in zip(actual, expected, strict=True):
        bits = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(
            -1, digests.FILTER_BITS
        )
        assert [set(np.flatnonzero(row)) for row in bits] == filters
        assert compare_digests(actual[0], digest) == pytest.approx(
            reference_similarity(expected[0], filters)
        )


def test_compares_texts_shorter_than_one_window(ranks):
    text = b"thirty bytes of ordinary text."
    edited = b"thirty bytes of ordinery text."
    unrelated = b"something else"
    text_digests = make_digests([text, edited, unrelated], ranks)
    assert (
        0.8 < compare_digests(text_digests[0], text_digests[1]) < 1
        and compare_digests(text_digests[0], text_digests[2]) < 0.05
    )


def test_duplicate_corpus_texts_have_identical_fingerprints(spark, small_dir):
    rows = (
        similarity_digests(spark, small_dir)
        .join(read(spark, small_dir), "doc_id")
        .collect()
    )
    assert (
        len({(row.text, row.fingerprint) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )


def test_multi_filter_digest_is_robust_to_prepended_text(ranks):
    text = generate_text(3, 3000).encode()
    base_digest, shifted_digest = make_digests([text, b"a new opening " + text], ranks)
    assert len(base_digest) > 3 * digests.FILTER_BITS // 8
    assert compare_digests(base_digest, shifted_digest) > 0.9


def test_digest_is_independent_of_other_rows(spark, ranks):
    rows = make_edge_case_rows()
    digests_df = fingerprint_documents(documents(spark, rows), ranks)
    expected = [
        (i, make_digests([(text or "").encode()], ranks)[0]) for i, text in rows
    ]
    assert sort_rows(
        (row.doc_id, bytes(row.digest)) for row in digests_df.collect()
    ) == sort_rows(expected)
    digest_col = col("digest")
    null_col = lit(None).cast("binary")
    similarity_df = digests_df.select(
        digest_similarity(digest_col, digest_col),
        digest_similarity(digest_col, null_col),
    )
    assert set(map(tuple, similarity_df.collect())) == {(1.0, None)}


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
