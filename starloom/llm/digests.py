"""Similarity digests from statistically improbable features (Roussev, 2010).

Every window of ``WINDOW`` bytes is assigned an entropy class, and classes are ranked by rarity in
the corpus. Each run of ``WINDOW`` consecutive windows votes for its rarest window, and windows with
enough votes are selected as features. The digest is a sequence of small Bloom filters holding those
features. Digests are comparable only if they were computed with the same ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.texts import (
    GOLDEN,
    distinct,
    doc_id,
    mix64,
    sizes_to_offsets,
    split_ranges_by_bytes,
    split_batches,
    sliding_minimum,
    to_utf8_bytes,
    sanitized_text,
)

WINDOW, SHORT_WINDOW = 32, 4
MIN_VOTES = 8
N_CLASSES = 1000
# Lower-entropy windows are padding or separator lines, which also appear in unrelated texts.
MIN_ENTROPY_CLASS = 100
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
NOISE_DEVIATIONS = 3.0
CACHE_CHUNK_BYTES = 1 << 17
FILTER_PAIRS_PER_BATCH = 1 << 14


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency across all windows in the corpus, with 0 for the rarest."""

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CLASSES + 1, np.int64)
        for chunk in split_batches(batches, CACHE_CHUNK_BYTES):
            counts += np.bincount(
                _compute_entropy_classes(to_utf8_bytes(chunk["text"]))[1],
                minlength=N_CLASSES + 1,
            )
        yield pa.record_batch({"class": np.arange(N_CLASSES), "n": counts[:N_CLASSES]})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_classes, "class long, n long"
    )
    counts = np.zeros(N_CLASSES, np.int64)
    for entropy_class, n in partial_counts.groupBy("class").sum("n").collect():
        counts[entropy_class] = n
    return np.argsort(np.argsort(counts, kind="stable"))


def fingerprint_documents(
    docs: DataFrame, ranks: np.ndarray | None = None
) -> DataFrame:
    """Return ``doc_id, digest`` for each document. ``ranks`` defaults to the entropy ranks of ``docs``."""
    ranks = compute_entropy_ranks(docs) if ranks is None else ranks
    return docs.select(doc_id(), digest(sanitized_text(), ranks).alias("digest"))


def digest(text: Column, ranks: np.ndarray) -> Column:
    """Compute the binary digest of a text, which is about 6% of its size and at least 256 bytes.

    Texts too short or too low in entropy to have features fall back to all shingles of ``SHORT_WINDOW``
    bytes. A null text is treated as empty, and its only feature is the empty shingle.
    """

    @arrow_udf("binary")
    def make_digest(texts: pa.Array) -> pa.Array:
        chunks = (
            to_utf8_bytes(texts[start:stop])
            for start, stop in split_ranges_by_bytes(texts, CACHE_CHUNK_BYTES)
        )
        return pa.array(
            [
                digest_bytes
                for chunk in chunks
                for digest_bytes in make_digests(chunk, ranks)
            ],
            pa.binary(),
        )

    return make_digest(text)


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 to 1 (identical), or null if either is null."""

    @arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(
            to_utf8_bytes(left_digests), to_utf8_bytes(right_digests), strict=True
        )
        return pa.array(
            [compare_digests(a, b) if a and b else None for a, b in pairs], pa.float64()
        )

    return compare(left, right)


def make_digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    text_indices, features = _extract_features(texts, ranks)
    n_features = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = sizes_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    ordinals = np.arange(len(text_indices)) - sizes_to_offsets(n_features)[text_indices]
    filter_indices = filter_offsets[text_indices] + ordinals // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_indices = np.divmod(features, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return [
        filters.tobytes()
        for filters in np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    ]


def compare_digests(left: bytes, right: bytes) -> float:
    """Return the fraction of set bits in both digests that each Bloom filter shares with its best match.

    Overlap that could occur by chance, given the two filters' fill ratios, is discounted.
    """
    if left == right:
        return 1.0
    a, b = (
        np.frombuffer(digest_bytes, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest_bytes in (left, right)
    )
    a_bits = np.bitwise_count(a).sum(axis=1, dtype=float)
    b_bits = np.bitwise_count(b).sum(axis=1, dtype=float)
    a_shared = np.zeros(len(a))
    b_shared = np.zeros(len(b))
    batch_size = max(1, FILTER_PAIRS_PER_BATCH // len(b))
    for start in range(0, len(a), batch_size):
        rows = slice(start, start + batch_size)
        batch_bits = a_bits[rows, None]
        max_overlap = np.minimum(batch_bits, b_bits)
        expected_overlap = batch_bits * b_bits / FILTER_BITS
        stddev = np.sqrt(
            expected_overlap
            * (1 - batch_bits / FILTER_BITS)
            * (1 - b_bits / FILTER_BITS)
        )
        noise_floor = np.minimum(
            expected_overlap + NOISE_DEVIATIONS * stddev, max_overlap - 1
        )
        overlap = np.bitwise_count(a[rows, None] & b).sum(axis=2)
        shared = (
            max_overlap
            * np.maximum(overlap - noise_floor, 0)
            / (max_overlap - noise_floor)
        )
        a_shared[rows], b_shared = shared.max(axis=1), np.maximum(
            b_shared, shared.max(axis=0)
        )
    return min(
        1.0, float((a_shared.sum() + b_shared.sum()) / (a_bits.sum() + b_bits.sum()))
    )


def _extract_features(
    texts: list[bytes], ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of each text's distinct features, in order of occurrence."""
    data, classes, offsets = _compute_entropy_classes(texts)
    precedence = np.append(ranks, N_CLASSES).astype(np.int64)
    precedence[:MIN_ENTROPY_CLASS] = N_CLASSES
    minimizers = sliding_minimum(
        (precedence << 32)[classes] | np.arange(len(classes)), WINDOW
    )
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    minimizers, votes = minimizers[run_starts], np.diff(
        run_starts, append=len(minimizers)
    )
    positions = (
        minimizers[(votes >= MIN_VOTES) & (minimizers >> 32 < N_CLASSES)] & 0xFFFFFFFF
    )
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    hashes = np.zeros(len(positions), np.uint64)
    for word64 in sliding_window_view(data, WINDOW)[positions].view("<u8").T:
        hashes = mix64(hashes + word64)
    featureless_indices = np.flatnonzero(
        np.bincount(text_indices, minlength=len(texts)) == 0
    )
    fallback_features = [
        _extract_short_text_features(texts[i]) for i in featureless_indices
    ]
    text_indices = np.append(
        text_indices,
        np.repeat(
            featureless_indices, [len(features) for features in fallback_features]
        ),
    )
    hashes = np.concatenate([hashes, *fallback_features])
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64) * GOLDEN, return_index=True)[
            1
        ]
    )
    unique_indices = unique_indices[
        np.argsort(text_indices[unique_indices], kind="stable")
    ]
    return text_indices[unique_indices], hashes[unique_indices]


def _extract_short_text_features(text: bytes) -> np.ndarray:
    """Hash the distinct shingles, padding with a non-UTF-8 byte so the text's ends weigh as much as its middle."""
    padding = b"\xff" * (SHORT_WINDOW - 1)
    shingles = sliding_window_view(
        np.frombuffer(padding + text + padding, np.uint8), SHORT_WINDOW
    )
    return mix64(
        distinct(shingles.copy().view(f"<u{SHORT_WINDOW}")).astype(np.uint64) + GOLDEN
    )


def _compute_entropy_classes(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the entropy class of the window at each byte, and the text offsets.

    Texts are separated by one window of padding, and windows not fully inside a text get class
    ``N_CLASSES``. The sum of ``c log c`` over a window's byte counts is updated incrementally from the
    bytes that enter and leave it.
    """
    padding = bytes(WINDOW)
    data = np.frombuffer(padding.join([b"", *texts, b""]), np.uint8)
    n_equal_before = np.zeros(len(data), np.uint8)
    n_equal_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        n_equal_before[distance:] += is_equal
        n_equal_after[:-distance] += is_equal
    counts = np.arange(1, WINDOW + 1)
    entropy_terms = np.rint(
        counts * np.log2(counts) / (WINDOW * np.log2(WINDOW)) * ((N_CLASSES - 1) << 16)
    )
    increments = np.diff(entropy_terms, prepend=0).astype(np.int32)
    deltas = increments.take(n_equal_before)
    deltas[WINDOW:] -= increments.take(n_equal_after[:-WINDOW])
    classes = N_CLASSES - 1 - (np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> 16)
    offsets = sizes_to_offsets([len(text) + WINDOW for text in texts]) + WINDOW
    classes[(offsets[:, None] - np.arange(1, 2 * WINDOW)).clip(0, len(classes) - 1)] = (
        N_CLASSES
    )
    return data, classes, offsets[:-1]
