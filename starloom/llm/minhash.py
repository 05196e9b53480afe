"""MinHash LSH over word shingles, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions import arrays
from starloom.llm.linking import PairPredicate
from starloom.llm.texts import (
    GOLDEN,
    TokenizedTexts,
    distinct,
    ngram_hashes,
    argsort_hashes,
    mix64,
    factorize_hashes,
    split_ranges_by_bytes,
    split_batches,
    to_utf8_bytes,
)
from starloom.runtime import get_shuffle_partitions

BITMAP_BITS = 512
ROUNDING_TOLERANCE = 1e-9
MEMBERS_PER_RANGE = 1_000_000
BATCHES_PER_SENDER = 8
MEMBER_DTYPE = np.dtype([("bucket", "i8"), ("node", "i8")])


@dataclass(frozen=True)
class LshBanding:
    """``n_bands`` bands of ``rows`` MinHash values each. Texts collide if all values in any one band match."""

    n_bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            miss_prob = 1 - similarity**rows
            if miss_prob ** (max_hashes // rows) <= 1 - recall:
                return cls(
                    ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}"
        )

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a bucket key per text and band. ``starts`` holds each text's offset into ``shingles``."""
        multipliers = (
            mix64(
                np.arange(1, self.n_bands * self.rows + 1, dtype=np.uint64) * GOLDEN
            ).astype(np.uint32)
            | 1
        )
        shingles_u32 = shingles.astype(np.uint32)
        keys = np.tile(np.arange(self.n_bands, dtype=np.uint64), (len(starts), 1))
        for hash_index, multiplier in enumerate(multipliers):
            band = keys[:, hash_index // self.rows]
            band[:] = mix64(
                band * GOLDEN + np.minimum.reduceat(shingles_u32 * multiplier, starts)
            )
        return keys.view(np.int64)


def find_shared_buckets(sketches_df: DataFrame, banding: LshBanding) -> DataFrame:
    """Return ``bucket, node`` for buckets with multiple distinct nodes, given materialized ``node, keys`` rows.

    Nearly all buckets have one member, so members are shuffled as packed arrays, partitioned by key
    range, and only collisions are expanded into rows. To limit skew, each group of input batches
    sends only one member per bucket to that bucket's range partition, however large the bucket is.
    Collisions already found within the group are sent separately to a pseudo-random partition.
    """
    n_ranges = max(
        get_shuffle_partitions(sketches_df.sparkSession),
        sketches_df.count() * banding.n_bands // MEMBERS_PER_RANGE,
    )

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, BATCHES_PER_SENDER)):
            table = pa.Table.from_batches(batch_group)
            members = _deduplicate_members(
                arrays.flat(table["keys"]),
                table["node"].to_numpy().repeat(banding.n_bands),
            )
            bucket_starts, bucket_sizes = arrays.find_runs(members["bucket"])
            range_ids = (
                (members["bucket"][bucket_starts].view(np.uint64) >> 32) * n_ranges
                >> 32
            ).astype(np.int32)
            range_starts, _ = arrays.find_runs(range_ids)
            yield pa.record_batch(
                {
                    "range": range_ids[range_starts],
                    "members": arrays.packed(members[bucket_starts], range_starts),
                }
            )
            if len(
                local_collisions := members[np.repeat(bucket_sizes > 1, bucket_sizes)]
            ):
                hashed_range_id = np.int32(
                    [np.bitwise_xor.reduce(members["bucket"][bucket_starts]) % n_ranges]
                )
                yield pa.record_batch(
                    {
                        "range": hashed_range_id,
                        "members": arrays.packed(local_collisions, range_starts[:1]),
                    }
                )

    def find_collisions(table: pa.Table) -> pa.Table:
        members = arrays.unpack_arrays(table["members"], MEMBER_DTYPE)
        members = _deduplicate_members(members["bucket"], members["node"])
        _, bucket_sizes = arrays.find_runs(members["bucket"])
        return pa.table(
            {
                name: members[name][np.repeat(bucket_sizes > 1, bucket_sizes)]
                for name in MEMBER_DTYPE.names
            }
        )

    packed_df = sketches_df.select("node", "keys").mapInArrow(
        pack_members, "range int, members binary"
    )
    grouped_by_range = packed_df.repartitionById(n_ranges, "range").groupBy("range")
    return grouped_by_range.applyInArrow(
        find_collisions, "bucket long, node long"
    ).distinct()


def _deduplicate_members(buckets: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the distinct (bucket, node) pairs as ``MEMBER_DTYPE`` records, sorted by unsigned bucket key."""
    order = argsort_hashes(buckets.view(np.uint64))
    members = np.column_stack([buckets[order], nodes[order]]).view(MEMBER_DTYPE).ravel()
    _, bucket_sizes = arrays.find_runs(members["bucket"])
    keep_mask = np.repeat(bucket_sizes == 1, bucket_sizes)
    collision_indices = np.flatnonzero(~keep_mask)
    pair_hashes = mix64(members["bucket"][collision_indices].view(np.uint64)) + members[
        "node"
    ][collision_indices].view(np.uint64)
    keep_mask[collision_indices[factorize_hashes(pair_hashes)[1]]] = True
    return members[keep_mask]


def jaccard_test(
    rows: pa.Table, shingle_words: int, similarity: float
) -> PairPredicate:
    """Build an exact Jaccard similarity predicate over the shingle sets of ``rows["text"]``.

    Each set is first hashed into a short parity bitmap. The Hamming distance between two bitmaps is
    a lower bound on the size of their sets' symmetric difference, which prunes most pairs cheaply
    (Sandes et al., 2020).
    """
    shingle_sets = _build_shingle_sets(rows["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    parities = [
        np.bincount((shingles % BITMAP_BITS).astype(np.intp), minlength=BITMAP_BITS) & 1
        for shingles in shingle_sets
    ]
    bitmaps = np.stack([np.packbits(parity) for parity in parities]).view(np.uint64)

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_distance = (sizes[a] + sizes[b]) * (1 - similarity) / (
            1 + similarity
        ) + ROUNDING_TOLERANCE
        is_match = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1) <= max_distance
        is_match &= np.abs(sizes[a] - sizes[b]) <= max_distance
        for i in np.flatnonzero(is_match):
            is_match[i] = (
                len(
                    np.setxor1d(
                        shingle_sets[a[i]], shingle_sets[b[i]], assume_unique=True
                    )
                )
                <= max_distance[i]
            )
        return is_match

    return is_similar


def too_original(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Return the ``node`` of each text with too many unique shingles to match any other in ``texts``.

    Such texts inflate buckets when the same boilerplate appears in many otherwise different paragraphs.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
            sizes = [len(shingles) for shingles in shingle_sets]
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                    "node": nodes,
                    "size": np.repeat(sizes, sizes),
                }
            )

    shingle_stats = texts.mapInArrow(
        explode_shingles, "shingle long, node long, size long"
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        count("*").alias("n"), F.min("node").alias("node"), F.min("size").alias("size")
    )
    unique_counts_df = shingle_stats.filter("n = 1").groupBy("node", "size").count()
    return unique_counts_df.filter(
        col("count") > col("size") * (1 - similarity) + ROUNDING_TOLERANCE
    ).select("node")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text. Every text must be at least one shingle long."""
    shingle_sets = []
    for start, stop in split_ranges_by_bytes(texts):
        words = TokenizedTexts.of(to_utf8_bytes(texts[start:stop]))
        ngrams = ngram_hashes(words.hashes(), shingle_words)
        spans = zip(
            words.bounds[:-1], words.bounds[1:] - shingle_words + 1, strict=True
        )
        shingle_sets += [
            distinct(ngrams[span_start:span_stop]) for span_start, span_stop in spans
        ]
    return shingle_sets
