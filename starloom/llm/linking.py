"""Connected components of similar items that collide in buckets, without materializing all pairs.

A *member* row ``bucket, node, probes, indexed`` assigns an item to a bucket. Two items are compared
if one probes a bucket in which the other is indexed. For any two similar items, each must probe a
bucket in which the other is indexed. Node IDs must be effectively random, like hashes.

Buckets are split into tiles of bounded size, and each tile emits only enough edges to connect its
similar items. This first pass resolves small buckets and merges a large group of duplicates into one
component. A second tiled pass over large buckets compares the members still outside the largest
component with all others. No link is missed, and runtime is linear in the size of a duplicate group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starloom.operators.graph import (
    find_connected_components,
    merge_stars,
    relabel_nodes,
)
from starloom.runtime import materialize, get_shuffle_partitions

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PairVerifier:
    """Configuration for verifying candidate pairs.

    ``prepare`` takes an Arrow table and returns a predicate over pairs of row indices. The table has
    ``node`` and the columns of ``payloads``, a DataFrame with one row per node. The optional
    ``loners`` takes such a DataFrame and returns nodes that cannot match any other node in it, so
    their comparisons can be skipped.
    """

    prepare: Callable[[pa.Table], PairPredicate]
    tile_size: int
    payloads: DataFrame | None = None
    loners: Callable[[DataFrame], DataFrame] | None = None


def find_bucket_collisions(members_df: DataFrame) -> DataFrame:
    """Return the members of buckets that contain a candidate pair, with the bucket's ``size``.

    Buckets with identical members are deduplicated. ``members_df`` is scanned twice.
    """
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        (bool_or("probes") & bool_or("indexed")).alias("searched"),
        bit_xor(xxhash64("node", "probes", "indexed")).alias("content"),
    )
    buckets_df = buckets_df.filter((col("size") > 1) & col("searched"))
    distinct_buckets_df = materialize(
        buckets_df.groupBy("content", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("content")
    )
    return materialize(members_df.join(distinct_buckets_df, "bucket"))


def link_collisions(collisions_df: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Return ``node, leader`` for linked nodes, where ``leader`` identifies the connected component."""
    tile_size = verifier.tile_size
    labelled_df = collisions_df.withColumn("label", col("node"))
    tiles_df = _join_payloads(labelled_df, verifier).withColumn(
        "tile", _assign_chunk(_n_chunks("size", tile_size))
    )
    components_df = materialize(
        find_connected_components(_find_edges(tiles_df, verifier))
    )
    large_buckets_df = labelled_df.filter(col("size") > tile_size)
    if large_buckets_df.isEmpty():
        return components_df
    if verifier.loners:
        payloads_df = verifier.payloads.join(large_buckets_df, "node", "left_semi")
        large_buckets_df = large_buckets_df.join(
            materialize(verifier.loners(payloads_df)), "node", "left_anti"
        )
    large_buckets_df = materialize(
        relabel_nodes(large_buckets_df, "label", components_df)
    )
    unresolved_df = materialize(_find_unresolved_buckets(large_buckets_df, tile_size))
    if unresolved_df.isEmpty():
        return components_df
    members_df = _join_payloads(
        large_buckets_df.join(unresolved_df, "bucket"), verifier
    )
    merged_df = materialize(
        find_connected_components(
            _find_edges(_build_unresolved_tiles(members_df), verifier)
        )
    )
    return materialize(
        relabel_nodes(components_df, "leader", merged_df).union(
            merged_df.join(components_df, "node", "left_anti")
        )
    )


def _find_unresolved_buckets(large_buckets_df: DataFrame, tile_size: int) -> DataFrame:
    """Return buckets with probes outside their highest-weight component (``main``), with chunk counts.

    Component weights are global rather than per bucket, so for any two similar items, at least one
    is outside ``main`` in the bucket where it probes for the other.
    """
    counts_df = large_buckets_df.groupBy("bucket", "label").agg(
        count_if("probes").alias("n"), count_if("indexed").alias("m")
    )
    weights_df = materialize(
        large_buckets_df.groupBy("label").agg(count_if("indexed").alias("weight"))
    )
    buckets_df = (
        counts_df.join(weights_df, "label")
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "label", "n")).alias("main"),
            F.sum("n").alias("n"),
            F.sum("m").alias("m"),
        )
    )
    return buckets_df.select(
        "bucket",
        col("main.label").alias("main"),
        _n_chunks(col("n") - col("main.n"), tile_size).alias("n_across"),
        _n_chunks("m", tile_size).alias("n_down"),
    ).filter("n_across > 0 AND n_down > 0")


def _build_unresolved_tiles(members_df: DataFrame) -> DataFrame:
    """Build a tile grid per bucket, pairing each chunk of probes outside ``main`` with each chunk of indexed members."""
    n_probe_chunks = col("n_across")
    n_indexed_chunks = col("n_down")

    def build_assignments(
        condition: Column, first: Column, count: Column, step: Column, is_probe: bool
    ) -> Column:
        tile_ids = when(
            condition, sequence(first, first + (count - 1) * step, step)
        ).otherwise(array())
        return transform(
            tile_ids,
            lambda tile: struct(tile.alias("tile"), lit(is_probe).alias("stray")),
        )

    is_unresolved_probe = col("probes") & (col("label") != col("main"))
    assignments = concat(
        build_assignments(
            is_unresolved_probe,
            _assign_chunk(n_probe_chunks) * n_indexed_chunks,
            n_indexed_chunks,
            lit(1).cast("long"),
            True,
        ),
        build_assignments(
            col("indexed"),
            _assign_chunk(n_indexed_chunks),
            n_probe_chunks,
            n_indexed_chunks,
            False,
        ),
    )
    return members_df.select("*", inline(assignments)).withColumns(
        {"probes": col("stray"), "indexed": ~col("stray")}
    )


def _n_chunks(count: Column | str, chunk_size: int) -> Column:
    return ceil(try_divide(count, lit(chunk_size)))


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), n_chunks)


def _join_payloads(df: DataFrame, verifier: PairVerifier) -> DataFrame:
    return df if verifier.payloads is None else df.join(verifier.payloads, "node")


def _find_edges(tiles_df: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Return edges ``a, b`` between labels that connect all similar items within each tile.

    The result is materialized, since a second Python UDF in the same stage would double the number
    of Python workers on each executor.
    """
    build_predicate = verifier.prepare

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_tiles(table, build_predicate(table))
            for table in _rebatch_by_tile(batches)
        )

    payload_columns = (
        ["node"] if verifier.payloads is None else verifier.payloads.columns
    )
    df = tiles_df.select(
        "bucket", "tile", "label", "probes", "indexed", *payload_columns
    )
    df = df.repartition(get_shuffle_partitions(df.sparkSession), "bucket", "tile")
    df = df.sortWithinPartitions("bucket", "tile", desc("probes"), "indexed")
    return materialize(df.mapInArrow(search_partition, "a long, b long"))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    remainder: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        pending = remainder if batch is None else [*remainder, batch]
        if pending:
            table = pa.Table.from_batches(pending)
            split_index = len(table) if batch is None else _tile_starts(table)[-1]
            remainder = table.slice(split_index).to_batches()
            if split_index:
                yield table.slice(0, split_index)


def _tile_starts(table: pa.Table) -> np.ndarray:
    buckets = table["bucket"].to_numpy()
    tiles = table["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1]))
    )


def _search_tiles(table: pa.Table, is_similar: PairPredicate) -> pa.RecordBatch:
    """Compare all probes with their tile's indexed rows in lockstep, skipping already connected pairs.

    Each tile must be sorted with probe-only rows first, then rows that are both, then indexed-only rows.
    """
    starts = _tile_starts(table)
    sizes = np.diff(starts, append=len(table))
    ends = np.repeat(starts + sizes, sizes)
    first_indexed = ends - np.repeat(
        np.add.reduceat(table["indexed"].to_numpy().astype(np.int64), starts), sizes
    )
    unique_labels, label_codes = np.unique(
        table["label"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(unique_labels))
    left = np.flatnonzero(table["probes"].to_numpy())
    right = np.maximum(left + 1, first_indexed[left])
    while (in_bounds := right < ends[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        is_disconnected = roots[label_codes[left]] != roots[label_codes[right]]
        pairs = np.stack([left[is_disconnected], right[is_disconnected]])
        roots = merge_stars(roots, label_codes[pairs[:, is_similar(*pairs)]])
        right = right + 1
    is_merged = roots != np.arange(len(unique_labels))
    return pa.record_batch(
        {"a": unique_labels[is_merged], "b": unique_labels[roots[is_merged]]}
    )
