"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and the generalised pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from xxhash import xxh64_intdigest

from starloom.llm.linking import (
    PairVerifier,
    PairPredicate,
    find_bucket_collisions,
    link_collisions,
)
from starloom.llm.pigeonhole import N_BITS, build_bucket_members
from starloom.llm.texts import (
    document_key,
    split_batches,
    unique_column_name,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.operators.graph import relabel_nodes
from starloom.runtime import broadcast_if_small, keeps_only_result, materialize

SEED = 42
TILE_SIZE = 1024
MAX_BROADCAST_DOCUMENTS = 1_000_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ID in the connected component, or null if all its IDs are null. Texts without words
    have fingerprint 0 and are linked like any other. ``n_partitions`` overrides the automatically
    chosen value and affects only performance.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, n_partitions)
    return components_df.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each ``simhash_groups`` component.

    Ties are broken by text hash, and rows with the same ID and text are deduplicated to one. Only
    the keys of dropped or repeated documents are joined to ``docs``, so the texts are not shuffled
    as long as those keys are few enough to broadcast.
    """
    join_key = unique_column_name(docs, "document")
    components_df = _assign_components(docs, shingle_words, max_distance, None)
    duplicates_df = components_df.groupBy("document").agg(
        expr("bool_and(document = keeper) AS stays"), count("*").alias("n")
    )
    duplicates_df = materialize(duplicates_df.filter("NOT stays OR n > 1"))

    def join_docs(selected_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(
            selected_df.select(col("document").alias(join_key)), MAX_BROADCAST_DOCUMENTS
        )
        return docs.withColumn(join_key, document_key()).join(keys_df, join_key, how)

    deduplicated_df = join_docs(duplicates_df, "left_anti")
    repeated_canonical_df = duplicates_df.filter("stays")
    if not repeated_canonical_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            join_docs(repeated_canonical_df, "left_semi").dropDuplicates([join_key])
        )
    return deduplicated_df.drop(join_key)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little"),
        "little",
        signed=True,
    )


@keeps_only_result
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, n_partitions: int | None
) -> DataFrame:
    """Return ``document, fingerprint, keeper``, where ``keeper`` is the component's first (canonical) document."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "node": pa.array(fingerprints, pa.int64()),
                }
            )

    def build_hamming_predicate(table: pa.Table) -> PairPredicate:
        fingerprints = table["node"].to_numpy().view(np.uint64)
        return (
            lambda a, b: np.bitwise_count(fingerprints[a] ^ fingerprints[b])
            <= max_distance
        )

    texts = docs.select(document_key().alias("document"), sanitized_text())
    fingerprints_df = materialize(
        texts.mapInArrow(
            compute_fingerprints,
            "document struct<doc_id: long, text_hash: long>, node long",
        )
    )
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    nodes = materialize(
        fingerprints_df.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    bucket_members = build_bucket_members(nodes, max_distance, n_partitions)
    leaders = link_collisions(
        find_bucket_collisions(bucket_members),
        PairVerifier(build_hamming_predicate, TILE_SIZE),
    )

    labelled_nodes = materialize(
        relabel_nodes(nodes.withColumn("label", col("node")), "label", leaders)
    )
    canonical_docs = materialize(
        labelled_nodes.groupBy("label").agg(F.min("first")["document"].alias("keeper"))
    )
    components_df = fingerprints_df.join(
        labelled_nodes.select("node", "label"), "node"
    ).join(canonical_docs, "label")
    return components_df.select("document", col("node").alias("fingerprint"), "keeper")
