"""Remove long paragraphs and passages that duplicate text in an earlier document.

Paragraphs (lines) of any length are matched by MinHash LSH, verified by exact Jaccard similarity
and clustered into connected components. The earliest document in a component keeps its paragraphs,
and long paragraphs are removed from the other documents.

Paragraph matching misses passages embedded in otherwise different paragraphs or spanning short ones.
To catch these, every window of ``min_words`` words gets an anchor: the minimum hash of its
half-length n-grams (winnowing). Identical windows have identical anchors, so only windows whose
anchor occurs in multiple documents are compared. The earliest document keeps each window, so
duplicate passages are removed with word-level precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    length,
    lit,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from starloom.llm.linking import PairVerifier, find_bucket_collisions, link_collisions
from starloom.llm.minhash import (
    LshBanding,
    jaccard_test,
    find_shared_buckets,
    too_original,
)
from starloom.llm.texts import (
    TokenizedTexts,
    distinct,
    doc_id,
    ngram_hashes,
    hash_values,
    list_array,
    sizes_to_offsets,
    split_ranges_by_bytes,
    split_batches,
    sliding_minimum,
    unique_column_name,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.runtime import keeps_only_result, materialize

TILE_SIZE = 512
SKETCH_SCHEMA = "rank long, node long, long boolean, keys array<long>"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "paragraph_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
    }
)
REMOVAL_DDL = "text string, n_words long, paragraph_words long, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatRules:
    """Duplicate detection settings. Words are split on ASCII whitespace, and A-Z is case-insensitive.

    Paragraphs and passages shorter than ``min_words`` are never removed. Paragraphs match when the
    Jaccard similarity of their shingles is at least ``similarity``. LSH finds a pair exactly at that
    threshold with probability ``recall``, and more similar pairs with higher probability.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle must have between 1 and min_words words")

    @property
    def banding(self) -> LshBanding:
        return LshBanding.tuned(self.similarity, self.recall, self.max_hashes)


def find_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Return ``doc_id, shares_text, removed_words, removed_spans, text`` and three counts per document.

    ``shares_text`` is true for every document containing a long duplicate, including the one that
    keeps it. Spans are byte ranges in the original text, and ``text`` is the deduplicated text.
    ``paragraph_words`` counts words removed by paragraph matching, and ``window_words`` counts those
    removed only by exact window matching. ``known_paragraphs`` counts paragraphs with at least one
    shingle whose component also occurs in an earlier document.

    Documents are ordered by ID, nulls last. Duplicates within a document, or between rows with the
    same ID, are not removed.
    """
    annotated_df = _with_removals(docs.select(doc_id(), sanitized_text()), rules, "cut")
    return annotated_df.select(
        "doc_id",
        col("cut.shares_text"),
        col("cut.n_words").alias("removed_words"),
        col("cut.spans").alias("removed_spans"),
        coalesce("cut.text", "text").alias("text"),
        col("cut.paragraph_words"),
        expr("cut.n_words - cut.paragraph_words AS window_words"),
        col("cut.known_paragraphs"),
    )


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove the duplicate text detected by ``find_repeats`` and drop documents that become empty.

    An integer ``n_chars`` column is updated to match the new text. Unaffected texts, including
    nulls, are returned unchanged.
    """
    removal_col = unique_column_name(docs, "cut")
    remaining_text = col(removal_col)["text"]
    updates = {"text": coalesce(remaining_text, "text")}
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        updates["n_chars"] = coalesce(
            length(remaining_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        _with_removals(docs, rules, removal_col)
        .filter(~remaining_text.eqNullSafe(""))
        .withColumns(updates)
        .drop(removal_col)
    )


def _rank() -> Column:
    """Return the document sort key: its ID or, if null, a text hash that sorts after typical IDs."""
    return coalesce(
        doc_id(), shiftrightunsigned(xxhash64(sanitized_text()), 1).bitwiseOR(1 << 62)
    )


def _with_removals(docs: DataFrame, rules: RepeatRules, output_col: str) -> DataFrame:
    """Add a struct column with the ``REMOVAL_TYPE`` fields plus ``shares_text, known_paragraphs``.

    Its ``text`` field is null if nothing is removed.
    """
    rank_col = unique_column_name(docs, f"{output_col}_rank")
    plan_col = unique_column_name(docs, f"{output_col}_verdict")
    plans_df = _plan_removals(
        docs.select(_rank().alias("rank"), sanitized_text()), rules
    )
    plans_df = plans_df.select(col("rank").alias(rank_col), struct("*").alias(plan_col))

    @arrow_udf(REMOVAL_DDL)
    def remove_duplicate_text(
        texts: pa.Array,
        anchors: pa.Array,
        owned_windows: pa.Array,
        paragraphs: pa.Array,
    ) -> pa.Array:
        batch = pa.record_batch(
            {
                "text": texts,
                "anchors": anchors,
                "own": owned_windows,
                "paragraphs": paragraphs,
            }
        )
        parts = (
            batch.slice(start, stop - start)
            for start, stop in split_ranges_by_bytes(texts)
        )
        return pa.array(
            [result for part in parts for result in _apply_removals(part, rules)],
            REMOVAL_TYPE,
        )

    plan = col(plan_col)
    is_candidate = (size(plan["anchors"]) > 0) | (size(plan["paragraphs"]) > 0)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    removal_udf = remove_duplicate_text.asNondeterministic()
    removal = removal_udf(
        when(is_candidate, sanitized_text()),
        plan["anchors"],
        plan["own"],
        plan["paragraphs"],
    )
    joined_df = (
        docs.withColumn(rank_col, _rank())
        .join(plans_df, rank_col, "left")
        .withColumn(output_col, removal)
    )
    shares_text = coalesce(plan["keeps_repeat"], lit(False)) | (
        col(output_col)["n_words"] > 0
    )
    annotated = (
        col(output_col)
        .withField("shares_text", shares_text)
        .withField("known_paragraphs", zeroifnull(plan["n"]))
    )
    return joined_df.withColumn(output_col, annotated).drop(rank_col, plan_col)


@keeps_only_result
def _plan_removals(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return each matched document's shared ``anchors``, windows to keep (``own``) and ``paragraphs`` to remove."""
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, rules=rules), SKETCH_SCHEMA)
    )
    paragraphs = sketches.filter("node IS NOT NULL")
    bucket_members = materialize(find_shared_buckets(paragraphs, rules.banding))
    collisions = find_bucket_collisions(
        bucket_members.withColumns({"probes": lit(True), "indexed": lit(True)})
    )
    nodes = materialize(_aggregate_rank_range(paragraphs, "node", "long"))

    anchors = sketches.filter("node IS NULL").select(
        "rank", explode("keys").alias("anchor")
    )
    shared_anchors = materialize(
        _aggregate_rank_range(anchors, "anchor").filter("first < last").select("anchor")
    )
    candidate_nodes = nodes.join(collisions, "node", "left_semi").select(
        col("first").alias("rank"), "node"
    )
    candidates = (
        anchors.join(shared_anchors, "anchor")
        .unionByName(candidate_nodes, allowMissingColumns=True)
        .groupBy("rank")
    )
    candidates = materialize(
        candidates.agg(
            collect_set("anchor").alias("anchors"), collect_list("node").alias("nodes")
        )
    )
    candidate_docs = materialize(texts.join(candidates, "rank"))

    paragraph_removals = _find_paragraphs_to_remove(
        paragraphs, nodes, _cluster_paragraphs(candidate_docs, collisions, rules)
    )
    windows = candidate_docs.drop("nodes").mapInArrow(
        partial(_extract_shared_windows, rules=rules), "rank long, window long"
    )
    owned_windows = _aggregate_rank_range(windows, "window").groupBy(
        col("first").alias("rank")
    )
    owned_windows = owned_windows.agg(
        collect_list("window").alias("own"),
        expr("bool_or(first < last) AS keeps_window"),
    )
    return (
        candidates.join(owned_windows, "rank", "left")
        .join(paragraph_removals, "rank", "full")
        .selectExpr(
            "rank",
            "anchors",
            "own",
            "paragraphs",
            "n",
            "greatest(keeps_window, keeps_paragraph) keeps_repeat",
        )
    )


def _aggregate_rank_range(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )


def _cluster_paragraphs(
    candidate_docs: DataFrame, collisions: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Return ``node, leader`` for each distinct paragraph with a verified near-duplicate."""
    source_docs = candidate_docs.filter(size("nodes") > 0).select("text", "nodes")
    payloads = source_docs.mapInArrow(
        partial(_extract_paragraph_texts, rules=rules), "node long, text binary"
    )
    jaccard_kwargs = {
        "shingle_words": rules.shingle_words,
        "similarity": rules.similarity,
    }
    payloads = materialize(payloads.dropDuplicates(["node"]))
    verifier = PairVerifier(
        partial(jaccard_test, **jaccard_kwargs),
        TILE_SIZE,
        payloads,
        partial(too_original, **jaccard_kwargs),
    )
    return link_collisions(collisions, verifier)


def _find_paragraphs_to_remove(
    paragraphs: DataFrame, nodes: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Return ``rank, paragraphs, n, keeps_paragraph`` for documents in cross-document components."""
    duplicates = nodes.join(leaders, "node", "left").filter(
        "leader IS NOT NULL OR first < last"
    )
    duplicates = materialize(duplicates.withColumn("label", coalesce("leader", "node")))
    components = duplicates.groupBy("label").agg(
        F.min("first").alias("keeper"), expr("max(if(long, last, NULL)) cut")
    )
    canonical_docs = duplicates.join(materialize(components), "label").select(
        "node", "keeper", expr("keeper < cut AS cuts")
    )
    return (
        paragraphs.join(canonical_docs, "node")
        .groupBy("rank")
        .agg(
            expr(
                "collect_set(node) FILTER (WHERE long AND rank != keeper) AS paragraphs"
            ),
            expr("count_if(rank != keeper) AS n"),
            expr("bool_or(cuts AND rank = keeper) AS keeps_paragraph"),
        )
    )


class _ParsedTexts:
    """Paragraphs with at least one shingle, and word windows, for a batch of texts.

    Stored word positions are relative to the whole batch.
    """

    def __init__(self, part: pa.RecordBatch, rules: RepeatRules) -> None:
        self.texts = to_utf8_bytes(part["text"])
        self.rules = rules
        self.words = TokenizedTexts.of(self.texts)
        self.hashes = self.words.hashes()
        line_offsets = np.append(
            0,
            np.searchsorted(
                self.words.starts, np.flatnonzero(self.words.data == ord("\n"))
            ),
        )
        has_shingle = np.diff(line_offsets) >= rules.shingle_words
        self.firsts = line_offsets[:-1][has_shingle]
        self.stops = line_offsets[1:][has_shingle]
        spans = zip(self.firsts.tolist(), self.stops.tolist(), strict=True)
        self.nodes = hash_values(self.hashes[start:stop] for start, stop in spans).view(
            np.int64
        )
        self.paragraph_bounds = np.searchsorted(self.firsts, self.words.bounds)

    def anchors(self) -> list[np.ndarray]:
        """Return the anchor of each window, grouped by text."""
        ngram_size = (self.rules.min_words + 1) // 2
        return self._per_text(
            sliding_minimum(
                ngram_hashes(self.hashes, ngram_size),
                self.rules.min_words - ngram_size + 1,
            )
        )

    def shared_windows(
        self, shared: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, yield the text-relative positions and hashes of windows with a ``shared`` anchor."""
        windows = self._per_text(ngram_hashes(self.hashes, self.rules.min_words))
        for hashes, anchors, shared_anchors in zip(
            windows, self.anchors(), shared, strict=True
        ):
            positions = np.flatnonzero(_is_in(anchors, shared_anchors))
            yield positions, hashes[positions]

    def paragraphs_among(self, text: int, nodes: pa.ListScalar) -> np.ndarray:
        start, stop = self.paragraph_bounds[text : text + 2]
        return start + np.flatnonzero(_is_in(self.nodes[start:stop], nodes))

    def band_keys(self) -> np.ndarray:
        rules = self.rules
        shingle_counts = self.stops - self.firsts - rules.shingle_words + 1
        offsets = sizes_to_offsets(shingle_counts)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.firsts - offsets[:-1], shingle_counts
        )
        return rules.banding.keys(
            ngram_hashes(self.hashes, rules.shingle_words)[positions], offsets[:-1]
        )

    def _per_text(self, values: np.ndarray) -> list[np.ndarray]:
        bounds, values = self.words.bounds, values.view(np.int64)
        stops = np.maximum(bounds[:-1], bounds[1:] - self.rules.min_words + 1)
        return [values[start:stop] for start, stop in zip(bounds, stops, strict=False)]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], rules: RepeatRules
) -> Iterator[pa.RecordBatch]:
    """Emit one row of band keys per paragraph and one row of anchors, with a null ``node``, per text."""
    for part in split_batches(batches):
        parsed, ranks = _ParsedTexts(part, rules), part["rank"].to_numpy()
        bands = parsed.band_keys()
        keys = list_array(bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1])
        paragraph_ranks = np.repeat(ranks, np.diff(parsed.paragraph_bounds))
        is_long = parsed.stops - parsed.firsts >= rules.min_words
        yield pa.record_batch(
            {
                "rank": paragraph_ranks,
                "node": parsed.nodes,
                "long": is_long,
                "keys": keys,
            }
        )
        anchors = [distinct(text_anchors) for text_anchors in parsed.anchors()]
        keys = list_array(
            np.concatenate(anchors),
            sizes_to_offsets([len(text_anchors) for text_anchors in anchors]),
        )
        null_nodes = pa.nulls(len(ranks), pa.int64())
        yield pa.record_batch(
            {
                "rank": ranks,
                "node": null_nodes,
                "long": np.ones(len(ranks), bool),
                "keys": keys,
            }
        )


def _extract_paragraph_texts(
    batches: Iterator[pa.RecordBatch], rules: RepeatRules
) -> Iterator[pa.RecordBatch]:
    for part in split_batches(batches):
        parsed = _ParsedTexts(part, rules)
        selected = np.concatenate(
            [parsed.paragraphs_among(i, nodes) for i, nodes in enumerate(part["nodes"])]
        )
        starts = parsed.words.starts[parsed.firsts[selected]]
        ends = parsed.words.ends[parsed.stops[selected] - 1]
        spans = zip(starts, ends, strict=True)
        texts = pa.array(
            [parsed.words.data[start:end].tobytes() for start, end in spans],
            pa.binary(),
        )
        yield pa.record_batch({"node": parsed.nodes[selected], "text": texts})


def _extract_shared_windows(
    batches: Iterator[pa.RecordBatch], rules: RepeatRules
) -> Iterator[pa.RecordBatch]:
    for part in split_batches(batches):
        windows = [
            hashes
            for _, hashes in _ParsedTexts(part, rules).shared_windows(part["anchors"])
        ]
        ranks = np.repeat(part["rank"].to_numpy(), [len(hashes) for hashes in windows])
        yield pa.record_batch({"rank": ranks, "window": np.concatenate(windows)})


def _apply_removals(
    part: pa.RecordBatch, rules: RepeatRules
) -> Iterator[tuple[str | None, int, int, list[tuple[int, int]]]]:
    """Yield ``(remaining text, words removed, words removed as paragraphs, removed spans)`` per text.

    The remaining text is None if nothing is removed.
    """
    parsed = _ParsedTexts(part, rules)
    words = parsed.words
    for i, (positions, hashes) in enumerate(parsed.shared_windows(part["anchors"])):
        if not parsed.texts[i]:
            yield None, 0, 0, []
            continue
        word_offset = words.bounds[i]
        n_words = words.bounds[i + 1] - words.bounds[i]
        duplicate_starts = positions[~_is_in(hashes, part["own"][i])]
        paragraphs = parsed.paragraphs_among(i, part["paragraphs"][i])
        range_starts = np.append(
            duplicate_starts, parsed.firsts[paragraphs] - word_offset
        )
        range_stops = np.append(
            duplicate_starts + rules.min_words, parsed.stops[paragraphs] - word_offset
        )
        is_removed = (
            np.cumsum(
                np.bincount(range_starts, minlength=n_words + 1)
                - np.bincount(range_stops, minlength=n_words + 1)
            )
            > 0
        )
        edges = word_offset + np.flatnonzero(np.diff(is_removed, prepend=False))
        starts = words.starts[edges[0::2]]
        ends = words.ends[edges[1::2] - 1]
        spans = list(
            zip(
                (starts - words.text_starts[i]).tolist(),
                (ends - words.text_starts[i]).tolist(),
                strict=True,
            )
        )
        paragraph_words = int(
            (range_stops - range_starts)[len(duplicate_starts) :].sum()
        )
        yield _remove_spans(parsed.texts[i], spans) if spans else None, int(
            is_removed.sum()
        ), paragraph_words, spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Replace each span with a newline if it or the adjacent whitespace contains one, otherwise a space."""
    segments = [
        text[end:start]
        for (_, end), (start, _) in zip(
            [(0, 0), *spans], [*spans, (len(text), 0)], strict=True
        )
    ]
    parts = [segments[0].rstrip()]
    for (start, end), before, after in zip(spans, segments, segments[1:], strict=False):
        gap = (
            before[len(before.rstrip()) :]
            + text[start:end]
            + after[: len(after) - len(after.lstrip())]
        )
        parts += b"\n" if b"\n" in gap else b" ", after.strip()
    return b"".join(parts).strip().decode()


def _is_in(values: np.ndarray, members: pa.ListScalar) -> np.ndarray:
    if not members.is_valid or not len(members):
        return np.zeros(len(values), bool)
    sorted_members = np.sort(members.values.to_numpy())
    return (
        sorted_members.take(np.searchsorted(sorted_members, values), mode="clip")
        == values
    )
