"""A co-trained classifier of low-quality and toxic documents (Blum and Mitchell, 1998).

Each fault (low quality or toxicity) has one classifier on document content and one on metadata. In
each round they score a new subset of the unlabelled corpus, and one view's confident predictions
become pseudo-labels for the other. Both views and their combination are calibrated on held-out
ground-truth labels.

The number of informative features is not capped. They are stored in a Bloom filter and hashed into
a fixed-size weight vector, so the model stays small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.llm.bloom import BlockedBloomFilter
from starloom.llm.logistic import SparseBinaryMatrix, fit_logistic, sigmoid
from starloom.llm.texts import (
    doc_id,
    list_array,
    sizes_to_offsets,
    split_ranges_by_bytes,
    split_batches,
    unique_column_name,
    sanitized_text,
)
from starloom.llm.views import CONTENT, METADATA, SparseFeatures, extract_features
from starloom.runtime import materialize, scratch_scope, get_shuffle_partitions

VIEWS = (CONTENT, METADATA)
FAULTS = ("low_quality", "toxic")
UNLABELLED = -1
HOLDOUT_MODULUS = 5
MIN_LOG_ODDS_RATIO = 1.5
WEIGHT_PULL, CALIBRATION_PULL = 0.1, 2.0
SLICE_BYTES = 2 << 20
N_WEIGHTS = 1 << 20
FILTER_BITS_PER_FEATURE = 128
MAX_FILTER_BYTES = 16 << 20


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, including size limits for the in-memory training sample.

    At most ``max_labels`` labelled documents are used, and each round adds at most
    ``max_pseudo_labels``; both are sampled by hash. Each remaining document is a candidate in exactly
    one round. A view emits a pseudo-label when its calibrated probability reaches ``confidence``. A
    view may simply lack the signal to detect a fault, so a negative label is not passed to a view that
    predicts positive. ``attributes`` lists the metadata columns; missing columns are ignored.
    """

    rounds: int = 2
    confidence: float = 0.98
    max_labels: int = 20_000
    max_pseudo_labels: int = 5_000
    attributes: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality and toxicity model.

    ``telling`` is the Bloom filter of informative features and ``slots`` lists the weight slots in use,
    sorted. For each fault, ``weights`` holds the calibrated weights of those slots and ``mixtures``
    holds the coefficients that combine the two views.
    """

    attributes: Sequence[str]
    telling: BlockedBloomFilter
    slots: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    mixtures: np.ndarray

    def probabilities(self, docs: DataFrame) -> Column:
        """Return an array column of per-fault probabilities: content view, metadata view, then combined."""

        @arrow_udf("array<double>")
        def predict(texts: pa.Array, attributes: pa.Array) -> pa.Array:
            chunks = [
                self._predict(texts[a:b], attributes[a:b])
                for a, b in split_ranges_by_bytes(texts, SLICE_BYTES)
            ]
            return list_array(
                np.concatenate(chunks).ravel(),
                np.arange(len(texts) + 1) * chunks[0][0].size,
            )

        return predict(sanitized_text(), _attribute_hashes(docs, self.attributes))

    def _predict(self, texts: pa.Array, attributes: pa.Array) -> np.ndarray:
        rows, slots = _slots(extract_features(texts, attributes), self.telling)
        in_use = np.isin(slots, self.slots, kind="table")
        rows = rows[in_use]
        columns = np.searchsorted(self.slots, slots[in_use])
        logits = np.empty((len(texts), len(VIEWS) + 1, len(FAULTS)))
        for fault, mixture in enumerate(self.mixtures):
            for view in VIEWS:
                weight_sums = np.bincount(
                    rows, self.weights[view, fault, columns], minlength=len(texts)
                )
                logits[:, view, fault] = weight_sums + self.intercepts[view, fault]
            logits[:, -1, fault] = logits[:, :-1, fault] @ mixture[:-1] + mixture[-1]
        return sigmoid(logits)


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a model on the labelled and unlabelled documents in ``docs``.

    ``labels`` has columns ``doc_id, quality, toxic``, with each label 0 or 1. Null labels are ignored,
    and conflicting labels resolve to low quality or toxic. Training documents are deduplicated by id.
    With no labels, every probability is 0.5.
    """
    fault_labels = F.max(1 - col("quality").cast("int")), F.max(
        col("toxic").cast("int")
    )
    doc_labels = labels.groupBy(doc_id()).agg(
        _label_array([*fault_labels, *fault_labels]).alias("labels")
    )
    inputs_df = docs.select(
        doc_id(),
        sanitized_text(),
        _attribute_hashes(docs, config.attributes).alias("attributes"),
    )
    with scratch_scope():
        seed_labels = _sample_labels(doc_labels, config.max_labels)
        examples = _build_examples(
            inputs_df,
            seed_labels,
            held_out=pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0,
        )
        unlabelled = docs.join(
            broadcast(seed_labels), docs["doc_id"] == seed_labels["doc_id"], "left_anti"
        )
        for round_index in range(config.rounds):
            candidates = unlabelled.filter(
                pmod(F.hash(doc_id()), lit(config.rounds)) == round_index
            )
            scored = candidates.select(
                doc_id(),
                _fit_model(examples, config).probabilities(candidates).alias("p"),
            )
            pseudo_labels = scored.select(
                "doc_id", _pseudo_labels(col("p"), config.confidence).alias("labels")
            )
            sampled_labels = _sample_labels(
                materialize(pseudo_labels), config.max_pseudo_labels
            )
            examples = examples.union(
                _build_examples(inputs_df, sampled_labels, held_out=lit(False))
            )
        return _fit_model(examples, config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, quality, toxicity, content_quality, metadata_quality, keep`` for each document.

    A document is kept unless the combined probability of any fault exceeds 0.5. A text with no words
    has quality 0 and is never kept.
    """
    scored = docs.select(
        doc_id(), _has_words().alias("has_words"), model.probabilities(docs).alias("p")
    )
    p = col("p")
    return scored.select(
        "doc_id",
        when(col("has_words"), 1 - _get_probability(p, len(VIEWS), 0))
        .otherwise(0.0)
        .alias("quality"),
        _get_probability(p, len(VIEWS), 1).alias("toxicity"),
        (1 - _get_probability(p, CONTENT, 0)).alias("content_quality"),
        (1 - _get_probability(p, METADATA, 0)).alias("metadata_quality"),
        (col("has_words") & _passes_quality_checks(p)).alias("keep"),
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``keep``, without a shuffle."""
    temp_col = unique_column_name(docs, "p")
    return (
        docs.withColumn(temp_col, model.probabilities(docs))
        .filter(_has_words() & _passes_quality_checks(col(temp_col)))
        .drop(temp_col)
    )


def _has_words() -> Column:
    return sanitized_text().rlike(r"\S")


def _get_probability(probabilities: Column, view: int, fault: int) -> Column:
    return probabilities[view * len(FAULTS) + fault]


def _passes_quality_checks(probabilities: Column) -> Column:
    return array_max(F.slice(probabilities, -len(FAULTS), len(FAULTS))) <= 0.5


def _attribute_hashes(docs: DataFrame, attributes: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(name), col(name).cast("string"))
        for name in attributes
        if name in docs.columns
    )
    return array(*hashes).cast("array<long>")


def _label_array(labels: list[Column]) -> Column:
    """Build an array of labels ordered by view, then by fault, replacing nulls with ``UNLABELLED``."""
    return array(*(coalesce(label, lit(UNLABELLED)) for label in labels))


def _pseudo_labels(probabilities: Column, confidence: float) -> Column:
    def infer_label(view: int, fault: int) -> Column:
        own_prob = _get_probability(probabilities, view, fault)
        other_prob = _get_probability(probabilities, 1 - view, fault)
        return when(other_prob >= confidence, 1).when(
            (1 - other_prob >= confidence) & (own_prob <= 0.5), 0
        )

    return _label_array(
        [infer_label(view, fault) for view in VIEWS for fault in range(len(FAULTS))]
    )


def _sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    valid_df = labels_df.filter(
        col("doc_id").isNotNull() & (array_max("labels") > UNLABELLED)
    )
    return materialize(
        valid_df.orderBy(xxhash64("doc_id"), "labels")
        .limit(limit)
        .dropDuplicates(["doc_id"])
    )


def _build_examples(
    inputs_df: DataFrame, sampled_labels: DataFrame, held_out: Column
) -> DataFrame:
    """Join documents to sampled labels and deduplicate by id. The sample is capped, so it is safe to broadcast."""
    examples = inputs_df.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id")
    examples = examples.agg(
        F.min(struct("text", "attributes", "labels")).alias("page")
    ).select("doc_id", "page.*")
    return materialize(examples.withColumn("held_out", held_out))


def _fit_model(examples: DataFrame, config: CoTrainingConfig) -> QualityModel:
    spark = examples.sparkSession
    examples = examples.repartition(
        min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
    features = materialize(
        _select_informative_features(examples.filter(~col("held_out")))
    )
    feature_filter = BlockedBloomFilter.of(
        features, FILTER_BITS_PER_FEATURE, MAX_FILTER_BYTES
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, SLICE_BYTES):
            rows, slots = _slots(
                extract_features(chunk["text"], chunk["attributes"]), feature_filter
            )
            active_slots = list_array(
                slots, sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
            )
            yield chunk.select(["doc_id", "labels", "held_out"]).append_column(
                "ones", active_slots
            )

    schema = "doc_id long, labels array<int>, held_out boolean, ones array<int>"
    sample = examples.mapInArrow(encode_batches, schema).toArrow().sort_by("doc_id")
    active_slots = sample["ones"].combine_chunks()
    held_out = sample["held_out"].to_numpy().astype(bool)
    slots = np.flatnonzero(np.bincount(active_slots.flatten().to_numpy()))
    rows = np.arange(len(active_slots)).repeat(np.diff(active_slots.offsets))
    columns = np.searchsorted(slots, active_slots.flatten())
    labels = _label_matrix(sample["labels"].combine_chunks())

    weights = np.zeros((len(VIEWS), len(FAULTS), len(slots)))
    intercepts = np.zeros((len(VIEWS), len(FAULTS)))
    logits = np.zeros((len(active_slots), len(VIEWS), len(FAULTS)))
    for view, fault in np.ndindex(intercepts.shape):
        in_view = slots[columns] & 1 == view
        inputs = SparseBinaryMatrix(
            rows[in_view], columns[in_view], (len(active_slots), len(slots))
        )
        targets = labels[:, view, fault]
        is_labelled = labels[:, view, fault] != UNLABELLED
        coefs = fit_logistic(
            inputs,
            targets,
            is_labelled & ~held_out,
            np.zeros(len(slots) + 1),
            WEIGHT_PULL,
        )
        raw_logits = inputs @ coefs[:-1] + coefs[-1]
        slope, bias = fit_logistic(
            raw_logits[:, None],
            targets,
            is_labelled & held_out,
            np.array([1, 0]),
            CALIBRATION_PULL,
        )
        weights[view, fault], intercepts[view, fault] = (
            slope * coefs[:-1],
            slope * coefs[-1] + bias,
        )
        logits[:, view, fault] = slope * raw_logits + bias
    mixtures = [
        _fit_mixture_weights(
            logits[held_out, :, fault], labels[held_out, CONTENT, fault]
        )
        for fault in range(len(FAULTS))
    ]
    return QualityModel(
        config.attributes,
        feature_filter,
        slots,
        weights,
        intercepts,
        np.array(mixtures),
    )


def _fit_mixture_weights(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the logistic regression that combines the logits of the two views.

    The prior assumes independent views, whose log odds add with the base rate counted once. The
    labels correct for any deviation from that assumption.
    """
    base_log_odds = log((np.sum(targets == 1) + 1) / (np.sum(targets == 0) + 1))
    return fit_logistic(
        logits,
        targets,
        targets != UNLABELLED,
        np.array([1, 1, -base_log_odds]),
        CALIBRATION_PULL,
    )


def _select_informative_features(examples: DataFrame) -> DataFrame:
    """Return the ``hash`` of each feature with a strong positive or negative association with a fault (G-test)."""
    count_cols = [f"n_{fault}_{label}" for fault in FAULTS for label in (0, 1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 2 * SLICE_BYTES):
            features = extract_features(chunk["text"], chunk["attributes"])
            labels = _label_matrix(chunk["labels"]).astype(np.int8)[
                features.pages, features.hashes[features.index] & 1
            ]
            indices_by_label = (
                features.index[labels[:, fault] == label]
                for fault in range(len(FAULTS))
                for label in (0, 1)
            )
            counts = [
                np.bincount(indices, minlength=len(features.hashes)).astype(np.int32)
                for indices in indices_by_label
            ]
            yield pa.record_batch([features.hashes, *counts], ["feature", *count_cols])

    label_counts = examples.groupBy("labels").count().collect()
    counts = examples.mapInArrow(
        count_features,
        ", ".join(["feature long", *(f"{name} int" for name in count_cols)]),
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    scores = []
    for view, fault in np.ndindex(len(VIEWS), len(FAULTS)):
        label_index = view * len(FAULTS) + fault
        totals = [
            1 + sum(n for labels, n in label_counts if labels[label_index] == label)
            for label in (0, 1)
        ]
        statistic = _g_statistic(
            [col(f"n_{FAULTS[fault]}_{label}") for label in (0, 1)], totals
        )
        scores.append(
            when(col("feature").bitwiseAND(1) == view, statistic / log(sum(totals)))
        )
    return counts.filter(greatest(*scores) >= 2).select(col("feature").alias("hash"))


def _g_statistic(counts: list[Column], totals: list[int]) -> Column:
    """Return the G statistic of a feature's label counts against the overall label distribution.

    The result is null if the absolute log odds ratio is below ``MIN_LOG_ODDS_RATIO``.
    """
    priors = [total / sum(totals) for total in totals]
    log_ratios = [
        F.log((n + prior) / (counts[0] + counts[1] + 1) / prior)
        for n, prior in zip(counts, priors, strict=True)
    ]
    statistic = 2 * (counts[0] * log_ratios[0] + counts[1] * log_ratios[1])
    return when(F.abs(log_ratios[1] - log_ratios[0]) >= MIN_LOG_ODDS_RATIO, statistic)


def _label_matrix(labels: pa.ListArray) -> np.ndarray:
    return labels.flatten().to_numpy().reshape(-1, len(VIEWS), len(FAULTS))


def _slots(
    features: SparseFeatures, feature_filter: BlockedBloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document row index and weight slot of each feature that passes the Bloom filter.

    As with feature hashes, the lowest bit of a slot identifies its view.
    """
    is_selected = feature_filter.may_contain(features.hashes)[features.index]
    return features.pages[is_selected], (
        features.hashes[features.index[is_selected]] % N_WEIGHTS
    ).astype(np.int32)
