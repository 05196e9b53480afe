import string
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from starloom.llm import quality
from starloom.llm.logistic import SparseBinaryMatrix, fit_logistic, sigmoid
from starloom.llm.quality import (
    CoTrainingConfig,
    co_train,
    filter_by_quality,
    score_quality,
)
from starloom.llm.queries import read
from starloom.llm.texts import GOLDEN
from starloom.llm.views import CONTENT, METADATA, extract_features
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return co_train(
        read(spark, medium_dir),
        read(spark, medium_dir, "labels").filter("doc_id % 4 != 0"),
    )


def test_accuracy_on_held_out_labels(spark, medium_dir, model):
    held_out_df = (
        read(spark, medium_dir, "labels")
        .filter("doc_id % 4 = 0")
        .withColumnRenamed("quality", "good")
    )
    rows = (
        score_quality(read(spark, medium_dir), model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert np.mean([(row.quality > 0.5) == row.good for row in rows]) > 0.97
    assert np.mean([(row.toxicity > 0.5) == row.toxic for row in rows]) > 0.93
    assert np.mean([row.keep for row in rows if row.good and not row.toxic]) > 0.97
    assert np.mean([(row.quality - row.good) ** 2 for row in rows]) < 0.02


def test_content_view_learns_from_metadata_pseudo_labels(spark):
    """In training, only unlabelled documents from the low-quality source contain the second marker.

    The test document has that marker but comes from an unseen source.
    """

    def make_row(i):
        is_low_quality, is_labelled = i % 2, i < 300
        marker = "" if not is_low_quality else "jackpot" if is_labelled else "lottery"
        return (
            i,
            f"{generate_text(i, 30)} {marker} {generate_text(-i, 1)}",
            "farm" if is_low_quality else f"site{i % 3}",
        )

    docs = spark.createDataFrame(
        map(make_row, range(900)), "doc_id long, text string, source string"
    )
    labels = spark.createDataFrame(
        [(i, 1 - i % 2, None) for i in range(300)], LABEL_SCHEMA
    )
    test_df = spark.createDataFrame(
        [(0, f"{generate_text('probe', 30)} lottery end", "elsewhere")], docs.schema
    )
    baseline, co_trained = (
        score_quality(
            test_df, co_train(docs, labels, CoTrainingConfig(rounds=n))
        ).first()
        for n in (0, 1)
    )
    assert baseline.content_quality > 0.5 > co_trained.content_quality


def reference_features(text):
    """Return content feature hashes computed word by word, plus the text's metadata features with no attributes."""
    content_features = set()
    for word in text.encode().split():
        normalized = word.lower().strip(string.punctuation.encode())
        for index, form in enumerate(
            [normalized, normalized[:4], normalized[:6], word[-2:]]
        ):
            content_features.add(
                ((xxh3_64_intdigest(form) + index * int(GOLDEN)) * 2 + 2**63) % 2**64
                - 2**63
            )
    extracted_features = extract_features(
        pa.array([text]), pa.array([[]], pa.list_(pa.int64()))
    ).hashes.tolist()
    return content_features | {
        feature for feature in extracted_features if feature & 1 == METADATA
    }


def test_scores_match_per_document_weight_sums(spark, medium_dir, model):
    docs = read(spark, medium_dir).select("doc_id", "text").filter("doc_id % 10 = 0")
    column_by_slot = {slot: column for column, slot in enumerate(model.slots.tolist())}
    for row in score_quality(docs, model).join(docs, "doc_id").collect():
        features = np.array(sorted(reference_features(row.text)))
        slots = (
            features[model.telling.may_contain(features)] % quality.N_WEIGHTS
        ).tolist()
        view_logits = sum(
            (
                model.weights[..., column_by_slot[slot]]
                for slot in slots
                if slot in column_by_slot
            ),
            model.intercepts,
        )
        low_quality_prob, toxic_prob = sigmoid(
            (view_logits.T * model.mixtures[:, :2]).sum(axis=1) + model.mixtures[:, 2]
        )
        expected = (
            1 - low_quality_prob,
            toxic_prob,
            1 - sigmoid(view_logits[CONTENT, 0]),
        )
        assert (row.quality, row.toxicity, row.content_quality) == pytest.approx(
            expected, abs=1e-9
        )


def test_selects_all_informative_features_regardless_of_count(spark):
    texts = [
        f"{generate_text(i, 20)} {generate_text('bad', 15_000 if i < 12 else 3 * (i % 5))}"
        for i in range(48)
    ]
    rows = [(text, [], [int(i < 12), -1] * 2) for i, text in enumerate(texts)]
    examples = spark.createDataFrame(
        rows, "text string, attributes array<long>, labels array<int>"
    )
    feature_sets = [reference_features(text) for text in texts]
    priors = (37 / 50, 13 / 50)
    expected = set()
    for feature in set().union(*feature_sets):
        counts = [
            sum(feature in features for features in class_sets)
            for class_sets in (feature_sets[12:], feature_sets[:12])
        ]
        log_ratios = [
            log((n + prior) / (sum(counts) + 1) / prior)
            for n, prior in zip(counts, priors, strict=True)
        ]
        if abs(log_ratios[1] - log_ratios[0]) >= quality.MIN_LOG_ODDS_RATIO and np.dot(
            counts, log_ratios
        ) >= log(50):
            expected.add(feature)
    assert {
        row.hash for row in quality._select_informative_features(examples).collect()
    } == expected
    assert len(expected) > 30_000


def test_logistic_fit_approximates_newtons_method():
    rng = np.random.default_rng(0)
    inputs = np.column_stack([rng.random((400, 12)) < 0.3, np.ones(400)])
    targets = rng.random(400) < sigmoid(inputs @ rng.normal(size=13))
    train_mask = np.arange(400) % 5 > 0
    newton_weights = np.zeros(13)
    for _ in range(20):
        p = sigmoid(inputs @ newton_weights)
        hessian = inputs.T * (train_mask * p * (1 - p)) @ inputs + 0.1 * np.eye(13)
        newton_weights -= np.linalg.solve(
            hessian, inputs.T @ (train_mask * (p - targets)) + 0.1 * newton_weights
        )
    sparse_inputs = SparseBinaryMatrix(*np.nonzero(inputs[:, :-1]), (400, 12))
    assert fit_logistic(
        sparse_inputs, targets, train_mask, np.zeros(13), 0.1
    ) == pytest.approx(newton_weights, abs=0.01)


def test_deduplicates_labels_keeping_the_worst(spark):
    docs = documents(
        spark,
        [(i, f"{generate_text(i, 20)} {'jackpot' * (i % 2)}") for i in range(100)],
    )
    unique_labels = [(i, 1 - i % 2, 0) for i in range(100)]
    conflicting_labels = unique_labels * 2 + [(i, 1, None) for i in range(100)]
    label_dfs = (
        spark.createDataFrame(rows, LABEL_SCHEMA)
        for rows in (unique_labels, conflicting_labels)
    )
    expected, actual = (
        co_train(docs, labels, CoTrainingConfig(rounds=0)) for labels in label_dfs
    )
    assert expected.weights.size and np.array_equal(expected.weights, actual.weights)


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, model):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "source", lit(None).cast("string")
    )
    scored_rows = score_quality(docs, model).collect()
    assert sort_rows((row.doc_id,) for row in scored_rows) == sort_rows(
        (i,) for i, _ in make_edge_case_rows()
    )
    assert all(0 <= row.quality <= 1 and 0 <= row.toxicity <= 1 for row in scored_rows)
    assert {
        (row.quality, row.keep) for row in scored_rows if row.doc_id in (1, 2, 3)
    } == {(0.0, False)}
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "source"]
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        (row.doc_id,) for row in scored_rows if row.keep
    )


def test_keeps_all_non_blank_texts_without_usable_labels(spark):
    docs = documents(spark, make_edge_case_rows()[:-1])
    labels = spark.createDataFrame(
        [(None, 0, 1), (4, None, None), (12345, 0, 1)], LABEL_SCHEMA
    )
    untrained_model = co_train(docs, labels, CoTrainingConfig(rounds=1))
    assert {
        row.doc_id
        for row in score_quality(docs, untrained_model).collect()
        if not row.keep
    } == {1, 2, 3}
    assert score_quality(documents(spark, []), untrained_model).collect() == []
