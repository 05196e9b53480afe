from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import language_model, totals
from starloom.llm.language_model import score_texts
from starloom.llm.queries import language_model_scores, read
from starloom.llm.totals import AggregationNetwork
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

BEGIN, END = "begin", "end"


class ReferenceModel:
    """Reference n-gram model that computes Witten-Bell smoothing recursively from raw counts, without an automaton."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.counts.update(zip(*(tokens[i:] for i in range(n)), strict=False))
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        ]
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.n_tokens = sum(unigram_counts)
        self.n_types = len(unigram_counts)

    @staticmethod
    def tokens(text):
        return (BEGIN, *(text or "").encode().lower().split(), END)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + self.n_types + 1)
        context_count = self.counts[ngram[:-1]]
        n_followers = self.followers[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        return (
            (self.counts[ngram] + n_followers * backoff_prob)
            / (context_count + n_followers)
            if context_count
            else backoff_prob
        )

    def row(self, text):
        tokens = self.tokens(text)
        base_score = sum(log10(self.probability((token,))) for token in tokens[1:])
        score = sum(
            log10(self.probability(tokens[max(0, i - self.order) : i]))
            for i in range(2, len(tokens) + 1)
        )
        return (
            len(tokens) - 1,
            sum((token,) in self.counts for token in tokens[1:]),
            self.n_tokens,
            base_score,
            score,
        )


def assert_scores(scored_rows, input_rows, model):
    actual = sorted(
        (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
        for r in scored_rows
    )
    expected = sorted((i or 0, *model.row(text)) for i, text in input_rows)
    assert actual == [pytest.approx(row, rel=1e-9, abs=1e-9) for row in expected]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_matches_reference_backoff_model(spark, order):
    rows = [row for row in make_edge_case_rows() if order == 2 or row[0] != 9]
    rows += [
        (20 + i, apply_random_edits(generate_text(1, 300), 40, i)) for i in range(12)
    ]
    scored_df = score_texts(
        documents(spark, rows), learn_from=col("doc_id") % 3 != 0, order=order
    )
    assert_scores(
        scored_df.collect(),
        rows,
        ReferenceModel([text for i, text in rows if i and i % 3], order),
    )


@pytest.mark.parametrize("max_fan", [2, 256])
def test_scores_are_independent_of_block_size_and_fanout(spark, monkeypatch, max_fan):
    monkeypatch.setattr(totals, "MAX_FAN", max_fan)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "TOKENS_PER_BUCKET", 250)
    rows = [
        (i, apply_random_edits(generate_text(1, 60), 15, i)) for i in range(1, 31)
    ] + [(31, "x" * 600), (32, None)]
    scored_df = score_texts(documents(spark, rows), learn_from=col("doc_id") % 3 != 0)
    assert_scores(
        scored_df.collect(),
        rows,
        ReferenceModel([text for i, text in rows if i % 3], 3),
    )


@pytest.mark.parametrize("n_buckets", [100, 100_000, 10_000_000])
def test_request_rows_per_block_are_bounded_for_any_bucket_count(n_buckets):
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    )
    network = AggregationNetwork.of(n_buckets)
    requests = network.ask(7, keys, np.ones((1, len(keys)), np.int64))
    assert network.fan**network.n_hops >= n_buckets
    assert len(requests) <= totals.MAX_FAN and requests.nbytes < 8 * len(keys)


def test_next_word_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "a b b", ""], 3)
    for history in [(BEGIN,), (b"a", b"b"), (b"c", b"c")]:
        total = sum(
            model.probability((*history, word))
            for word in (b"a", b"b", b"c", END, b"unseen")
        )
        assert total == pytest.approx(1)


def test_empty_training_set(spark):
    (row,) = score_texts(
        documents(spark, [(1, "a b")]), learn_from=lit(False)
    ).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0)
    assert score_texts(documents(spark, [])).collect() == []


def test_model_beats_unigram_baseline_on_held_out_texts(spark, small_dir):
    rows = read(spark, small_dir).select("doc_id", "text").collect()
    held_out_ids = {i for i, _ in rows if crc32(str(i).encode()) % 7 == 2}
    scored_rows = language_model_scores(spark, small_dir).collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert_scores(
        scored_rows,
        rows,
        ReferenceModel([text for i, text in rows if i not in held_out_ids], 3),
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
