"""Train a distributed n-gram language model on a corpus and score it, without collecting the model.

The corpus is split into blocks. Each block requests the global counts of its distinct n-grams (see
``totals``), builds the part of the backoff automaton reachable from its own texts, and traverses it.
No task holds more than one block or bucket. N-grams are identified by 64-bit hashes.

Smoothing also needs the number of distinct continuations of each history. The highest-order n-grams
are therefore counted first, and each is credited to exactly one block, which counts it towards its
history in the next exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, zeroifnull

from starloom.llm.automaton import BackoffAutomaton, Ngrams
from starloom.llm.texts import (
    TokenizedTexts,
    doc_id,
    ngram_hashes,
    hash_values,
    factorize_hashes,
    sizes_to_offsets,
    split_batches,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.llm.totals import (
    REQUEST_SCHEMA,
    AggregationNetwork,
    compact,
    decompress_matrix,
    read_responses,
)
from starloom.runtime import keeps_only_result, materialize, get_shuffle_partitions

BLOCK_BYTES = 4 << 20
TOKENS_PER_BUCKET = 1_500_000
# Begin-of-text and end-of-text markers. They contain whitespace, so they cannot collide with a word.
BEGIN, END = b"<text begin>", b"<text end>"

BLOCK_SCHEMA = """block long, doc_ids array<long>, trains array<boolean>, sizes array<long>, vocabulary binary,
    codes binary, n_tokens long, train_tokens long, train_texts long"""
SCORE_SCHEMA = """doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@keeps_only_result
def score_texts(
    docs: DataFrame, learn_from: Column | None = None, order: int = 3
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true (all rows by default) and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end marker appended, so an empty
    text has one token. Duplicate rows are counted each time. The result has ``doc_id,
    in_training, n_tokens, n_known, train_tokens`` and two log10 probabilities of the text:
    ``base_score`` from an add-one unigram model, in which all unseen words share one count, and ``score``
    from the n-gram model, which backs off to those unigrams. Both are 0 if there is no training data.
    """
    if order < 1:
        raise ValueError("The order of an n-gram model is at least 1")
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = docs.select(doc_id(), sanitized_text(), is_training.alias("trains"))
    blocks = materialize(texts.mapInArrow(_to_blocks, BLOCK_SCHEMA))
    totals = blocks.agg(
        *(
            zeroifnull(F.sum(name))
            for name in ("n_tokens", "train_tokens", "train_texts")
        )
    )
    n_tokens, train_tokens, train_texts = totals.first()
    network = AggregationNetwork.of(
        max(get_shuffle_partitions(docs.sparkSession), n_tokens // TOKENS_PER_BUCKET)
    )

    def cogroup_with_blocks(
        answers: DataFrame,
        func: Callable[[_TokenBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda block_row, block_answers: func(
                next(_TokenBlock.read(block_row)), block_answers
            ),
            schema,
        )

    answers = {
        order: materialize(
            network.answer(
                blocks.mapInArrow(
                    partial(_request_top_order_counts, network, order), REQUEST_SCHEMA
                )
            )
        )
    }
    for n in range(order - 1, 0, -1):
        answers[n] = materialize(
            network.answer(
                cogroup_with_blocks(
                    answers[n + 1],
                    partial(_request_history_counts, network, n),
                    REQUEST_SCHEMA,
                )
            )
        )
    n_types = answers[1].agg(zeroifnull(F.sum("n_credited"))).first()[0] - (
        train_texts > 0
    )
    totals = reduce(
        DataFrame.union, (df.withColumn("n", lit(n)) for n, df in answers.items())
    )
    return cogroup_with_blocks(
        totals, partial(_scores, order, train_tokens, n_types), SCORE_SCHEMA
    )


@dataclass(frozen=True)
class _TokenBlock:
    """A block of consecutive texts, each encoded as the token IDs of its begin marker, words and end marker.

    The IDs in ``codes`` index into ``vocabulary``, which holds the hashes of the block's tokens.
    """

    number: int
    doc_ids: pa.Array
    trains: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table) -> Iterator[_TokenBlock]:
        for i in range(len(rows)):
            yield cls(
                rows["block"][i].as_py(),
                rows["doc_ids"][i].values,
                rows["trains"][i].values.to_numpy(zero_copy_only=False),
                rows["sizes"][i].values.to_numpy(),
                np.frombuffer(rows["vocabulary"][i].as_py(), np.uint64),
                decompress_matrix(rows["codes"][i].as_py())[0],
            )

    def ngrams(self, n: int) -> _BlockNgrams:
        position_in_text = np.arange(len(self.codes)) - np.repeat(
            sizes_to_offsets(self.sizes)[:-1], self.sizes
        )
        end_positions = np.flatnonzero(position_in_text >= n - 1)
        keys, first_indices, ngram_ids = factorize_hashes(
            ngram_hashes(self.vocabulary[self.codes], n)[end_positions - (n - 1)]
        )
        ending_at = np.full(len(self.codes), -1)
        ending_at[end_positions] = ngram_ids
        return _BlockNgrams(keys, end_positions[first_indices], ending_at)

    def counts(self, ngrams: _BlockNgrams) -> np.ndarray:
        """Count the occurrences of each n-gram in the block's training texts."""
        return np.bincount(
            ngrams.ending_at[np.repeat(self.trains, self.sizes)] + 1,
            minlength=len(ngrams.keys) + 1,
        )[1:]


class _BlockNgrams(NamedTuple):
    """A block's sorted distinct n-gram hashes, one end position for each, and the n-gram ID ending at each position (or -1)."""

    keys: np.ndarray
    examples: np.ndarray
    ending_at: np.ndarray


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, chunk in enumerate(
        split_batches(batches, BLOCK_BYTES), TaskContext.get().partitionId() << 32
    ):
        tokenized = TokenizedTexts.of(to_utf8_bytes(chunk["text"]))
        sizes = np.diff(tokenized.bounds) + 2
        codes = np.ones(sizes.sum(), np.int32)
        codes[sizes_to_offsets(sizes)[:-1]] = 0
        codes[np.arange(len(tokenized.codes)) + 2 * tokenized.owners() + 1] = (
            tokenized.codes + 2
        )
        is_training = chunk["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "trains": [is_training],
                "sizes": [sizes],
                "vocabulary": [
                    hash_values([BEGIN, END, *tokenized.vocabulary]).tobytes()
                ],
                "codes": [compact(codes[None])],
                "n_tokens": [len(codes)],
                "train_tokens": [int((sizes - 1)[is_training].sum())],
                "train_texts": [int(is_training.sum())],
            }
        )


def _request_top_order_counts(
    network: AggregationNetwork, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in _TokenBlock.read(batch)):
        ngrams = block.ngrams(n)
        yield from network.ask(
            block.number, ngrams.keys, block.counts(ngrams)[None]
        ).to_batches()


def _request_history_counts(
    network: AggregationNetwork, n: int, block: _TokenBlock, longer_answers: pa.Table
) -> pa.Table:
    """Request global n-gram and continuation counts, contributing only the continuations credited to this block."""
    ngrams = block.ngrams(n)
    longer_ngrams = block.ngrams(n + 1)
    credited_positions = longer_ngrams.examples[
        np.flatnonzero(read_responses(longer_answers, 1)[0])
    ]
    n_continuations = np.bincount(
        ngrams.ending_at[credited_positions - 1], minlength=len(ngrams.keys)
    )
    return network.ask(
        block.number, ngrams.keys, np.stack([block.counts(ngrams), n_continuations])
    )


def _scores(
    order: int, train_tokens: int, n_types: int, block: _TokenBlock, answers: pa.Table
) -> pa.Table:
    levels = []
    word_ids = None
    lower_order_ids = np.zeros(len(block.codes), np.int64)
    for n in range(1, order + 1):
        _, counts, n_continuations = read_responses(
            answers.filter(pc.equal(answers["n"], n)), 3
        )
        _, end_positions, ending_at = block.ngrams(n)
        word_ids = ending_at if word_ids is None else word_ids
        levels.append(
            Ngrams(
                counts,
                n_continuations,
                word_ids[end_positions],
                lower_order_ids[end_positions - 1],
                lower_order_ids[end_positions],
            )
        )
        lower_order_ids = ending_at
    word_counts = levels[0].counts
    unigram_probs = (word_counts + 1) / (train_tokens + n_types + 1)
    log_probs = BackoffAutomaton(levels, unigram_probs).traverse(word_ids)
    text_offsets = sizes_to_offsets(block.sizes)[:-1]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[text_offsets] = 0
        return np.add.reduceat(values, text_offsets)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_training": block.trains,
            "n_tokens": block.sizes - 1,
            "n_known": sum_per_text((word_counts > 0).astype(np.int64)[word_ids]),
            "train_tokens": np.full(len(text_offsets), train_tokens),
            "base_score": sum_per_text(np.log10(unigram_probs)[word_ids]),
            "score": sum_per_text(log_probs),
        }
    )
