"""Exact SentencePiece token counts for every prefix of a text, and token budget operations built on them.

Truncating a text can change the merges at its end, so the tokens of a prefix are not a prefix of the
text's tokens. However, a token sequence is a valid BPE encoding if and only if every adjacent pair is
(van Antwerpen and Neubeck, 2024). Each prefix therefore ends in the unique piece that is compatible with
the last piece of the preceding prefix, and its count is that prefix's count plus the piece's own. All
counts are computed in one pass. Once they are stored, truncation and budgets are plain column expressions.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nullifzero,
    octet_length,
    reverse,
    transform,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from starloom.llm.normaliser import SPACE_MARK, Normaliser
from starloom.llm.pieces import WORD_WITH_SPACES
from starloom.llm.texts import (
    doc_id,
    list_array,
    sizes_to_offsets,
    split_ranges_by_bytes,
    split_batches,
    unique_column_name,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.llm.vocabulary import WordCache, broadcast_model

MAX_CACHED_PAIRS = 1 << 18


def count_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, prefix_tokens``, with the token count of the first ``i`` characters at index ``i``.

    Counts match the SentencePiece library, excluding BOS and EOS tokens. A null or empty text yields
    ``[0]``, long texts are never truncated, and each input row produces one output row. No shuffle is needed.
    """
    model = broadcast_model(docs.sparkSession, model_path)
    _require_plain_bpe(model.value)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in split_batches(batches):
            counter = counter or PrefixTokenCounter(model.value)
            yield batch.drop_columns("text").append_column(
                "prefix_tokens", counter.tables(batch["text"])
            )

    texts_df = docs.select(doc_id(), sanitized_text()).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return texts_df.mapInArrow(
        count_partition, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters, capped at and defaulting to the whole text."""
    last_index = F.size(prefix_counts) - 1
    return get(
        prefix_counts,
        last_index if n_chars is None else greatest(least(n_chars, last_index), lit(0)),
    ).cast("long")


def chars_within_budget(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, or 0 for a negative or null budget.

    Counts can decrease as a word is completed, so the result may lie past the first prefix that exceeds the budget.
    """
    position_from_end = array_position(
        reverse(transform(prefix_counts, lambda count: count <= max_tokens)), True
    )
    return zeroifnull(F.size(prefix_counts) - nullifzero(position_from_end)).cast("int")


def compare_budgets(counts_df: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """Summarise the effect of truncating to each of ``budgets``, using only the output of :func:`count_prefix_tokens`.

    Returns ``max_tokens, n_documents, n_cut, n_tokens, tokens_kept, n_chars, chars_kept``, with one row per
    distinct budget, or no rows for empty input. Input rows are not deduplicated, and other columns are ignored.
    """
    prefix_counts = col("prefix_tokens")
    budget = explode(lit(sorted(set(budgets))).cast("array<int>"))
    exploded_df = counts_df.select(prefix_counts, budget.alias("max_tokens"))
    within_budget = tokens_in_prefix(prefix_counts) <= col("max_tokens")
    n_chars = F.size(prefix_counts) - 1
    exploded_df = exploded_df.withColumn(
        "kept",
        when(within_budget, n_chars).otherwise(
            chars_within_budget(prefix_counts, col("max_tokens"))
        ),
    )
    return exploded_df.groupBy("max_tokens").agg(
        F.count("*").alias("n_documents"),
        count_if(col("kept") < n_chars).alias("n_cut"),
        F.sum(tokens_in_prefix(prefix_counts)).alias("n_tokens"),
        F.sum(tokens_in_prefix(prefix_counts, col("kept"))).alias("tokens_kept"),
        F.sum(n_chars).alias("n_chars"),
        F.sum("kept").alias("chars_kept"),
    )


def truncate_to_budget(docs: DataFrame, model_path: str, max_tokens: int) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``max_tokens`` tokens. Null texts stay null."""
    model = broadcast_model(docs.sparkSession, model_path)
    _require_plain_bpe(model.value)

    @arrow_udf("array<int>")
    def count_prefixes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixTokenCounter(model.value)
        return (
            counter.tables(texts[start:stop])
            for texts in batches
            for start, stop in split_ranges_by_bytes(texts)
        )

    counts_col = unique_column_name(docs, "prefix_tokens")
    truncated_text = when(
        isnotnull("text"),
        F.left(sanitized_text(), chars_within_budget(col(counts_col), lit(max_tokens))),
    )
    return (
        docs.withColumn(counts_col, count_prefixes_udf(sanitized_text()))
        .withColumn("text", truncated_text)
        .drop(counts_col)
    )


class PrefixTokenCounter:
    """Computes prefix token counts. Pieces never span words, so count deltas are cached per distinct word."""

    def __init__(self, model: bytes) -> None:
        self._scores = _get_merge_scores(model)
        self._beginnings = {
            piece[:size] for piece in self._scores for size in range(2, len(piece) + 1)
        }
        self._words = WordCache(self._steps)
        self._endings = lru_cache(None)(self._find_endings)
        self._history = lru_cache(None)(self._replay)
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix counts. The slot of SentencePiece's leading space is used for the empty prefix."""
        words = [
            WORD_WITH_SPACES.findall(b" " + text.replace(SPACE_MARK, b" "))
            for text in to_utf8_bytes(texts)
        ]
        counts_per_text = [
            np.frombuffer(deltas, np.int16).cumsum(dtype=np.int32)
            for deltas in self._words.encode(words)
        ]
        counts = np.concatenate(counts_per_text)
        offsets = sizes_to_offsets(
            [len(text_counts) for text_counts in counts_per_text]
        )
        counts[offsets[:-1]] = 0
        return list_array(counts, offsets)

    def _steps(self, words: list[bytes]) -> list[bytes]:
        """Return each word's count delta per character. Words are processed in sorted order to reuse common prefixes."""
        scores = self._scores
        piece_prefixes = self._beginnings
        find_suffix_pieces = self._endings
        is_valid_pair = self._may_follow
        # State per prefix: token count, last piece, and the longest suffix that is a prefix of some piece.
        states = [(0, "", "")]
        deltas = array("h")
        common_prefix = ""
        deltas_by_word = {}
        for word_bytes in sorted(words):
            word = word_bytes.decode()
            while not word.startswith(common_prefix):
                common_prefix = common_prefix[: min(len(common_prefix) - 1, 32)]
            del states[len(common_prefix) + 1 :], deltas[len(common_prefix) :]
            count, _, suffix = states[-1]
            for character in word[len(common_prefix) :]:
                suffix += character
                while suffix not in piece_prefixes and suffix != character:
                    suffix = suffix[1:]
                for piece in find_suffix_pieces(suffix):
                    prev_count, prev_piece, _ = states[-len(piece)]
                    if not prev_piece or is_valid_pair(prev_piece, piece):
                        delta = prev_count + 1 - count
                        break
                else:
                    piece = character
                    delta = 1 if character in scores else len(character.encode())
                count += delta
                states.append((count, piece, suffix))
                deltas.append(delta)
            common_prefix, deltas_by_word[word_bytes] = word, deltas.tobytes()
        return [deltas_by_word[word] for word in words]

    def _find_endings(self, suffix: str) -> tuple[str, ...]:
        """Return the multi-character pieces that ``suffix`` ends with and that BPE can produce, longest first."""
        candidates = (suffix[start:] for start in range(len(suffix) - 1))
        return tuple(
            piece
            for piece in candidates
            if piece in self._scores and self._history(piece)[-1][0] == piece
        )

    def _replay(self, piece: str) -> list[tuple[str, str, float]]:
        """Replay the BPE merges of ``piece``, returning the first symbol, last symbol and next merge score per step."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:], strict=False)
            ]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. The leftmost merge wins ties."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, left_end, left_score), (right_start, _, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(left_end + right_start, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_start, _, right_score = next(right_history)
            elif left_score > -inf:
                _, left_end, left_score = next(left_history)
            else:
                return True


def _get_merge_scores(model: bytes) -> dict[str, float]:
    """Map each non-special piece, with space markers replaced by spaces, to its score. Higher scores merge first."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.get_piece_size()))
    is_special = np.any(
        [processor.is_control(ids), processor.is_unknown(ids), processor.is_byte(ids)],
        axis=0,
    )
    ids = np.flatnonzero(~is_special).tolist()
    pieces = (
        piece.replace(SPACE_MARK.decode(), " ") for piece in processor.id_to_piece(ids)
    )
    return dict(zip(pieces, processor.get_score(ids), strict=True))


def _require_plain_bpe(model: bytes) -> None:
    """Raise ``ValueError`` unless the model is BPE, preserves prefixes in preprocessing and encodes every character."""
    normaliser = Normaliser.of(model)
    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.get_piece_size()))
    requirements = {
        "BPE": normaliser.is_bpe and not any(processor.is_unused(ids)),
        "byte fallback": any(processor.is_byte(ids)),
        "no normalisation": normaliser.rules.is_empty
        and not normaliser.remove_extra_spaces,
        "no user-defined symbols": normaliser.protected is None,
        "a leading space": normaliser.add_dummy_space
        and not normaliser.space_as_suffix,
        "no pieces across words": not any(
            " " in piece.lstrip(" ") for piece in _get_merge_scores(model)
        ),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"Prefix counts need a model with {' and '.join(unmet)}")
