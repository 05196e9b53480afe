"""SentencePiece encoding with per-token byte offsets into the original text, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from starloom.llm.normaliser import SPACE_MARK, Normaliser, disable_normalisation
from starloom.llm.texts import (
    doc_id,
    list_array,
    sizes_to_offsets,
    split_batches,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.llm.vocabulary import WordCache, broadcast_model

ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
WORD_WITH_SPACES = re.compile(rb" *[^ ]+| +")
DECODE_BATCH_ROWS = 256


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Tokenize each document and return ``doc_id, ids, starts, ends``.

    Piece ``i`` covers bytes ``starts[i]`` to ``ends[i]`` of the text. The ids match those of the
    SentencePiece library, without BOS or EOS ids; an empty text has no ids. Spans are contiguous.
    When one source character produces several pieces, the last gets the character's span and the
    others get empty spans. If ``decode`` is set, an extra ``decoded`` column holds the text decoded
    from the ids.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in split_batches(batches):
            encoder = encoder or PieceEncoder(model_broadcast.value)
            ids, byte_offsets = zip(
                *encoder.encode(to_utf8_bytes(chunk["text"])), strict=True
            )
            list_offsets = sizes_to_offsets([len(token_ids) for token_ids in ids])
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": list_array(np.concatenate(ids), list_offsets),
                "starts": list_array(
                    np.concatenate([offsets[:-1] for offsets in byte_offsets]),
                    list_offsets,
                ),
                "ends": list_array(
                    np.concatenate([offsets[1:] for offsets in byte_offsets]),
                    list_offsets,
                ),
            }
            if decode:
                columns["decoded"] = _decode_ids(encoder.processor, columns["ids"])
            yield pa.record_batch(columns)

    schema = f"{ENCODED_SCHEMA}, decoded string" if decode else ENCODED_SCHEMA
    return docs.select(doc_id(), sanitized_text()).mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``, skipping null ids and treating a null array as empty."""
    model_broadcast = broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                chunk = batch.slice(start, DECODE_BATCH_ROWS)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": _decode_ids(processor, chunk["ids"]),
                    }
                )

    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>")
    return encoded_df.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PieceEncoder:
    """Normalises text, segments it with SentencePiece, and maps the pieces back to source byte offsets."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=disable_normalisation(model_proto)
        )
        self._normaliser = Normaliser.of(model_proto)
        self._unknown = self.processor.unk_id()
        piece_ids = list(range(self.processor.get_piece_size()))
        pieces = [piece.encode() for piece in self.processor.id_to_piece(piece_ids)]
        self._sizes = np.where(
            self.processor.is_byte(piece_ids), 1, [len(piece) for piece in pieces]
        )
        has_multiword_pieces = any(
            b" " in piece.replace(SPACE_MARK, b" ").lstrip(b" ") for piece in pieces
        )
        self._cache = (
            WordCache(self._segment)
            if self._normaliser.is_bpe and not has_multiword_pieces
            else None
        )

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and the ``len(ids) + 1`` source byte offsets of the token boundaries."""
        normalised, alignments = zip(
            *map(self._normaliser.normalise, texts), strict=True
        )
        spaced_texts = [text.replace(SPACE_MARK, b" ") for text in normalised]
        if self._cache:
            segmented = self._cache.encode(
                [WORD_WITH_SPACES.findall(text) for text in spaced_texts]
            )
        else:
            segmented = self._segment(spaced_texts)
        for packed_ids, alignment in zip(segmented, alignments, strict=True):
            ids = np.frombuffer(packed_ids, np.int32)
            sizes = self._sizes[np.maximum(ids, 0)]
            if (is_unknown := ids < 0).any():
                ids, sizes = np.where(is_unknown, self._unknown, ids), np.where(
                    is_unknown, -ids, sizes
                )
            yield ids, alignment[sizes_to_offsets(sizes)]

    def _segment(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids packed as bytes.

        An unknown piece is stored as its negated byte length, which cannot be derived from its id.
        """
        segmented = []
        for text, ids in zip(
            texts, self._segmenter.encode(texts, num_threads=1), strict=True
        ):
            if self._unknown in ids:
                pieces = zip(
                    ids,
                    self._segmenter.encode(text.decode(), out_type=str),
                    strict=True,
                )
                ids = [
                    -len(piece.encode()) if piece_id == self._unknown else piece_id
                    for piece_id, piece in pieces
                ]
            segmented.append(array("i", ids).tobytes())
        return segmented


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    texts = [
        processor.decode(token_ids.values.to_numpy().tolist()) for token_ids in ids
    ]
    return pa.array([text or "" for text in texts], pa.string())
