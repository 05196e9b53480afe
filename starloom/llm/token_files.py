"""Read and write a corpus as binary files of Simple-8b encoded token ids, in ascending ``doc_id`` order.

Each task writes one uniquely named file of self-contained frames. The Parquet table ``index``
then lists only the frames of successful tasks, so orphaned files from lost executors are never
read. A frame holds whole documents and has the following little-endian layout::

    header          magic "S8B1", CRC-32 of the rest, then uint64 counts of documents,
                    leading documents with a null id, token ids, words and escapes
    doc_ids         int64 per document
    doc_ends        int64 per document: its end offset in the frame's token ids
    words           uint64
    word_offsets    uint32 per block, plus the end offset
    escape_offsets  uint32 per block, plus the end offset
    escapes         uint32

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, compress, pairwise, product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64
from tokenizers import Tokenizer

from starloom.llm import simple8b
from starloom.llm.texts import (
    SLICE_BYTES,
    doc_id,
    list_array,
    sizes_to_offsets,
    split_batches,
    to_utf8_bytes,
    sanitized_text,
)
from starloom.llm.vocabulary import broadcast_model
from starloom.llm.word_table import WordTable
from starloom.operators.ranking import with_preceding_aggregates
from starloom.runtime import keeps_only_result, materialize, get_shuffle_partitions

MAGIC = b"S8B1"
PREFIX, COUNTS = "<4sI", "<5Q"
FRAME_SCHEMA = "part long, offset long, file string, n_bytes long, first_doc_id long, n_docs long, n_ids long"
TEXT_BYTES_PER_FILE = 128 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# ASCII punctuation excluding the apostrophe and brackets, and the Latin-1 letters (matched as UTF-8).
TRAILING_PUNCTUATION = b'!"#$%&*+,-./:;=?@^`|~'
LETTERS = [*ascii_letters, *filter(str.isalpha, map(chr, range(0xC0, 0x100)))]
STEM_PATTERN = r"^(?:[A-Za-z]|\xc3[^\x97\xb7])+$"
PLAIN_TEXT_PATTERN = re.compile(
    rb"[A-Za-z\x80-\xff%s]+" % re.escape(TRAILING_PUNCTUATION)
)
SPACE, LETTER, MARK, OTHER = range(4)
BYTE_KINDS = bytes(
    (
        SPACE
        if byte.isspace()
        else (
            LETTER
            if byte.isalpha()
            else MARK if byte in TRAILING_PUNCTUATION else OTHER
        )
    )
    for byte in (bytes([code]) for code in range(256))
)

Encoder = Callable[[list[bytes]], list[bytes]]


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents and their packed token ids."""

    doc_ids: pa.Array
    doc_ends: np.ndarray
    packed: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        packed = self.packed
        counts = (
            len(self.doc_ids),
            self.doc_ids.null_count,
            packed.n_ids,
            len(packed.words),
        )
        int64_fields = (
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ends,
            packed.words.view(np.int64),
        )
        uint32_fields = packed.word_offsets, packed.escape_offsets, packed.escapes
        body = (
            struct.pack(COUNTS, *counts, len(packed.escapes))
            + np.concatenate(int64_fields).astype("<i8").tobytes()
            + np.concatenate(uint32_fields).astype("<u4").tobytes()
        )
        return struct.pack(PREFIX, MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Frame:
        body = memoryview(data)[struct.calcsize(PREFIX) :]
        if not data.startswith(struct.pack(PREFIX, MAGIC, zlib.crc32(body))):
            raise ValueError("A frame of a token file is damaged")
        n_docs, n_null_doc_ids, n_ids, n_words, _ = struct.unpack_from(COUNTS, body)
        n_offsets = -(-n_ids // simple8b.BLOCK_SIZE) + 1
        int64_fields = np.frombuffer(
            body, "<i8", 2 * n_docs + n_words, struct.calcsize(COUNTS)
        )
        uint32_fields = np.frombuffer(
            body, "<u4", offset=struct.calcsize(COUNTS) + int64_fields.nbytes
        )
        doc_ids, doc_ends, words = np.split(int64_fields, [n_docs, 2 * n_docs])
        word_offsets, escape_offsets, escapes = np.split(
            uint32_fields, [n_offsets, 2 * n_offsets]
        )
        packed = simple8b.PackedIds(
            n_ids, words.view("<u8"), escapes, word_offsets, escape_offsets
        )
        return cls(
            pa.array(doc_ids, mask=np.arange(n_docs) < n_null_doc_ids), doc_ends, packed
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text with a ``tokenizers`` JSON file, append ``end_id`` and write the token ids.

    No special tokens are added, and the tokenizer's truncation and padding are disabled. An empty text
    produces only ``end_id``. Documents with a null id sort first, and ties on id are broken by text
    hash. ``folder`` must not already contain an index.
    """
    spark = docs.sparkSession
    model = broadcast_model(spark, tokenizer_path)
    texts_df = docs.select(doc_id(), sanitized_text())
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_files = max(
        spark.sparkContext.defaultParallelism, total_bytes // TEXT_BYTES_PER_FILE
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        encode = _build_encoder(model.value)
        end_marker = struct.pack("<I", end_id)
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
        file_system, root = _resolve_file_system(folder)
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None
        ) as file:
            for chunk in chain([first_chunk], chunks):
                encoded = encode(to_utf8_bytes(chunk["text"]))
                ids = np.frombuffer(end_marker.join([*encoded, b""]), "<u4")
                doc_ends = np.cumsum(
                    [len(doc_bytes) // len(end_marker) + 1 for doc_bytes in encoded]
                )
                frame_bytes = Frame(
                    chunk["doc_id"], doc_ends, simple8b.pack(ids)
                ).to_bytes()
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "offset": [file.tell()],
                        "file": [file_name],
                        "n_bytes": [len(frame_bytes)],
                        "first_doc_id": chunk["doc_id"][:1],
                        "n_docs": [len(chunk)],
                        "n_ids": [len(ids)],
                    }
                )
                file.write(frame_bytes)

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with _limit_arrow_batch_size(spark):
        index_df = _with_start_offsets(
            sorted_df.mapInArrow(write_partition, FRAME_SCHEMA)
        )
    index_df.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per document, where ``start`` is its token offset in the corpus.

    ``ids`` is an array, or with ``as_bytes`` a binary column of little-endian unsigned 32-bit integers.
    A corrupt frame fails the job.
    """

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                frame = Frame.from_bytes(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            ids, offsets = simple8b.unpack(frame.packed), np.append(0, frame.doc_ends)
            if as_bytes:
                ids_column = pa.array(
                    [
                        doc_tokens.astype("<u4").tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ]
                )
            else:
                ids_column = list_array(ids.astype(np.int64), offsets)
            starts = entry["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": frame.doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": ids_column,
                }
            )

    index_df = spark.read.schema(f"{FRAME_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return index_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).mapInArrow(read_frames, schema)


@keeps_only_result
def _with_start_offsets(frames: DataFrame) -> DataFrame:
    """Add each frame's ``start`` token offset. ``frames`` is materialized first, as evaluating it writes the files."""
    return with_preceding_aggregates(
        materialize(frames), ["part", "offset"], sums={"start": "n_ids"}
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size: the JVM and Python each buffer whole batches off-heap.

    A frame needs only one slice. The setting is session-wide, so it also affects queries started by other threads.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 * SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else os.path.abspath(folder))


def _build_encoder(model: bytes) -> Encoder:
    """Build a function that encodes texts to token ids as bytes, caching ids per word where possible.

    Words can be encoded independently if the tokenizer drops whitespace, and can share the ids of their
    lowercase stem if it also ignores case and splits off punctuation. Probe texts detect which case applies.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = encode(words)
        return np.frombuffer(b"".join(encoded), "<u4"), np.array(
            [len(ids) // 4 for ids in encoded], np.int64
        )

    normalise_letters = _build_letter_normaliser(tokenizer)
    bare_tokenizer = Tokenizer(tokenizer.model)

    def encode_segments(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments. A stem is a single pre-token, so it goes directly to the model, which is 3x faster."""
        is_stem = pc.match_substring_regex(
            pa.array(segments, pa.large_binary()), STEM_PATTERN
        ).to_numpy(zero_copy_only=False)
        stems = normalise_letters(
            b" ".join(compress(segments, is_stem.tolist())).decode()
        ).split()
        stem_encoding = bare_tokenizer.encode(
            stems, is_pretokenized=True, add_special_tokens=False
        )
        other_ids, other_counts = encode_words(
            list(compress(segments, (~is_stem).tolist()))
        )
        segment_indices = np.append(
            np.flatnonzero(is_stem)[stem_encoding.word_ids],
            np.flatnonzero(~is_stem).repeat(other_counts),
        )
        ids = np.append(np.array(stem_encoding.ids, "<u4"), other_ids)
        return ids[np.argsort(segment_indices, kind="stable")], np.bincount(
            segment_indices, minlength=len(segments)
        )

    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        len(token.split()) != 1 or PLAIN_TEXT_PATTERN.fullmatch(token)
        for token in added_tokens
    ):
        return encode
    words = ("of", "The", "Été.", "WORDS!?", "7", ",", "'s", "\u0301")
    separators = (*" \t\n\v\f\r", "  ")
    probes = [
        "".join(parts).encode()
        for parts in product(words, separators, words, ("", " "))
    ]
    probes += [
        b"word" + bytes([punct]) * n for punct in TRAILING_PUNCTUATION for n in (1, 3)
    ]
    probes += [f"{letter}a{letter}".encode() for letter in LETTERS]
    expected = encode(probes)
    cached_encoders = _build_word_encoder(
        WordTable(encode_segments), cut_stems=True
    ), _build_word_encoder(WordTable(encode_words), cut_stems=False)
    return next(
        (encoder for encoder in cached_encoders if encoder(probes) == expected), encode
    )


def _build_word_encoder(word_table: WordTable, cut_stems: bool) -> Encoder:
    def encode(texts: list[bytes]) -> list[bytes]:
        data = b"\n".join([b"", *texts, b""])
        starts, ends, is_stem = _parts(data, cut_stems)
        lowercase_shift = is_stem * len(data)
        ids, segment_offsets = word_table.encode(
            data + data.lower(), starts + lowercase_shift, ends + lowercase_shift
        )
        text_offsets = segment_offsets[
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        ]
        return [
            ids[start:end].tobytes() for start, end in pairwise(text_offsets.tolist())
        ]

    return encode


def _parts(data: bytes, cut_stems: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and stem flag of each segment. ``data`` must start and end with whitespace.

    Segments are words. With ``cut_stems``, a word of letters plus optional trailing punctuation is split into
    a stem and that punctuation.
    """
    codes = np.frombuffer(data, np.uint8)
    byte_kinds = np.frombuffer(bytearray(data).translate(BYTE_KINDS), np.uint8)
    accented_starts = np.flatnonzero(codes == 0xC3)
    accented_starts = accented_starts[
        ~np.isin(codes[accented_starts + 1], (0x97, 0xB7))
    ]
    byte_kinds[accented_starts] = byte_kinds[accented_starts + 1] = LETTER
    run_starts = np.flatnonzero(byte_kinds[1:] != byte_kinds[:-1]) + 1
    run_kinds = np.concatenate(
        [[SPACE], byte_kinds.take(run_starts), [SPACE, SPACE]],
        dtype=np.uint8,
        casting="unsafe",
    )
    prev_kind = run_kinds[:-3]
    kind = run_kinds[1:-2]
    next_kind = run_kinds[2:-1]
    second_next_kind = run_kinds[3:]
    is_stem = (
        (kind == LETTER)
        & (prev_kind == SPACE)
        & ((next_kind == SPACE) | (next_kind == MARK) & (second_next_kind == SPACE))
        & cut_stems
    )
    first_runs = np.flatnonzero(
        (kind != SPACE) & ((prev_kind == SPACE) | np.roll(is_stem, 1))
    )
    last_runs = np.flatnonzero((kind != SPACE) & ((next_kind == SPACE) | is_stem))
    return (
        run_starts.take(first_runs),
        run_starts.take(last_runs + 1),
        is_stem.take(first_runs),
    )


def _build_letter_normaliser(tokenizer: Tokenizer) -> Callable[[str], str]:
    """Build a function that replaces each letter in a Latin-1 text with its normalised form."""
    lookup_table = np.array(
        [
            _normalise_letter(tokenizer, char) if char in LETTERS else char
            for char in map(chr, range(256))
        ]
    )

    def normalise_letters(text: str) -> str:
        padded = lookup_table.take(
            np.frombuffer(text.encode("latin-1"), np.uint8)
        ).view(np.uint32)
        return padded[padded != 0].astype("<u4").tobytes().decode("utf-32-le")

    return normalise_letters


def _normalise_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normaliser and pre-tokenizer to a single letter."""
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter
