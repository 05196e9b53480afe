"""Helpers for text columns, Arrow batches, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> Column:
    """Return a document join key. Rows share a key only if both ``doc_id`` and ``text`` match."""
    return struct(doc_id(), xxhash64(sanitized_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``text``, to bound memory use."""
    for batch in batches:
        for start, stop in split_ranges_by_bytes(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    _, starts = np.unique(sizes_to_offsets(sizes)[:-1] // max_bytes, return_index=True)
    return zip(starts.tolist(), [*starts[1:].tolist(), len(sizes)], strict=False)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than the hash-based ``np.unique``."""
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of 64-bit hashes.

    A plain sort with the indices packed into the low bits is faster than ``np.argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    return (
        order[np.argsort(sorted_hashes, kind="stable")]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any()
        else order
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the index of each one's first occurrence, and the inverse indices."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(hashes)]
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], order[is_first], inverse


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each full sliding window of ``n`` consecutive values."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the concatenated texts, each followed by a newline. Text ``i`` starts at byte
    ``text_starts[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]``. Word ``j`` is
    ``vocabulary[codes[j]]`` and is located at ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: list[bytes]

    @classmethod
    def of(cls, texts: list[bytes], lower: bool = True) -> TokenizedTexts:
        """Tokenize ``texts``, lowercasing A-Z first if ``lower`` is true."""
        joined = b"\n".join([*texts, b""])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            bounds,
            starts,
            ends,
            words.indices.to_numpy(),
            to_utf8_bytes(words.dictionary),
        )

    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
