"""A word-to-token-ids cache with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starloom.llm.texts import GOLDEN, MIX_1, sizes_to_offsets, to_utf8_bytes

SLOT_BITS = 22
MAX_WORDS, MAX_IDS = 2_000_000, 16_000_000
KEY_BYTES = 16
# Low and high halves of a key's 0xFF padding, indexed by word length. 0xFF never occurs in UTF-8.
FILL_LOW, FILL_HIGH = (
    np.frombuffer(
        b"".join(
            bytes(size).ljust(KEY_BYTES, b"\xff") for size in range(KEY_BYTES + 1)
        ),
        "<u8",
    )
    .reshape(-1, 2)
    .T.copy()
)

WordEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class WordTable:
    """A direct-mapped cache that encodes words, calling ``encode`` only on cache misses.

    ``encode`` returns the concatenated token ids of the given words and the token count of each word.
    The key is the word itself, so there are no false hits. Words longer than ``KEY_BYTES``, and words
    evicted by a hash collision, are re-encoded. The cache is cleared when it is full.
    """

    def __init__(self, encode: WordEncoder) -> None:
        self._encode = encode
        self._clear()

    def encode(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the non-empty words ``data[starts[i]:ends[i]]`` and each word's offset into them."""
        if self._n_words > MAX_WORDS or self._n_ids > MAX_IDS:
            self._clear()
        sizes = ends - starts
        low, high = _keys(data, starts, np.minimum(sizes, KEY_BYTES))
        slots = ((high * MIX_1 + low) * GOLDEN >> np.uint64(64 - SLOT_BITS)).view(
            np.int64
        )
        rows = self._rows.take(self._slots.take(slots), axis=0)
        keys = rows.view(np.uint64)
        misses = np.flatnonzero(
            (keys[:, 0] != low) | (keys[:, 1] != high) | (sizes > KEY_BYTES)
        )

        words = [
            data[start:end]
            for start, end in zip(
                starts[misses].tolist(), ends[misses].tolist(), strict=True
            )
        ]
        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        row_indices = (
            self._add(to_utf8_bytes(dict_encoded.dictionary))
            + dict_encoded.indices.to_numpy()
        )
        self._rows.view(np.uint64)[row_indices, :2] = np.column_stack(
            [low[misses], high[misses]]
        )
        is_cacheable = sizes[misses] <= KEY_BYTES
        self._slots[slots[misses][is_cacheable]] = row_indices[is_cacheable]
        rows[misses] = self._rows[row_indices]

        id_starts, counts = rows[:, 2], rows[:, 3]
        offsets = sizes_to_offsets(counts)
        return (
            self._ids.take(
                np.repeat(id_starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ),
            offsets,
        )

    def _add(self, words: list[bytes]) -> int:
        """Encode the words, append one row each with the key unset, and return the index of the first new row."""
        ids, counts = self._encode(words)
        rows = np.zeros((len(words), 4), np.int64)
        rows[:, 2], rows[:, 3] = self._n_ids + sizes_to_offsets(counts)[:-1], counts
        first_row = self._n_words
        self._rows, self._n_words = _append_to_buffer(
            self._rows, first_row, rows
        ), first_row + len(words)
        self._ids, self._n_ids = _append_to_buffer(
            self._ids, self._n_ids, ids
        ), self._n_ids + len(ids)
        return first_row

    def _clear(self) -> None:
        """Reset the cache. Rows are (key low, key high, id offset, id count); free slots point to the empty word."""
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._rows, self._n_words = np.array([[-1, -1, 0, 0]], np.int64), 1
        self._ids, self._n_ids = np.empty(0, "<u4"), 0


def _keys(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uint64_windows = np.ndarray(
        len(data) + 8, "<u8", data + bytes(KEY_BYTES), strides=1
    )
    return uint64_windows[starts] | FILL_LOW.take(sizes), uint64_windows[
        starts + 8
    ] | FILL_HIGH.take(sizes)


def _append_to_buffer(buffer: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    new_size = size + len(values)
    if new_size > len(buffer):
        resized = np.empty((2 * new_size, *buffer.shape[1:]), buffer.dtype)
        resized[:size] = buffer[:size]
        buffer = resized
    buffer[size:new_size] = values
    return buffer
