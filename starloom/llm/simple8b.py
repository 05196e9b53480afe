"""Simple-8b encoding of unsigned 32-bit IDs (Anh and Moffat, 2010), with escapes and block offsets.

The top four bits of each 64-bit word are a selector that determines how many equal-width slots the
other 60 bits hold. An all-ones slot is an escape: its ID is stored in a separate array, so a single
outlier does not widen the neighbouring slots. Each block of ``BLOCK_SIZE`` IDs starts a new word, and
per-block word and escape offsets allow any range to be decoded without reading earlier blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.texts import sizes_to_offsets

BLOCK_SIZE = 1024
# Slots per word and bits per slot, indexed by selector. Selectors 0 and 1 encode runs of zeros.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
BIT_MASKS = (np.uint64(1) << BIT_WIDTHS) - np.uint64(1)
SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class PackedIds:
    """A sequence of ``n_ids`` encoded IDs. Both offset arrays have one entry per block plus an end offset."""

    n_ids: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    best_selectors = _choose_selectors(ids)
    word_starts = _find_word_starts(SLOT_COUNTS.astype(np.uint8)[best_selectors])
    selectors = best_selectors[word_starts]
    masks, shifts = _slots(selectors, np.diff(word_starts, append=len(ids)))
    escape_positions = np.flatnonzero((ids >= masks) & (masks > 0))
    payloads = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, word_starts)
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    return PackedIds(
        n_ids=len(ids),
        words=payloads | (selectors.astype(np.uint64) << SELECTOR_SHIFT),
        escapes=ids[escape_positions],
        word_offsets=np.searchsorted(word_starts, block_bounds),
        escape_offsets=np.searchsorted(escape_positions, block_bounds),
    )


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the IDs at positions ``[start, stop)``, decoding only the blocks that contain them."""
    stop = packed.n_ids if stop is None else min(stop, packed.n_ids)
    if start >= stop:
        return np.empty(0, np.uint32)
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    word_offsets = packed.word_offsets[start_block : stop_block + 1].astype(np.int64)
    words = packed.words[word_offsets[0] : word_offsets[-1]]
    word_offsets -= word_offsets[0]
    selectors = (words >> SELECTOR_SHIFT).astype(np.intp)
    ids_per_word = SLOT_COUNTS[selectors]
    block_sizes = np.minimum(
        BLOCK_SIZE, packed.n_ids - BLOCK_SIZE * np.arange(start_block, stop_block)
    )
    # The last word of a block may have unused slots.
    ids_per_word[word_offsets[1:] - 1] -= (
        np.add.reduceat(ids_per_word, word_offsets[:-1]) - block_sizes
    )
    masks, shifts = _slots(selectors, ids_per_word)
    values = (np.repeat(words, ids_per_word) >> shifts) & masks
    ids = values.astype(np.uint32)
    escapes = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    ids[(values == masks) & (masks > 0)] = escapes
    return ids[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _slots(
    selectors: np.ndarray, ids_per_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit mask and shift of every used slot. Slot indices are below 256, so uint8 is sufficient."""
    word_starts = sizes_to_offsets(ids_per_word)
    slot_indices = np.arange(word_starts[-1]).astype(np.uint8) - np.repeat(
        word_starts[:-1].astype(np.uint8), ids_per_word
    )
    return np.repeat(BIT_MASKS[selectors], ids_per_word), slot_indices * np.repeat(
        BIT_WIDTHS[selectors], ids_per_word
    )


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """For a word starting at each position, return the selector with the fewest bits per ID, including escapes."""
    padded = np.concatenate([ids, np.zeros(SLOT_COUNTS[0], ids.dtype)])
    cost_scale = int(np.lcm.reduce(SLOT_COUNTS))
    best = np.full(len(ids), np.iinfo(np.uint16).max, np.uint16)
    for selector, (n_slots, mask) in enumerate(
        zip(SLOT_COUNTS.tolist(), BIT_MASKS.tolist(), strict=True)
    ):
        overflow_counts = _window_sums(
            (padded >= max(mask, 1)).view(np.uint8), n_slots
        )[: len(ids)]
        if mask:
            half_word_cost = overflow_counts.astype(np.uint16) + 2
        else:
            half_word_cost = (overflow_counts > 0) * np.uint16(2 * n_slots) + 2
        np.minimum(
            best,
            half_word_cost * (cost_scale // n_slots * len(SLOT_COUNTS)) + selector,
            out=best,
        )
    return (best % len(SLOT_COUNTS)).astype(np.uint8)


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return flags
    half_sums = _window_sums(flags, width // 2)
    sums = half_sums[: -(width // 2)] + half_sums[width // 2 :]
    return sums[:-1] + flags[width - 1 :] if width % 2 else sums


def _find_word_starts(slot_counts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first ID, advancing through all blocks in lockstep, one word at a time."""
    is_word_start = np.zeros(len(slot_counts), bool)
    positions = np.arange(0, len(slot_counts), BLOCK_SIZE)
    block_ends = np.minimum(positions + BLOCK_SIZE, len(slot_counts))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + slot_counts[positions]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_word_start)
