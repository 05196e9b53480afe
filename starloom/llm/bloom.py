"""A blocked Bloom filter (Putze et al., 2007), built with Spark and probed in batches.

Each key's 64-bit hash selects one block of eight 64-bit words (one cache line) and one bit in each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from starloom.llm.texts import mix64

WORDS_PER_BLOCK, BLOCK_BYTES = 8, 64
WORD_COLUMNS = [f"word_{index}" for index in range(WORDS_PER_BLOCK)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: np.ndarray

    @classmethod
    def of(
        cls, hashes_df: DataFrame, bits_per_key: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter from the ``hash`` column. Hitting the ``max_bytes`` cap only raises the false positive rate."""
        n_blocks = max(
            1, min(hashes_df.count() * bits_per_key // 8, max_bytes) // BLOCK_BYTES
        )

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids, masks = _get_blocks_and_masks(
                    batch["hash"].to_numpy(), n_blocks
                )
                yield pa.record_batch(
                    [block_ids, *masks.view(np.int64).T], ["block", *WORD_COLUMNS]
                )

        masks_df = hashes_df.select("hash").mapInArrow(
            compute_masks,
            ", ".join(f"{name} long" for name in ["block", *WORD_COLUMNS]),
        )
        merged_masks = (
            masks_df.groupBy("block")
            .agg(*(bit_or(word).alias(word) for word in WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((n_blocks, WORDS_PER_BLOCK), np.int64)
        blocks[merged_masks["block"].to_numpy()] = np.stack(
            [merged_masks[word].to_numpy() for word in WORD_COLUMNS], axis=1
        )
        return cls(blocks.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        block_ids, masks = _get_blocks_and_masks(hashes, len(self.blocks))
        return (self.blocks[block_ids] & masks).all(axis=1)


def _get_blocks_and_masks(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.uint64)
    bit_positions = (
        mix64(hashes)[:, None] >> np.arange(0, 6 * WORDS_PER_BLOCK, 6, dtype=np.uint64)
        & 63
    )
    return (hashes % n_blocks).astype(np.int64), np.uint64(1) << bit_positions
