"""Hamming-distance search over 64-bit fingerprints using the general pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1, such that the thresholds
sum to ``max_distance - m + 1``. Any two fingerprints within ``max_distance`` are then within the
threshold in at least one partition (Qin et al., 2018). Thresholds are allocated per fingerprint, so a
search can skip a partition where its value is common and use a larger radius where it is rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import GOLDEN, mix64

N_BITS = 64
HISTOGRAM_BITS = 16
# Each probe adds a shuffled row, which costs about as much as this many comparisons within a task.
PROBE_COST = 200.0
MEMBER_SCHEMA = "bucket long, node long, probes boolean, indexed boolean"


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions with a Hamming-distance distribution for each of its chunks.

    ``shares[c][v, d]`` is the fraction of fingerprints at distance ``d`` from value ``v`` in chunk ``c``.
    """

    bits: list[int]
    shares: list[np.ndarray]

    def costs(self, prints: np.ndarray, n_indexed: int) -> np.ndarray:
        """Estimate each fingerprint's candidate and probe cost for every threshold from -1 upwards.

        The chunks are assumed to be independent, so their distance distributions are convolved.
        """
        n_distances = self.shares[0].shape[1]
        pmf = np.eye(1, n_distances).repeat(len(prints), axis=0)
        for chunk, distribution in zip(_pieces(self.bits), self.shares, strict=True):
            chunk_pmf = distribution[_extract_bits(prints, chunk)]
            convolved = [
                (pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                for d in range(n_distances)
            ]
            pmf = np.stack(convolved, axis=1)
        probe_counts = np.array(
            [comb(len(self.bits), d) if d else 0 for d in range(n_distances)]
        )
        return np.pad(
            np.cumsum(n_indexed * pmf + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def build_bucket_members(
    nodes: DataFrame, max_distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Build index and probe rows from a materialized table of distinct fingerprints in column ``node``.

    ``n_partitions`` affects the cost but never which pairs match. By default it is chosen from the row count.
    """
    nodes = nodes.select("node")
    moments = _sum_count_vectors(nodes, _bit_moments, N_BITS * N_BITS + 1)
    n_nodes = int(moments[-1])
    n_partitions = n_partitions or _choose_partition_count(n_nodes, max_distance)
    groups = group_correlated_bits(
        moments[:-1].reshape(N_BITS, N_BITS) / max(n_nodes, 1), n_partitions
    )
    chunks = [chunk for bits in groups for chunk in _pieces(bits)]

    def count_values(prints: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(prints, c), minlength=1 << len(c))
                for c in chunks
            ]
        )

    sizes = [1 << len(chunk) for chunk in chunks]
    histograms = iter(
        np.split(
            _sum_count_vectors(nodes, count_values, sum(sizes)) / max(n_nodes, 1),
            np.cumsum(sizes)[:-1],
        )
    )
    distributions = (
        [_distance_distribution(next(histograms), max_distance) for _ in _pieces(bits)]
        for bits in groups
    )
    partitions_broadcast = nodes.sparkSession.sparkContext.broadcast(
        list(zip(groups, distributions, strict=True))
    )

    def expand_to_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partitions = [BitPartition(*fields) for fields in partitions_broadcast.value]
        for batch in batches:
            yield from _generate_member_batches(
                batch["node"].to_numpy().view(np.uint64), partitions, n_nodes
            )

    return nodes.mapInArrow(expand_to_buckets, MEMBER_SCHEMA)


def group_correlated_bits(moments: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group correlated bits into evenly sized partitions.

    ``moments[i, j]`` is the fraction of fingerprints with both bits set. Correlated bits skew a
    partition's value distribution, and unequal thresholds exploit that skew.
    """
    means = np.diag(moments)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(moments - np.outer(means, means)) / np.outer(stddevs, stddevs)
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(N_BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        size, group = len(unassigned) // n_remaining, []
        while len(group) < size:
            scores = (
                abs_corr[np.ix_(unassigned, group)].sum(axis=1)
                if group
                else abs_corr[np.ix_(unassigned, unassigned)].max(axis=1)
            )
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint using dynamic programming.

    ``costs[p][i, u]`` is the cost of threshold ``u - 1`` for fingerprint ``i`` in partition ``p``.
    The ``u`` values of all partitions must sum to the maximum ``u``, which is ``max_distance + 1``.
    """
    n, n_levels = costs[0].shape
    min_costs, choices = costs[0], [np.tile(np.arange(n_levels), (n, 1))]
    for cost in costs[1:]:
        options = [
            min_costs[:, total::-1] + cost[:, : total + 1] for total in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n, n_levels - 1)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(n), remaining]
        remaining = remaining - allocated
        thresholds.insert(0, allocated - 1)
    return np.stack(thresholds)


def _generate_member_batches(
    prints: np.ndarray, partitions: list[BitPartition], n_nodes: int
) -> Iterator[pa.RecordBatch]:
    thresholds = allocate_thresholds(
        [partition.costs(prints, n_nodes) for partition in partitions]
    )
    for partition_index, (partition, threshold) in enumerate(
        zip(partitions, thresholds, strict=True)
    ):
        salt = np.array([partition_index], np.uint64) * GOLDEN
        for distance in range(max(threshold.max(initial=0), 0) + 1):
            is_probe = threshold >= distance
            row_mask = is_probe if distance else np.ones(len(prints), bool)
            keys = prints[row_mask] & _bit_mask(partition.bits)
            for flipped_bits in combinations(partition.bits, distance):
                yield pa.record_batch(
                    {
                        "bucket": (mix64(keys ^ _bit_mask(flipped_bits)) + salt).view(
                            np.int64
                        ),
                        "node": prints[row_mask].view(np.int64),
                        "probes": is_probe[row_mask],
                        "indexed": np.full(len(keys), distance == 0),
                    }
                )


def _choose_partition_count(n_nodes: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Wider partitions produce fewer false-positive candidates but need more probes.
    """

    def estimate_cost(m: int) -> float:
        width, (base_levels, remainder) = N_BITS // m, divmod(max_distance + 1, m)
        n_probes = sum(
            comb(width, d)
            for p in range(m)
            for d in range(base_levels + (p < remainder))
        )
        return n_probes * (PROBE_COST + n_nodes / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Convert a normalised histogram to the fraction at each exact Hamming distance from each value."""
    values = np.arange(len(histogram))
    distribution = np.pad(histogram[:, None], ((0, 0), (0, max_distance))).astype(
        np.float32
    )
    for bit in range(len(histogram).bit_length() - 1):
        distribution[:, 1:] += distribution[values ^ (1 << bit), :-1]
    return distribution


def _sum_count_vectors(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to every batch of fingerprints and sum the resulting fixed-size vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch["node"].to_numpy().view(np.uint64)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"place": np.flatnonzero(total), "n": total[total > 0]})

    n_tasks = nodes.sparkSession.sparkContext.defaultParallelism
    partial_sums = nodes.coalesce(n_tasks).mapInArrow(
        compute_partial_sums, "place long, n long"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return total


def _bit_moments(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(N_BITS, dtype=np.uint64) & 1).astype(float)
    return np.append(bits.T @ bits, len(prints)).astype(np.int64)


def _pieces(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _extract_bits(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (prints >> bit & 1).astype(np.int64) << position
        for position, bit in enumerate(bits)
    )


def _bit_mask(bits: list[int] | tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))
