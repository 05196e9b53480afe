"""Batched ridge regression solvers for the ids processed by one task.

For each id, solve for the vector ``x`` that minimizes ``sum((rating - x.v)^2) + reg * n * |x|^2`` over its
``n`` ratings (Zhou et al., 2008). Factor arrays have shape ``(ids, trials, rank)``, so one call covers
all candidate regularization values for a given rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.functions.arrays import find_runs, iter_slices

CHUNK_VALUES = 1 << 18
MIN_VECTORIZED_SYSTEMS = 128
PADDING_GROWTH = 1.25


class PaddedPairs(NamedTuple):
    """Weighted rating pairs grouped into one padded run per id, as built by :func:`build_padded_pairs`.

    ``owners`` holds the ids being solved for and ``counts`` their padded run lengths. ``partner`` is a 1-based
    row index into the fixed side's factors, ``n`` is the pair's weight, and ``rating`` is an index into an
    array of rating values. All three are 0 in padding entries.
    """

    owners: np.ndarray
    counts: np.ndarray
    partner: np.ndarray
    n: np.ndarray
    rating: np.ndarray


class RidgeSolution(NamedTuple):
    """Solution vectors and the reduction in squared error that each achieves over predicting zero."""

    vectors: np.ndarray
    explained: np.ndarray


def build_padded_pairs(
    owner_ids: np.ndarray,
    partner_idx: np.ndarray,
    weights: np.ndarray,
    rating_idx: np.ndarray,
) -> PaddedPairs:
    """Bucket each owner's run of pairs by length, pad it to the bucket's maximum and store buckets contiguously.

    The input must be sorted by ``owner_ids``.
    """
    starts, counts = find_runs(owner_ids)
    size_class = np.ceil(np.log(counts) / np.log(PADDING_GROWTH)).astype(np.int64)
    max_lengths = np.zeros(size_class.max(initial=0) + 1, np.int64)
    np.maximum.at(max_lengths, size_class, counts)
    order = np.argsort(size_class, kind="stable")
    lengths = max_lengths[size_class[order]]
    shifts = np.empty_like(starts)
    shifts[order] = np.cumsum(lengths) - lengths - starts[order]
    padded = np.zeros((3, lengths.sum()), np.int64)
    padded[:, np.arange(len(owner_ids)) + np.repeat(shifts, counts)] = (
        partner_idx + 1,
        weights,
        rating_idx,
    )
    return PaddedPairs(owner_ids[starts[order]], lengths, *padded)


def solve_normal_equations(
    gram: np.ndarray,
    rhs: np.ndarray,
    penalty: np.ndarray,
    shared_gram: np.ndarray | None = None,
) -> RidgeSolution:
    """Solve ``(gram + shared_gram + penalty * I) x = rhs``, modifying ``gram`` in place."""
    if shared_gram is not None:
        gram += shared_gram
    diagonal = np.einsum("...ii->...i", gram)
    diagonal += penalty[..., None]
    if gram[..., 0, 0].size < MIN_VECTORIZED_SYSTEMS:
        x = np.linalg.solve(gram, rhs[..., None])[..., 0]
    else:
        x = _solve_batched_ldl(gram, rhs)
    return RidgeSolution(x, _dot(x, rhs) + penalty * _dot(x, x))


def solve_pairs(
    pairs: PaddedPairs,
    rating_values: np.ndarray,
    fixed_factors: np.ndarray,
    regs: np.ndarray,
    shared_gram: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, RidgeSolution]]:
    """Yield batches of owner ids and their ridge solutions against ``fixed_factors``."""
    for owner_ids, augmented, n_ratings in _build_design_matrices(
        pairs, rating_values, fixed_factors
    ):
        design = augmented[..., :-1]
        target = augmented[..., -1]
        design_t = design.swapaxes(-1, -2)
        penalty = n_ratings[:, None] * regs
        if shared_gram is None and design.shape[-2] < design.shape[-1]:
            # Solve the dual system, which is smaller when there are fewer pairs than dimensions.
            dual_coef = solve_normal_equations(
                design @ design_t, target, penalty
            ).vectors
            explained = _dot(target, target) - penalty**2 * _dot(dual_coef, dual_coef)
            yield owner_ids, RidgeSolution(
                (design_t @ dual_coef[..., None])[..., 0], explained
            )
        else:
            products = design_t @ augmented
            yield owner_ids, solve_normal_equations(
                products[..., :-1], products[..., -1], penalty, shared_gram
            )


def packed_size(n_trials: int, rank: int) -> int:
    """Return the number of values in each row produced by :func:`compute_partial_equations`."""
    return 1 + n_trials * rank * (rank + 3) // 2


def compute_partial_equations(
    pairs: PaddedPairs, rating_values: np.ndarray, fixed_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of owner ids and their packed normal equations, which can be summed across tasks.

    The Gram matrices are symmetric, so only the lower triangle is stored.
    """
    n_trials, rank = fixed_factors.shape[1:]
    flat_idx = np.arange(n_trials * rank * (rank + 1)).reshape(n_trials, rank, rank + 1)
    packed_idx = np.concatenate(
        [[0], flat_idx[..., -1].ravel(), flat_idx[:, *np.tril_indices(rank)].ravel()]
    )
    for owner_ids, augmented, n_ratings in _build_design_matrices(
        pairs, rating_values, fixed_factors
    ):
        packed = (
            (augmented[..., :-1].swapaxes(-1, -2) @ augmented)
            .reshape(len(owner_ids), -1)
            .take(packed_idx, axis=1, mode="clip")
        )
        packed[:, 0] = n_ratings
        yield owner_ids, packed


def solve_packed(
    equations: np.ndarray, rank: int, regs: np.ndarray, shared_gram: np.ndarray | None
) -> RidgeSolution:
    """Unpack and solve the summed normal equations from :func:`compute_partial_equations`."""
    n_ratings, rhs, lower_triangle = np.split(
        equations, [1, 1 + len(regs) * rank], axis=1
    )
    shape, (rows, columns) = (len(equations), len(regs), rank), np.tril_indices(rank)
    triangle_idx = np.empty((rank, rank), np.int64)
    triangle_idx[rows, columns] = triangle_idx[columns, rows] = np.arange(len(rows))
    gram = lower_triangle.reshape(*shape[:2], -1).take(triangle_idx, axis=2)
    return solve_normal_equations(
        gram, rhs.reshape(shape), n_ratings * regs, shared_gram
    )


def random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate positive unit vectors that depend only on the seed and the id, not on partitioning.

    Ratings are positive, so an all-positive initialization avoids poor local minima at low ranks.
    """
    dim_hashes = _splitmix64(
        np.arange(rank, dtype=np.uint64) + _splitmix64(np.array([seed]).view(np.uint64))
    )
    bits = _splitmix64(_splitmix64(ids.view(np.uint64))[:, None] ^ dim_hashes)
    samples = -np.log(((bits >> np.uint64(11)) + 0.5) / 2.0**53)
    return samples / np.linalg.norm(samples, axis=1, keepdims=True)


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele et al., 2014)."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", left, right)


def _solve_batched_ldl(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve positive definite systems by batched ``L D L'`` factorization, faster than one library call each."""
    size = gram.shape[-1]
    rhs = np.broadcast_to(rhs, gram.shape[:-1])
    lower = np.empty((size + 1, size, rhs.size // size))
    lower[:size], lower[size] = (
        gram.reshape(-1, size, size).transpose(1, 2, 0),
        rhs.reshape(-1, size).T,
    )
    pivots = np.einsum("iis->is", lower[:size])
    x = lower[size]
    for j in range(size):
        lower[j:, j] -= np.einsum(
            "iks,ks->is", lower[j:, :j], lower[j, :j] * pivots[:j]
        )
        lower[j + 1 :, j] /= pivots[j]
    for j in reversed(range(size - 1)):
        x[j] -= np.einsum("ks,ks->s", lower[j + 1 : size, j], x[j + 1 :])
    return x.T.reshape(rhs.shape)


def _build_design_matrices(
    pairs: PaddedPairs, rating_values: np.ndarray, fixed_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield owner ids, weighted augmented design matrices and rating counts, batched by padded run length.

    Each row is a fixed factor vector followed by the rating, so one matrix product gives both sides of the
    normal equations. All batches share one buffer, so each is valid only until the next is generated.
    """
    n_partners, n_trials, rank = fixed_factors.shape
    factor_table = np.zeros((n_partners + 1, n_trials, rank + 1))
    width = n_trials * (rank + 1)
    offset = 0
    factor_table[1:, :, :-1] = fixed_factors
    n_rows = max(CHUNK_VALUES // width, int(pairs.counts.max(initial=0)))
    buffer = np.empty((min(n_rows, len(pairs.n)), n_trials, rank + 1))
    for start, bucket_size in zip(*find_runs(pairs.counts)):
        length = int(pairs.counts[start])
        bucket_ids = pairs.owners[start : start + bucket_size]
        for chunk in iter_slices(bucket_size, CHUNK_VALUES // (length * width)):
            owner_ids = bucket_ids[chunk]
            pair_slice = slice(offset, offset := offset + len(owner_ids) * length)
            weights = pairs.n[pair_slice]
            rows = factor_table.take(
                pairs.partner[pair_slice],
                axis=0,
                out=buffer[: len(weights)],
                mode="clip",
            )
            rows[..., -1] = (
                rating_values.take(pairs.rating[pair_slice], mode="clip")
                * (weights > 0)
            )[:, None]
            weighted_idx = np.flatnonzero(weights > 1)
            rows[weighted_idx] *= np.sqrt(weights[weighted_idx], dtype=np.float64)[
                :, None, None
            ]
            augmented = rows.reshape(
                len(owner_ids), length, n_trials, rank + 1
            ).swapaxes(1, 2)
            yield owner_ids, augmented, weights.reshape(-1, length).sum(axis=1)
