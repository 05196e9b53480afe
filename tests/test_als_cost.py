"""Test that ALS keeps shuffle size and memory use low without changing the fitted model."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starloom.functions import ridge


def test_normal_equations_use_packed_triangular_storage():
    vectors = np.random.default_rng(0).random((20, 1, 12))
    ratings = np.array([2.0])
    pairs = ridge.build_padded_pairs(
        np.zeros(20, int), np.arange(20), np.ones(20, int), np.zeros(20, int)
    )
    ((_, packed),) = ridge.compute_partial_equations(pairs, ratings, vectors)
    assert packed.shape == (1, 1 + 12 + 78)
    design = vectors[:, 0]
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(12), 2 * design.sum(axis=0)
    )
    assert ridge.solve_packed(packed, 12, np.array([0.1]), None).vectors[
        0, 0
    ] == pytest.approx(expected)


@pytest.mark.parametrize("rank", [1, 2, 20])
def test_batched_systems_are_solved_without_linalg_solve(monkeypatch, rank):
    rng = np.random.default_rng(rank)
    design = rng.random((100, 3, 9, rank))
    rhs = rng.random((100, 3, rank))
    penalty = np.full((100, 3), 0.001)
    gram = design.swapaxes(-1, -2) @ design
    expected = np.linalg.solve(gram + 0.001 * np.eye(rank), rhs[..., None])[..., 0]
    monkeypatch.delattr(np.linalg, "solve")
    assert ridge.solve_normal_equations(gram, rhs, penalty).vectors == pytest.approx(
        expected, rel=1e-8, abs=1e-7
    )
