"""Leading eigenpairs of a symmetric operator by block Jacobi-Davidson (Sleijpen and van der Vorst, 1996).

The solver is matrix-free, and each operator application costs a pass over the data. All requested
eigenpairs are therefore iterated together, and the operator is always applied to a block of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Operator = Callable[[np.ndarray], np.ndarray]

GUARD_VECTORS = 8
BLOCKS_PER_RESTART = 6
INNER_STEPS, INNER_REDUCTION = 4, 0.05
MAX_EXPANSIONS = 1_000
MIN_DIRECTION_NORM = 1e-8


def residual_tolerance(dimension: int) -> float:
    """Return the residual expected from double-precision rounding alone, relative to the largest eigenvalue."""
    return 16 * np.finfo(float).eps * dimension**0.5


def leading_eigenpairs(
    matmat: Operator, dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    A Ritz pair is locked once it and all larger ones have residuals within :func:`residual_tolerance`;
    the search then continues in the orthogonal complement. Each vector's largest-magnitude entry is positive.
    """
    k = min(k, dimension)
    rng = np.random.default_rng(0)
    block_size = k + GUARD_VECTORS
    eigenvalues, scale = np.empty(0), 0.0
    locked = basis = images = np.empty((dimension, 0))
    directions = rng.standard_normal((dimension, block_size))
    for _ in range(MAX_EXPANSIONS):
        new_vectors = _extend_basis(np.hstack([locked, basis]), directions, rng)
        basis = np.hstack([basis, new_vectors])
        images = np.hstack([images, matmat(new_vectors)])
        ritz_values, basis, images = _rayleigh_ritz(basis, images)
        scale = max(scale, np.abs(ritz_values).max())
        residuals = _project_out(locked, images - basis * ritz_values)
        converged = (
            np.linalg.norm(residuals, axis=0) <= residual_tolerance(dimension) * scale
        )
        n_converged = min(int(np.cumprod(converged).sum()), k - len(eigenvalues))
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(eigenvalues) == k:
            order = np.argsort(-eigenvalues, kind="stable")
            signs = np.sign(locked[np.abs(locked).argmax(axis=0), np.arange(k)])
            return eigenvalues[order], (locked * signs)[:, order]

        active = slice(n_converged, n_converged + block_size - len(eigenvalues))
        deflation_basis = np.hstack([locked, basis[:, active]])
        directions = _solve_correction_equations(
            matmat, deflation_basis, ritz_values[active], residuals[:, active]
        )
        retained = slice(
            n_converged,
            (
                n_converged + 2 * block_size
                if basis.shape[1] >= BLOCKS_PER_RESTART * block_size
                else None
            ),
        )
        basis = basis[:, retained]
        images = images[:, retained]
        if locked.shape[1] + basis.shape[1] == dimension:
            # The full space is spanned, so any residual is rounding error. Recompute the products to remove it.
            directions = basis
            basis = basis[:, :0]
            images = images[:, :0]
    raise ArithmeticError(f"Only {len(eigenvalues)} of {k} eigenpairs converged")


def minres(
    matmat: Operator, rhs: np.ndarray, max_steps: int, reduction: float
) -> np.ndarray:
    """Solve a symmetric system for each column of ``rhs`` with MINRES (Paige and Saunders, 1975).

    Stops after ``max_steps`` iterations, or once every relative residual is at most ``reduction``.
    """
    rhs_norms = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, rhs_norms)
    signed_residual_norms = rhs_norms
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    beta = 0.0
    for _ in range(max_steps):
        image = matmat(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(image, axis=0)
        pivot = cosine * alpha - prev_cosine * sine * beta
        diagonal = np.hypot(pivot, next_beta)
        recurrence_terms = (
            sine * alpha + prev_cosine * cosine * beta
        ) * direction + prev_sine * beta * prev_direction
        prev_direction = direction
        direction = _safe_divide(vector - recurrence_terms, diagonal)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(pivot, diagonal)
        sine = _safe_divide(next_beta, diagonal)
        solution = solution + cosine * signed_residual_norms * direction
        signed_residual_norms = -sine * signed_residual_norms
        if (np.abs(signed_residual_norms) <= reduction * rhs_norms).all():
            break
        prev_vector = vector
        vector = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmat: Operator,
    deflation_basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -r``, where ``P`` projects out ``deflation_basis``.

    Adding the residual norm to each shift biases early iterations towards the top of the spectrum.
    """
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmat(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator,
        -_project_out(deflation_basis, residuals),
        INNER_STEPS,
        INNER_REDUCTION,
    )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their images under the operator.

    The basis is reorthonormalized so that rounding error does not accumulate across iterations.
    """
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = inv_cholesky.T @ (basis.T @ images) @ inv_cholesky
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    rotation = inv_cholesky @ rotation[:, ::-1]
    return ritz_values[::-1], basis @ rotation, images @ rotation


def _extend_basis(
    basis: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis``, replacing linearly dependent ones with random vectors."""
    dimension, n_existing = basis.shape
    for direction in directions.T[: dimension - n_existing]:
        while np.linalg.norm(
            new_vector := _project_out(basis, direction)
        ) <= MIN_DIRECTION_NORM * np.linalg.norm(direction):
            direction = rng.standard_normal(dimension)
        new_vector = _project_out(basis, new_vector)
        basis = np.column_stack([basis, new_vector / np.linalg.norm(new_vector)])
    return basis[:, n_existing:]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide column-wise, returning zero where the divisor is zero because the system is already solved."""
    return values / np.where(divisors > 0, divisors, np.inf)
