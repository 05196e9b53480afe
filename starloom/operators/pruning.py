"""Top-k maximum inner product search that prunes items using bounds over groups of similar queries.

Queries are grouped by direction, and each group is enclosed in a bounding ellipsoid. This gives an
upper bound on each item's score for any query in the group. Items are scored in descending order of
that bound, and a query terminates early once no remaining item can displace its top results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starloom.functions import arrays

QUERIES_PER_GROUP = 256
FIRST_ITEMS_PER_PLACE, GROWTH = 16, 3
ROUNDING_TOLERANCE = 1e-9

TopKArrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def search_top_k_pruned(
    queries: np.ndarray,
    item_vectors: np.ndarray,
    exclusions: tuple[np.ndarray, np.ndarray],
    k: int,
    n_exact: int,
) -> Iterator[TopKArrays]:
    """Yield rows, positions, columns and true scores of ``k`` items per query; the top ``n_exact`` are exact.

    ``item_vectors`` has one column per item. ``exclusions`` holds the row and column indices to skip, sorted by row.
    """
    norms = np.linalg.norm(queries, axis=1)
    directions = queries / np.where(norms > 0, norms, 1)[:, None]
    offsets = np.searchsorted(exclusions[0], np.arange(len(queries) + 1))
    for rows in _groups(directions, np.arange(len(queries))):
        upper_bounds = _bounds(directions[rows], item_vectors)
        item_order = np.argsort(-upper_bounds)
        n_candidates = FIRST_ITEMS_PER_PLACE * k
        while len(rows):
            columns = np.sort(item_order[:n_candidates])
            scores = queries[rows] @ item_vectors[:, columns]
            excluded_rows = np.repeat(
                np.arange(len(rows)), offsets[rows + 1] - offsets[rows]
            )
            excluded_columns = exclusions[1][
                offsets[rows][excluded_rows] + arrays.index_within_run(excluded_rows)
            ]
            local_columns = np.searchsorted(columns, excluded_columns).clip(
                max=len(columns) - 1
            )
            is_scored = columns[local_columns] == excluded_columns
            scores[excluded_rows[is_scored], local_columns[is_scored]] = -np.inf

            local_rows, local_columns, positions = arrays.top_k_per_row(scores, k)
            top_scores = scores[local_rows, local_columns]
            is_finished = np.ones(len(rows), bool)
            if n_candidates < len(item_order):
                is_exact = top_scores >= norms[rows[local_rows]] * (
                    upper_bounds[item_order[n_candidates]] + ROUNDING_TOLERANCE
                )
                is_finished = (
                    np.bincount(local_rows, is_exact | (positions > n_exact), len(rows))
                    == k
                )
            output_mask = is_finished[local_rows]
            yield rows[local_rows[output_mask]], positions[output_mask], columns[
                local_columns[output_mask]
            ], top_scores[output_mask]
            rows = rows[~is_finished]
            n_candidates = GROWTH * n_candidates


def _groups(directions: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` along their principal axis into groups of at most ``QUERIES_PER_GROUP``."""
    if len(rows) <= QUERIES_PER_GROUP:
        yield rows
        return
    centred = directions[rows] - directions[rows].mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    for half in np.array_split(
        rows[np.argsort(centred @ principal_axis, kind="stable")], 2
    ):
        yield from _groups(directions, half)


def _bounds(directions: np.ndarray, item_vectors: np.ndarray) -> np.ndarray:
    """Return an upper bound on each item's dot product with any of ``directions``."""
    centroid = directions.mean(axis=0)
    variances, axes = np.linalg.eigh(
        (directions - centroid).T @ (directions - centroid)
    )
    axis_scales = np.sqrt(np.maximum(variances, ROUNDING_TOLERANCE))
    radius = np.linalg.norm((directions - centroid) @ axes / axis_scales, axis=1).max()
    return centroid @ item_vectors + radius * np.linalg.norm(
        (axes * axis_scales).T @ item_vectors, axis=0
    )
