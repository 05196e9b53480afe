"""An R-tree over labelled integer vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger et al., 1997).

Within a bounding box, each coordinate's product with a query is bounded by the products at the box's
lower and upper edges, so summing these bounds every inner product in the box. Search is best-first
and exact, including ties.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np

from starloom.functions import arrays

LEAF_SIZE, FANOUT = 128, 16
# Sentinel larger than any score, exactly representable as both int64 and float64.
UNBOUNDED = 1 << 62


class RangeQueries(NamedTuple):
    """Query vectors with multiple score windows each. Window ``w`` of query ``q`` is ``lows[q, w]`` to ``highs[q, w]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Matches(NamedTuple):
    """Search results. ``slots`` holds flattened (query, window) indices in row-major order."""

    slots: np.ndarray
    scores: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class RTree:
    """Bounding boxes stored from the leaves up to the root, with the label as the first coordinate.

    ``spans[b, 0]`` to ``spans[b, 1]`` is the range of rows in box ``b`` if it is a leaf, or of its child boxes otherwise.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    spans: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> RTree:
        """Tile the rows into full leaves, then tile each level's boxes by their centres. Requires at least one row."""
        points = np.column_stack([labels, vectors])
        row_order = _sort_tile_recursive(points, LEAF_SIZE)
        lows = highs = points[row_order]
        levels = []
        capacity = LEAF_SIZE
        child_offset = 0
        n_boxes = 0
        while not levels or len(lows) > 1:
            starts = np.arange(0, len(lows), capacity)
            spans = child_offset + np.column_stack(
                [starts, np.append(starts[1:], len(lows))]
            )
            lows = np.minimum.reduceat(lows, starts)
            highs = np.maximum.reduceat(highs, starts)
            order = _sort_tile_recursive(lows / 2 + highs / 2, FANOUT)
            lows, highs = lows[order], highs[order]
            levels.append((lows, highs, spans[order], np.full(len(order), not levels)))
            capacity = FANOUT
            child_offset = n_boxes
            n_boxes = n_boxes + len(order)
        storage_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
        return cls(
            ids[row_order],
            labels[row_order],
            vectors[row_order].astype(storage_dtype),
            *map(np.concatenate, zip(*levels)),
        )


class TopKSearch:
    """Find the top ``k`` rows in each score window.

    With ``same_label``, eligible rows have the query's label and a different ID. Otherwise they have
    a different label.

    Each query has its own priority queue of boxes, ordered by score upper bound. All queries pop
    their best boxes in lockstep, doubling the count after each round that scans a leaf, so a box is
    expanded for all its queries with one matrix multiplication.
    """

    def __init__(
        self, tree: RTree, queries: RangeQueries, k: int, same_label: bool
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._k = k
        self._same_label = same_label
        vectors = queries.vectors[:, : tree.vectors.shape[1]]
        dtype = _choose_exact_dtype(
            vectors, np.maximum(-tree.lows[-1, 1:], tree.highs[-1, 1:])
        )
        self._vectors = vectors.astype(dtype)
        self._ceilings = queries.highs.astype(dtype)
        self._floors = queries.lows.astype(dtype)
        self._queue = np.full((len(self._vectors), len(tree.spans)), -UNBOUNDED, dtype)
        self._lowest = np.zeros_like(self._queue)
        self.n_scored = 0

    def run(self, prior_matches: Matches | None = None) -> Matches:
        """Return matches sorted by slot, descending score, then ID.

        ``prior_matches`` from other trees are merged into the top k and used for pruning.
        """
        tree = self._tree
        best = self._keep_best([prior_matches or Matches(*np.empty((3, 0), np.int64))])
        self._enqueue(np.arange(len(self._queue)), slice(len(tree.spans) - 1, None))
        batch_size = 1
        while (popped := self._take(batch_size)).size:
            candidates = [best]
            for start, count in zip(*arrays.find_runs(popped[0]), strict=True):
                box = popped[0, start]
                query_indices = popped[1, start : start + count]
                if tree.is_leaf[box]:
                    candidates.append(
                        self._scan(query_indices, slice(*tree.spans[box]))
                    )
                else:
                    self._enqueue(query_indices, slice(*tree.spans[box]))
            if len(candidates) > 1:
                best = self._keep_best(candidates)
                batch_size = min(2 * batch_size, len(tree.spans))
        return best

    def _enqueue(self, query_indices: np.ndarray, boxes: slice) -> None:
        lows = self._tree.lows[boxes]
        highs = self._tree.highs[boxes]
        labels = self._queries.labels[query_indices, None]
        if self._same_label:
            eligible = (lows[:, 0] <= labels) & (labels <= highs[:, 0])
        else:
            eligible = (lows[:, 0] != labels) | (labels != highs[:, 0])
        vectors = self._vectors[query_indices]
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        lows = lows[:, 1:].T.astype(vectors.dtype)
        highs = highs[:, 1:].T.astype(vectors.dtype)
        self._queue[query_indices, boxes] = np.where(
            eligible, positive @ highs + negative @ lows, -UNBOUNDED
        )
        self._lowest[query_indices, boxes] = positive @ lows + negative @ highs

    def _take(self, count: int) -> np.ndarray:
        """Prune the queues and pop the best ``count`` boxes from each.

        Returns two rows: sorted box indices and the corresponding query indices. A box that can tie
        with a window's k-th score is not pruned, since it may contain a smaller ID.
        """
        overlaps_window = np.zeros(self._queue.shape, bool)
        for floor, ceiling in zip(
            self._floors.T[..., None], self._ceilings.T[..., None], strict=True
        ):
            overlaps_window |= (
                (self._queue >= floor) & (self._lowest <= ceiling) & (floor <= ceiling)
            )
        self._queue[~overlaps_window] = -UNBOUNDED
        top_boxes = np.argpartition(self._queue, -count, axis=1)[:, -count:]
        query_indices, positions = np.nonzero(
            np.take_along_axis(self._queue, top_boxes, axis=1) > -UNBOUNDED
        )
        boxes = top_boxes[query_indices, positions]
        self._queue[query_indices, boxes] = -UNBOUNDED
        return np.stack([boxes, query_indices])[:, np.argsort(boxes)]

    def _scan(self, query_indices: np.ndarray, leaf: slice) -> Matches:
        tree = self._tree
        queries = self._queries
        floors = self._floors[query_indices]
        scores = self._vectors[query_indices] @ tree.vectors[leaf].T.astype(
            self._vectors.dtype
        )
        self.n_scored += scores.size
        min_scores = np.where(
            floors <= self._ceilings[query_indices], floors, UNBOUNDED
        ).min(axis=1)
        positions, rows = np.nonzero(scores >= min_scores[:, None])
        scores = scores[positions, rows][:, None]
        pair_queries = query_indices[positions]
        rows = rows + leaf.start
        labels_match = tree.labels[rows] == queries.labels[pair_queries]
        eligible = (
            labels_match & (tree.ids[rows] != queries.ids[pair_queries])
            if self._same_label
            else ~labels_match
        )
        hits, windows = np.nonzero(
            eligible[:, None]
            & (floors[positions] <= scores)
            & (scores <= self._ceilings[pair_queries])
        )
        return Matches(
            pair_queries[hits] * floors.shape[1] + windows,
            scores[hits, 0].astype(np.int64),
            tree.ids[rows[hits]],
        )

    def _keep_best(self, candidates: list[Matches]) -> Matches:
        """Keep the top ``k`` matches per window, and raise each full window's lower bound to its k-th score."""
        slots, scores, ids = map(np.concatenate, zip(*candidates))
        order = np.lexsort((ids, -scores, slots))
        ranks = arrays.index_within_run(slots[order])
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self._floors.flat[slots[kth]] = scores[kth]
        return Matches(slots[top_k], scores[top_k], ids[top_k])


def _choose_exact_dtype(vectors: np.ndarray, max_abs_coords: np.ndarray) -> type:
    """Prefer float64, which multiplies faster than int64 and is exact as long as every sum fits in 53 bits."""
    max_abs_score = (np.abs(vectors, dtype=float) @ max_abs_coords).max(initial=0)
    if max_abs_score >= UNBOUNDED / 2:
        raise OverflowError(
            "Inner products of these vectors may not fit 64 bits; quantise them more coarsely"
        )
    return np.float64 if max_abs_score < 2**52 else np.int64


def _sort_tile_recursive(points: np.ndarray, capacity: int) -> np.ndarray:
    """Return a permutation in which each run of ``capacity`` points forms a tile.

    Points are sorted along one axis and split into slabs of whole tiles, which are then tiled along
    the next axis. The label axis comes first, then the rest by descending variance, since the
    recursion usually reaches only a few of them.
    """
    axes = [0, *(1 + np.argsort(-points[:, 1:].var(axis=0), kind="stable"))]
    n_labels = min(len(np.unique(points[:, 0])), FANOUT)

    def tile(rows: np.ndarray, depth: int) -> np.ndarray:
        n_tiles = ceil(len(rows) / capacity)
        if n_tiles == 1 or depth == len(axes):
            return rows
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        n_slabs = ceil(n_tiles ** (1 / (len(axes) - depth))) if depth else n_labels
        slabs = arrays.iter_slices(len(rows), capacity * ceil(n_tiles / n_slabs))
        return np.concatenate([tile(rows[slab], depth + 1) for slab in slabs])

    return tile(np.arange(len(points)), 0)
