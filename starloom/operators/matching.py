"""Exact top-k maximum inner product search, with deterministic tie-breaking.

Scores are computed as small matrices inside tasks; a query-item pair only becomes a row if it is in
a top-k list. A small item table is broadcast. A larger one is split into shards that are cogrouped
with blocks of queries, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.functions import arrays
from starloom.functions.ratings import assign_block
from starloom.functions.vectors import tie_key
from starloom.operators.pruning import search_top_k_pruned
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize, get_shuffle_partitions

MAX_ITEMS_PER_TASK = 65_536
QUERIES_PER_BLOCK = 20_000
SCORES_PER_CHUNK = 1 << 19


def find_top_k_items(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    item_key: str = "movie_id",
    decimals: int | None = None,
    n_exact: int | None = None,
) -> DataFrame:
    """Return the top ``k`` items per query as the query keys, ``position``, ``item_key`` and ``score``.

    :param queries: ``features`` and any key columns, which together must form a unique key.
    :param items: a unique integer ``item_key`` and ``features``. If it has a ``shelves`` array of
        category names, one list is returned per query and ``shelf``.
    :param exclude: ``item_key`` and a subset of the query keys; these pairs are never returned.
    :param decimals: scores equal to this many decimal places are tied. Ties go to the lower item id.
    :param n_exact: only guarantee this many top positions, which allows early termination.
        The returned scores are still exact. Not supported with ``shelves`` or ``decimals``.
    """
    keys = [column for column in queries.columns if column != "features"]
    scorer = _TopKScorer(
        keys, item_key, k, decimals, "shelves" in items.columns, n_exact
    )
    if exclude is not None:
        # Drop exclusions for unknown items first, so each collected set is bounded by one task's item count.
        exclude = exclude.join(items.select(item_key), item_key, "left_semi")
    collected_items = items.limit(MAX_ITEMS_PER_TASK + 1).toArrow()
    if collected_items.num_rows <= MAX_ITEMS_PER_TASK:
        return _score_with_broadcast(queries, collected_items, exclude, scorer)
    return _score_with_shards(materialize(queries), materialize(items), exclude, scorer)


def _score_with_broadcast(
    queries: DataFrame, items: pa.Table, exclude: DataFrame | None, scorer: _TopKScorer
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_index = spark.sparkContext.broadcast(scorer.index(items))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scorer.match(batch, broadcast_index.value)

    return _repartition_with_exclusions(queries, exclude, scorer).mapInArrow(
        score_partition, scorer.schema(queries)
    )


def _score_with_shards(
    queries: DataFrame, items: DataFrame, exclude: DataFrame | None, scorer: _TopKScorer
) -> DataFrame:
    n_shards = math.ceil(2 * items.count() / MAX_ITEMS_PER_TASK)
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    n_blocks = max(
        math.ceil(queries.count() / QUERIES_PER_BLOCK),
        math.ceil(n_partitions / n_shards),
    )
    shard_id = assign_block(scorer.item_key, blocks=n_shards)
    left = _join_exclusions(
        _replicate_rows(queries, "shard", n_shards),
        None if exclude is None else exclude.withColumn("shard", shard_id),
        scorer.item_key,
    ).withColumn("block", assign_block(*scorer.keys, blocks=n_blocks))
    right = _replicate_rows(items, "block", n_blocks).withColumn("shard", shard_id)

    def score_cogroup(query_block: pa.Table, item_shard: pa.Table) -> pa.Table:
        results = list(scorer.match(query_block, scorer.index(item_shard)))
        return pa.Table.from_batches(results) if results else pa.table({})

    left, right = (
        side.repartition(n_partitions, "block", "shard").groupBy("block", "shard")
        for side in (left, right)
    )
    shard_top_k = left.cogroup(right).applyInArrow(
        score_cogroup, scorer.schema(queries)
    )
    score = (
        col("score") if scorer.decimals is None else tie_key("score", scorer.decimals)
    )
    return top_k_per_group(
        shard_top_k, scorer.list_keys, [score.desc(), asc(scorer.item_key)], scorer.k
    )


def _replicate_rows(df: DataFrame, index_column: str, n_copies: int) -> DataFrame:
    """Explode each row into indexed copies. Repartition first so that a small table is not exploded in one task."""
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64(*df.columns)
    )
    return repartitioned.withColumn(
        index_column, explode(sequence(lit(0), lit(n_copies - 1)))
    )


def _repartition_with_exclusions(
    queries: DataFrame, exclude: DataFrame | None, scorer: _TopKScorer
) -> DataFrame:
    """Repartition queries and join their exclusion sets, salting the join key to avoid skew when a set is shared."""
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    join_keys = (
        scorer.keys if exclude is None else exclude.drop(scorer.item_key).columns
    )
    if set(join_keys) == set(scorer.keys):
        return _join_exclusions(
            queries.repartition(n_partitions, *scorer.keys), exclude, scorer.item_key
        )
    salted = queries.withColumn("salt", assign_block(*scorer.keys, blocks=n_partitions))
    exclusion_sets = _join_exclusions(
        salted.select(*join_keys, "salt").distinct(), exclude, scorer.item_key
    )
    return salted.repartition(n_partitions, *join_keys, "salt").join(
        exclusion_sets, [*join_keys, "salt"]
    )


def _join_exclusions(
    queries: DataFrame, exclude: DataFrame | None, item_key: str
) -> DataFrame:
    if exclude is None:
        return queries.withColumn("excluded", lit(None).cast("array<bigint>"))
    join_keys = [column for column in exclude.columns if column != item_key]
    exclusion_sets = exclude.groupBy(*join_keys).agg(
        collect_set(item_key).alias("excluded")
    )
    return queries.join(exclusion_sets, join_keys, "left")


@dataclass(frozen=True)
class _TopKScorer:
    """Holds the top-k settings and scores one batch of queries at a time."""

    keys: Sequence[str]
    item_key: str
    k: int
    decimals: int | None
    shelved: bool
    n_exact: int | None

    @property
    def list_keys(self) -> list[str]:
        return [*self.keys, "shelf"] if self.shelved else list(self.keys)

    def schema(self, queries: DataFrame) -> StructType:
        shelf_ddl = "shelf string," if self.shelved else ""
        result_fields = StructType.fromDDL(
            f"{shelf_ddl} position int, {self.item_key} bigint, score double"
        )
        return StructType([*(queries.schema[key] for key in self.keys), *result_fields])

    def index(self, items: pa.Table) -> tuple | None:
        """Build the item index: sorted ids, a matrix with one column per item, and each shelf's column indices."""
        if not items.num_rows:
            return None
        items = items.sort_by(self.item_key)
        shelves = {None: slice(None)}
        if self.shelved:
            names = arrays.flat(items["shelves"])
            columns = np.repeat(
                np.arange(items.num_rows), arrays.list_lengths(items["shelves"])
            )
            shelves = {name: columns[names == name] for name in np.unique(names)}
        vectors = np.ascontiguousarray(arrays.to_matrix(items["features"]).T)
        return arrays.to_numpy_array(items[self.item_key]), vectors, shelves

    def match(
        self, queries: pa.Table | pa.RecordBatch, item_index: tuple | None
    ) -> Iterator:
        if item_index is None or not queries.num_rows:
            return
        ids, vectors, shelves = item_index
        features = arrays.to_matrix(queries["features"])
        excluded_rows = np.repeat(
            np.arange(len(features)), arrays.list_lengths(queries["excluded"])
        )
        exclusions = excluded_rows, np.searchsorted(
            ids, arrays.flat(queries["excluded"])
        )
        if self.n_exact is None:
            results = self._exact_lists(features, vectors, exclusions, shelves)
        else:
            results = {
                None: search_top_k_pruned(
                    features, vectors, exclusions, self.k, self.n_exact
                )
            }
        for name, chunks in results.items():
            rows, positions, item_indices, scores = map(np.concatenate, zip(*chunks))
            columns = {key: pc.take(queries[key], rows) for key in self.keys}
            if self.shelved:
                columns["shelf"] = pa.repeat(name, len(rows))
            columns |= {
                "position": positions,
                self.item_key: ids[shelves[name]][item_indices],
                "score": scores + 0.0,
            }
            yield from pa.table(columns).to_batches()

    def _exact_lists(
        self,
        features: np.ndarray,
        vectors: np.ndarray,
        exclusions: tuple,
        shelves: dict,
    ) -> dict:
        """Return the exact top k per shelf, as chunks of (query rows, positions, indices within the shelf, scores)."""
        results = {name: [] for name in shelves}
        for chunk in arrays.iter_slices(
            len(features), SCORES_PER_CHUNK // vectors.shape[1]
        ):
            scores = features[chunk] @ vectors
            in_chunk = slice(*np.searchsorted(exclusions[0], [chunk.start, chunk.stop]))
            scores[exclusions[0][in_chunk] - chunk.start, exclusions[1][in_chunk]] = (
                -np.inf
            )
            for name, shelf_columns in shelves.items():
                shelf_scores = scores[:, shelf_columns]
                rows, columns, positions = arrays.top_k_per_row(
                    shelf_scores, self.k, self.decimals
                )
                results[name].append(
                    (
                        rows + chunk.start,
                        positions,
                        columns,
                        shelf_scores[rows, columns],
                    )
                )
        return results
