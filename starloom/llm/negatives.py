"""Hard negative mining for contrastive training: rows with a different label that score close to a positive.

Rows are partitioned into shards of bounded size, and each shard is bulk-loaded once into an R-tree.
Blocks of anchors are cogrouped with the trees, first to find their positives and then to find the
negatives in each positive's score window. A block searches a *tree group* one tree at a time, using
the matches found so far for pruning. Each group emits only its top k matches, which Spark then merges.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starloom.functions import arrays
from starloom.functions.ratings import assign_block
from starloom.llm.quantisation import quantise_vector
from starloom.llm.rtree import UNBOUNDED, RangeQueries, RTree, TopKSearch
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import keeps_only_result, materialize

VALUES_PER_SHARD = VALUES_PER_BLOCK = 1 << 22
MIN_ROWS_PER_SHARD = 1_024
MAX_TREES_PER_GROUP = 16
QUEUE_CELLS = 1 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Vector elements are quantised to ``floor(scale * x)``, and a score is the inner product with the
    anchor. A negative must score between ``min_percent`` and ``max_percent`` of its positive's score:
    lower scores give no useful training signal, and higher ones are likely mislabelled positives.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256


@keeps_only_result
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from ``vec_id, embedding, label`` rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its top-scoring rows with the same label and a different id. Each
    positive's negatives are ranked from 1 by descending score, with ties broken by ascending id. Rows
    with a null id, label or vector, or a null or non-finite element, are dropped. Duplicate rows count
    separately, both as anchors and as candidates. Shorter vectors are zero-padded and extra columns are
    ignored. An anchor without a positive or a negative produces no rows, and neither does empty input.
    """
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("long").alias("label"),
        quantise_vector("embedding", rules.scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    vectors_df = vectors_df.dropna(subset=["id", "label"]).filter(
        forall("vector", isnotnull)
    )
    vectors_df = materialize(
        vectors_df.withColumn("serial", monotonically_increasing_id())
    )
    index = _ShardedIndex(vectors_df)
    anchors_df = vectors_df.filter("is_anchor")

    unbounded_windows = array(
        struct(lit(1 - UNBOUNDED).alias("low"), lit(UNBOUNDED).alias("high"))
    )
    positives_df = index.best(
        anchors_df.withColumn("windows", unbounded_windows),
        rules.n_positives,
        same_label=True,
    )
    one_percent = col("score").cast("decimal(21, 2)") / 100
    score_window = struct(
        "position",
        col("match").alias("positive_id"),
        col("score").alias("positive_score"),
        F.ceil(one_percent * rules.min_percent).cast("long").alias("low"),
        floor(one_percent * rules.max_percent).cast("long").alias("high"),
    )
    windows_df = positives_df.groupBy("serial").agg(
        sort_array(collect_list(score_window)).alias("windows")
    )
    anchors_df = materialize(anchors_df.join(windows_df, "serial"))

    negatives_df = index.best(anchors_df, rules.n_negatives, same_label=False)
    positive = get("windows", "window")
    return negatives_df.join(
        anchors_df.select("serial", "id", "windows"), "serial"
    ).select(
        col("id").alias("anchor_id"),
        positive["positive_id"].alias("positive_id"),
        col("position").alias("rank"),
        col("match").alias("negative_id"),
        positive["positive_score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


class _ShardedIndex:
    """One materialized R-tree per shard. Rows are sharded by ``serial`` to avoid skew from frequent labels or vectors."""

    def __init__(self, vectors_df: DataFrame) -> None:
        row_size = size("vector") + 2
        totals = count("*"), F.sum(row_size), F.sum(when(col("is_anchor"), row_size))
        n_rows, n_values, n_anchor_values = vectors_df.agg(
            *map(zeroifnull, totals)
        ).first()
        n_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            2,
            min(n_cores, n_rows // MIN_ROWS_PER_SHARD),
            ceil(n_values / VALUES_PER_SHARD),
        )
        self._n_blocks = max(1, ceil(n_anchor_values / VALUES_PER_BLOCK))
        self._n_groves = min(
            n_shards,
            max(
                2, ceil(n_cores / self._n_blocks), ceil(n_shards / MAX_TREES_PER_GROUP)
            ),
        )
        sharded_df = vectors_df.select(
            assign_block("serial", blocks=n_shards).alias("shard"),
            "id",
            "label",
            "vector",
        )
        grouped_by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy(
            "shard"
        )
        self._trees = materialize(
            grouped_by_shard.applyInArrow(
                _serialize_shard_tree, "shard int, tree binary"
            )
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``serial, window, position, match, score`` for the top ``k`` rows in each of an anchor's ``windows``."""
        n_tree_groups = self._n_groves
        n_cells = self._n_groves * self._n_blocks
        first_cell = assign_block("serial", blocks=self._n_blocks) * n_tree_groups
        queries = anchors.withColumn(
            "cell", explode(sequence(first_cell, first_cell + n_tree_groups - 1))
        )
        trees = self._trees.selectExpr(
            "tree",
            f"explode(sequence(shard % {n_tree_groups}, {n_cells - 1}, {n_tree_groups})) cell",
        )
        queries, trees = (
            df.repartitionById(n_cells, "cell").groupBy("cell")
            for df in (queries, trees)
        )
        matches_df = queries.cogroup(trees).applyInArrow(
            lambda block, tree_group: _search_tree_group(
                block, tree_group, k, same_label
            ),
            "serial long, window int, match long, score long",
        )
        return top_k_per_group(
            matches_df, ["serial", "window"], [desc("score"), asc("match")], k
        )


def _serialize_shard_tree(shard: pa.Table) -> pa.Table:
    sizes = arrays.list_lengths(shard["vector"])
    vectors = _to_padded_matrix(arrays.flat(shard["vector"]), sizes, sizes.max(), 0)
    tree = RTree.pack(
        arrays.to_numpy_array(shard["id"]),
        arrays.to_numpy_array(shard["label"]),
        vectors,
    )
    return pa.table(
        {"shard": shard["shard"][:1], "tree": [pickle.dumps(vars(tree), protocol=5)]}
    )


def _search_tree_group(
    block: pa.Table, tree_group: pa.Table, k: int, same_label: bool
) -> pa.Table:
    if not block.num_rows or not tree_group.num_rows:
        return pa.table({})
    trees = [
        RTree(**pickle.loads(serialized.as_buffer()))
        for serialized in tree_group["tree"]
    ]
    results = []
    dimension = max(tree.vectors.shape[1] for tree in trees)
    for row_slice in arrays.iter_slices(
        block.num_rows, QUEUE_CELLS // len(trees[0].spans)
    ):
        anchors = block[row_slice]
        windows, n_windows = pc.list_flatten(anchors["windows"]), arrays.list_lengths(
            anchors["windows"]
        )
        lows, highs = (
            _to_padded_matrix(
                arrays.to_numpy_array(pc.struct_field(windows, bound)),
                n_windows,
                n_windows.max(),
                fill_value,
            )
            for bound, fill_value in (("low", UNBOUNDED), ("high", -UNBOUNDED))
        )
        vectors = _to_padded_matrix(
            arrays.flat(anchors["vector"]),
            arrays.list_lengths(anchors["vector"]),
            dimension,
            0,
        )
        queries = RangeQueries(
            arrays.to_numpy_array(anchors["id"]),
            arrays.to_numpy_array(anchors["label"]),
            vectors,
            lows,
            highs,
        )
        matches = None
        for tree in trees:
            matches = TopKSearch(tree, queries, k, same_label).run(matches)
        anchor_indices, window_indices = np.divmod(matches.slots, lows.shape[1])
        columns = {
            "serial": anchors["serial"].take(anchor_indices),
            "window": window_indices.astype(np.int32),
        }
        results.append(
            pa.table(columns | {"match": matches.ids, "score": matches.scores})
        )
    return pa.concat_tables(results)


def _to_padded_matrix(
    values: np.ndarray, sizes: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    """Split ``values`` into matrix rows of the given ``sizes``, each truncated or padded to ``width``."""
    mask = np.arange(max(width, sizes.max())) < sizes[:, None]
    matrix = np.full(mask.shape, fill_value, np.int64)
    matrix[mask] = values
    return matrix[:, :width]
