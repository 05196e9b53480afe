"""PCA whitening of embeddings without materializing the covariance matrix.

The vectors are packed once into materialized blocks. Each multiplication by the covariance is then a
single scan, in which each task centres its blocks and accumulates ``X'(X W)``. Only these partial sums,
whose size is independent of the row count, are shuffled and collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, posexplode

from starloom.functions import arrays
from starloom.llm.eigenpairs import leading_eigenpairs, residual_tolerance
from starloom.runtime import materialize, scratch_scope, create_local_dataframe
from starloom.sources.store import VersionedStore

VALUES_PER_BLOCK = 1 << 16
BLOCK_SCHEMA = (
    "dimension long, n long, sums array<double>, dtype string, entries binary"
)
COMPONENT_SCHEMA = "component int, variance double, direction array<double>"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors: their ``sums``, unit ``components`` and component ``variances``.

    ``remainder`` is the residual mean left by rounding error after subtracting ``sums / n``. It keeps
    centring accurate for data far from the origin. ``identity_error`` is the maximum absolute difference
    between the empirical covariance of the whitened vectors and the identity matrix.
    """

    n: int
    sums: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n - self.remainder

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ (self.components / np.sqrt(self.variances))

    def whitened(self, vector: Column) -> Column:
        """Return an array column with one coordinate per component, or null for vectors that fitting would skip."""

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            valid_rows, matrix = _filter_valid_vectors(vectors, len(self.sums))
            indices = np.full(len(vectors), -1)
            indices[valid_rows] = np.arange(len(valid_rows))
            return arrays.to_list_array(self.transform(matrix)).take(
                pa.array(indices, mask=indices < 0)
            )

        return whiten(vector)


@scratch_scope()
def fit_whitening(
    vectors: DataFrame, n_components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit the top principal components of the numeric array ``column``, using population covariance (divisor ``n``).

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ from the
    most common length (ties go to the longer). Rows are not deduplicated, and other columns are ignored.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Zero-variance directions
    cannot be whitened and are dropped, so an empty table, or one of identical vectors, yields no components.
    """
    if n_components < 1:
        raise ValueError("Whitening needs at least one component")
    blocks = materialize(
        vectors.select(col(column).alias("vector")).mapInArrow(
            _pack_blocks, BLOCK_SCHEMA
        )
    )
    dimension_counts = blocks.groupBy("dimension").agg(F.sum("n").alias("n"))
    dimension, n = dimension_counts.orderBy(desc("n"), desc("dimension")).first() or (
        0,
        0,
    )
    blocks = blocks.filter(col("dimension") == dimension)
    model = Whitening(
        n,
        _sum_elementwise(blocks, dimension),
        np.zeros(dimension),
        np.empty((dimension, 0)),
        np.empty(0),
    )
    if not n:
        return model

    def compute_moments(block: np.ndarray) -> np.ndarray:
        centred = model.centre(block)
        return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

    remainder, mean_squares = (
        _sum_over_blocks(blocks, compute_moments, (2, dimension)) / n
    )
    model = replace(
        model,
        remainder=remainder,
        total_variance=float(np.sum(mean_squares - remainder**2)),
    )

    def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = model.centre(block)
            return centred.T @ (centred @ directions)

        return _sum_over_blocks(blocks, multiply_block, directions.shape) / n

    if model.total_variance <= residual_tolerance(dimension) * mean_squares.sum():
        return model
    variances, components = leading_eigenpairs(
        multiply_by_covariance, dimension, n_components
    )
    has_variance = variances > residual_tolerance(dimension) * model.total_variance
    model = replace(
        model, components=components[:, has_variance], variances=variances[has_variance]
    )
    return replace(model, identity_error=_identity_error(blocks, model))


def whiten(
    vectors: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Whiten ``column``, setting invalid vectors to null. Requires no shuffle."""
    return vectors.withColumn(column, model.whitened(col(column)))


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Commit ``model`` as the latest version at ``path``, so that later embeddings get the same transform."""
    rows = zip(
        range(1, len(model.variances) + 1),
        model.variances,
        model.components.T,
        strict=True,
    )
    metadata = {
        "n": model.n,
        "sums": model.sums.tolist(),
        "remainder": model.remainder.tolist(),
    }
    metadata |= {
        "total_variance": model.total_variance,
        "identity_error": model.identity_error,
    }
    VersionedStore(spark, path).commit(
        {"components": create_local_dataframe(spark, rows, COMPONENT_SCHEMA)},
        notes=metadata,
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load the latest model saved at ``path``. The round trip is bit-exact."""
    store = VersionedStore(spark, path)
    components = store.read("components").toArrow().sort_by("component")
    metadata = store.notes
    return Whitening(
        n=metadata["n"],
        sums=np.array(metadata["sums"]),
        remainder=np.array(metadata["remainder"]),
        components=arrays.flat(components["direction"])
        .reshape(components.num_rows, len(metadata["sums"]))
        .T,
        variances=arrays.to_numpy_array(components["variance"]),
        total_variance=metadata["total_variance"],
        identity_error=metadata["identity_error"],
    )


def _identity_error(blocks: DataFrame, model: Whitening) -> float:
    def compute_moments(block: np.ndarray) -> np.ndarray:
        whitened = model.transform(block)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    n_components = len(model.variances)
    means, *second_moments = (
        _sum_over_blocks(blocks, compute_moments, (n_components + 1, n_components))
        / model.n
    )
    return float(
        np.abs(second_moments - np.outer(means, means) - np.eye(n_components)).max()
    )


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the finite, non-empty vectors of length ``dimension``."""
    row_indices = np.flatnonzero(
        (arrays.list_lengths(vectors) == dimension) & (dimension > 0)
    )
    matrix = (
        arrays.flat(vectors.take(row_indices))
        .astype(float)
        .reshape(len(row_indices), dimension)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    return row_indices[is_finite], matrix[is_finite]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal length into binary blocks, downcasting to float32 when that is lossless."""
    for batch in batches:
        for dimension in set(arrays.list_lengths(batch["vector"]).tolist()) - {0}:
            _, matrix = _filter_valid_vectors(batch["vector"], dimension)
            for chunk in arrays.iter_slices(len(matrix), VALUES_PER_BLOCK // dimension):
                block = matrix[chunk]
                downcast = matrix[chunk].astype(np.float32)
                stored = downcast if (downcast == block).all() else block
                row = {
                    "dimension": dimension,
                    "n": len(block),
                    "sums": block.sum(axis=0),
                }
                yield pa.RecordBatch.from_pylist(
                    [row | {"dtype": stored.dtype.str, "entries": stored.tobytes()}]
                )


def _sum_over_blocks(
    blocks: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for n, dtype, entries in zip(*batch.columns, strict=True):
                total += block_fn(
                    np.frombuffer(entries.as_buffer(), dtype.as_py()).reshape(
                        n.as_py(), -1
                    )
                )
        yield pa.record_batch({"sums": arrays.to_list_array(total[None])})

    partial_sums = blocks.select("n", "dtype", "entries").mapInArrow(
        sum_partition, "sums array<double>"
    )
    return _sum_elementwise(partial_sums, shape[0] * shape[1]).reshape(shape)


def _sum_elementwise(df: DataFrame, size: int) -> np.ndarray:
    """Return the element-wise sum of the ``sums`` column, whose arrays have length ``size``."""
    sums_by_pos = (
        df.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums_by_pos["pos"].to_numpy()] = sums_by_pos["sum"].to_numpy()
    return total
