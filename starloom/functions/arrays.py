"""NumPy and Arrow helpers for the batches that a task works on."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

DOUBLE_PARTS_DTYPE = np.dtype(
    [("low", "<u4"), ("middle", "<u2"), ("high", "u1"), ("top", "u1")]
)


def to_numpy_array(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flat(lists: ArrowColumn) -> np.ndarray:
    """The elements of a list column, end to end."""
    return to_numpy_array(pc.list_flatten(lists))


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """The length of each list, 0 for null."""
    return to_numpy_array(pc.list_value_length(lists).fill_null(0))


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """A non-empty column of equally long lists, one row each."""
    return flat(lists).reshape(len(lists), -1)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """One list per entry along the first axis."""
    width = int(np.prod(rows.shape[1:]))
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary cell per run of ``values``, given where the runs start."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def get_buffer_views(cells: pa.ChunkedArray) -> list[pa.Buffer]:
    """The bytes of binary cells, as views of their column. Indexing the column would copy each cell."""
    views = []
    offset_type = np.int64 if pa.types.is_large_binary(cells.type) else np.int32
    for chunk in filter(len, cells.chunks):
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, offset_type, chunk.offset + len(chunk) + 1)[
            chunk.offset :
        ]
        views += [data[start:end] for start, end in pairwise(bounds.tolist())]
    return views


def unpack_arrays(cells: ArrowColumn, dtype: DTypeLike) -> np.ndarray:
    """The values in binary cells, end to end."""
    return np.frombuffer(b"".join(to_numpy_array(cells)), dtype)


def pack_byte_shuffled(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Like :func:`packed`, but a cell has all first bytes, then all second ones, which compresses far better."""
    rows = values.view(np.uint8).reshape(-1, values.itemsize)
    return packed(
        np.concatenate([run.T.ravel() for run in np.split(rows, starts)]),
        starts * values.itemsize,
    )


def unpack_byte_shuffled(
    cells: Iterable[pa.BinaryScalar], dtype: DTypeLike
) -> np.ndarray:
    """The values in cells of :func:`packed_by_byte`, end to end."""
    size = np.dtype(dtype).itemsize
    rows = (
        np.frombuffer(cell.as_buffer(), np.uint8).reshape(size, -1).T for cell in cells
    )
    return np.frombuffer(b"".join(run.tobytes() for run in rows), dtype)


def serialize_arrays(named: Mapping[str, np.ndarray]) -> bytes:
    """Flat arrays as one cell. Each starts at a multiple of eight bytes, so it can be used where it lies."""
    layout = json.dumps(
        [(name, values.dtype.str, len(values)) for name, values in named.items()]
    ).encode()
    parts = (
        len(layout).to_bytes(8, "little"),
        layout,
        *(values.tobytes() for values in named.values()),
    )
    return b"".join(part + bytes(-len(part) % 8) for part in parts)


def deserialize_arrays(buffer: pa.Buffer) -> dict[str, np.ndarray]:
    """The arrays of :func:`bundled`, as views of the cell's bytes."""
    named = {}
    end = 8 + int.from_bytes(buffer[:8].to_pybytes(), "little")
    for name, dtype, size in json.loads(buffer[8:end].to_pybytes()):
        start = end + -end % 8
        named[name] = np.frombuffer(buffer, dtype, size, start)
        end = start + named[name].nbytes
    return named


def compress_doubles(values: np.ndarray) -> bytes:
    """Doubles, without loss, in about seven bytes each. The two bytes with sign and exponent are entropy-coded.

    A shuffle's usual codec only finds repeats, so it gains nothing from the few values that those bytes take.
    """
    doubles = np.ascontiguousarray(values, "<f8").reshape(-1).view(DOUBLE_PARTS_DTYPE)
    low, middle, *leading = (doubles[name].copy() for name in DOUBLE_PARTS_DTYPE.names)
    coded = [pa.compress(field, "zstd") for field in leading]
    return b"".join(
        [np.array([len(doubles), len(coded[0])], "<i4"), low, middle, *coded]
    )


def decompress_doubles(buffers: Sequence[pa.Buffer]) -> np.ndarray:
    """The doubles in cells of :func:`squeezed`, end to end."""
    headers = [np.frombuffer(buffer, "<i4", 2).tolist() for buffer in buffers]
    doubles = np.empty(sum(size for size, _ in headers), DOUBLE_PARTS_DTYPE)
    done = 0
    for buffer, (size, n_coded) in zip(buffers, headers):
        ends = list(accumulate([8, 4 * size, 2 * size, n_coded]))
        low, middle, *coded = (
            buffer[start:end] for start, end in pairwise([*ends, len(buffer)])
        )
        part = doubles[done : (done := done + size)]
        for name, field in zip(
            DOUBLE_PARTS_DTYPE.names,
            [low, middle, *(pa.decompress(field, size, "zstd") for field in coded)],
        ):
            part[name] = np.frombuffer(field, DOUBLE_PARTS_DTYPE[name])
    return doubles.view("<f8")


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Whole numbers from zero up in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, of which there is at least one, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def find_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and how long it is."""
    is_start = np.ones(len(sorted_keys), dtype=bool)
    is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_keys))


def index_within_run(sorted_keys: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each run of equal keys."""
    return np.arange(len(sorted_keys)) - np.repeat(*find_runs(sorted_keys))


def iter_slices(size: int, step: int) -> Iterator[slice]:
    step = max(1, step)
    return (slice(start, start + step) for start in range(0, size, step))


def top_k_per_row(
    scores: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and 1-based position of the ``k`` highest finite scores of every row.

    Ties, after rounding to ``decimals`` if given, go to the lower column. The k-th highest of
    a row's stripe maxima is a cheap floor for its k-th highest score, so few need sorting.
    """
    n_rows, n_columns = scores.shape
    floor = np.full(n_rows, np.finfo(np.float64).min)
    stripes = max(4 * k, 64)
    if n_columns >= stripes:
        striped = scores[:, : n_columns - n_columns % stripes].reshape(
            n_rows, -1, stripes
        )
        kth_peak = np.partition(striped.max(axis=1), -k, axis=1)[:, -k]
        floor = np.maximum(
            floor, kth_peak if decimals is None else kth_peak - 10.0**-decimals
        )
    rows, columns = np.divmod(np.flatnonzero(scores >= floor[:, None]), n_columns)
    keys = scores[rows, columns]
    if decimals is not None:
        keys = np.rint(keys * 10.0**decimals)
    columns = columns[np.lexsort((-keys, rows))]
    places = index_within_run(rows)
    kept = places < k
    return rows[kept], columns[kept], (places[kept] + 1).astype(np.int32)
