"""Multi-hop aggregation that returns corpus-wide sums for each sender's keys, using few, large shuffle rows.

Keys are 64-bit hashes, range-partitioned into buckets. If every sender wrote to every bucket, the row
count would grow quadratically with the corpus and each row would hold only a few keys. Instead, addresses
are multi-digit numbers, and each hop sets one digit to match the key's bucket. A relay merges incoming
requests, forwards them as a single sender, and later routes the responses back. Each sender writes at
most ``MAX_FAN`` rows, and a hot key reaches its bucket at most that many times.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starloom.functions import arrays
from starloom.llm.texts import mix64, factorize_hashes, sizes_to_offsets

MAX_FAN = 256
REQUEST_SCHEMA = "address long, sender long, keys binary, amounts binary"
RESPONSE_SCHEMA = "address long, sender long, amounts binary, n_credited long"


@dataclass(frozen=True)
class AggregationNetwork:
    """Routes keys to ``fan ** n_hops`` buckets, where ``fan`` is the fan-out per hop."""

    fan: int
    n_hops: int

    @classmethod
    def of(cls, n_buckets: int) -> AggregationNetwork:
        """Create a network with at least ``n_buckets`` buckets and as few hops as possible."""
        n_hops = next(n for n in count(1) if MAX_FAN**n >= n_buckets)
        return cls(min(MAX_FAN, ceil(n_buckets ** (1 / n_hops))), n_hops)

    def ask(
        self, sender: int, keys: np.ndarray, amounts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows for sorted, distinct ``keys``. ``amounts`` has one row per metric to sum."""
        n_buckets = self.fan**self.n_hops
        stride = self.fan ** (self.n_hops - 1 - hop)
        source_address = (
            sender if hop else int(mix64(np.array([sender], np.uint64))[0]) % n_buckets
        )
        bucket_prefixes = ((keys >> 32) * (n_buckets // stride) >> 32).view(np.int64)
        starts, sizes = arrays.find_runs(bucket_prefixes)
        runs = [
            slice(start, start + size)
            for start, size in zip(starts, sizes, strict=True)
        ]
        key_deltas = (np.diff(keys[None, run], prepend=np.uint64(0)) for run in runs)
        return pa.table(
            {
                "address": source_address
                + (
                    bucket_prefixes[starts] % self.fan
                    - source_address // stride % self.fan
                )
                * stride,
                "sender": np.full(len(runs), sender),
                "keys": pa.array(map(compact, key_deltas), pa.binary()),
                "amounts": pa.array(
                    (compact(amounts[:, run]) for run in runs), pa.binary()
                ),
            }
        )

    def answer(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row per request. Decode a sender's rows with :func:`read_responses`."""

        def aggregate_requests(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return merged.replies(np.vstack([merged.sums[0] > 0, merged.sums]))

        def forward_requests(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return self.ask(
                group["address"][0].as_py(), merged.keys, merged.sums, hop + 1
            )

        def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return merged.replies(read_responses(responses, 1 + len(merged.sums)))

        requests_by_address = requests.groupBy("address")
        if hop + 1 == self.n_hops:
            return requests_by_address.applyInArrow(aggregate_requests, RESPONSE_SCHEMA)
        responses_df = self.answer(
            requests_by_address.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return requests_by_address.cogroup(responses_df.groupBy("sender")).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )


def read_responses(responses: pa.Table, n_rows: int) -> np.ndarray:
    """Decode one sender's responses into ``n_rows`` rows with a column per key: a *credited* flag, then the sums.

    Each key with a non-zero first sum is credited to exactly one sender. Rows that were not requested are zero-filled.
    """
    matrices = [
        decompress_matrix(payload)[:n_rows].astype(np.int64)
        for payload in responses.sort_by("address")["amounts"].to_pylist()
    ]
    combined = np.hstack(matrices) if matrices else np.zeros((0, 0), np.int64)
    return np.pad(combined, ((0, n_rows - len(combined)), (0, 0)))


class _MergedRequests:
    """The merged requests for one address. Sorting by sender keeps credits deterministic across task retries."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests.sort_by("sender")
        keys_per_request = [
            np.cumsum(decompress_matrix(payload), dtype=np.uint64)
            for payload in self._requests["keys"].to_pylist()
        ]
        self._bounds = sizes_to_offsets([len(keys) for keys in keys_per_request])
        self.keys, self._firsts, self._numbers = factorize_hashes(
            np.concatenate(keys_per_request)
        )
        amounts = np.hstack(
            [
                decompress_matrix(payload)
                for payload in self._requests["amounts"].to_pylist()
            ]
        )
        self.sums = np.stack(
            [np.bincount(self._numbers, row) for row in amounts]
        ).astype(np.int64)

    def replies(self, results: np.ndarray) -> pa.Table:
        """Build each sender's response from the results for its keys, crediting only the first sender of each key."""
        expanded = arrays.downcast_unsigned(results).take(self._numbers, axis=1)
        expanded[0] = 0
        expanded[0, self._firsts] = results[0]
        sender_results = np.split(expanded, self._bounds[1:-1], axis=1)
        columns = {
            "amounts": list(map(compact, sender_results)),
            "n_credited": [int(result[0].sum()) for result in sender_results],
        }
        return pa.table(
            {name: self._requests[name] for name in ("address", "sender")} | columns
        )


def compact(rows: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers with zstd, splitting it into byte planes to group leading zeros."""
    rows = np.ascontiguousarray(arrays.downcast_unsigned(rows))
    byte_planes = rows.view(np.uint8).reshape(-1, rows.itemsize).T.tobytes()
    return bytes([len(rows), rows.itemsize]) + zstandard.compress(byte_planes, 1)


def decompress_matrix(payload: bytes) -> np.ndarray:
    n_rows, itemsize = payload[:2]
    byte_planes = np.frombuffer(zstandard.decompress(payload[2:]), np.uint8).reshape(
        itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(f"u{itemsize}").reshape(n_rows, -1)
