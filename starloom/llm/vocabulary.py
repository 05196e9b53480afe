"""Helpers for locating and broadcasting tokenizer files, and a cache that avoids re-encoding words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_MODEL_BYTES = 256 << 20
MAX_CACHED_WORDS = 600_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file from the driver so that executors do not need a local copy."""
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large for a tokenizer: the limit is {MAX_MODEL_BYTES} bytes"
        )
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class WordCache:
    """Encodes texts pre-split at boundaries that no token can span, passing only uncached words to ``encode``.

    When full, the cache evicts its newest entries, since frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        cache = self._known
        uncached_words = list(set(chain.from_iterable(texts)).difference(cache))
        cache.update(zip(uncached_words, self._encode(uncached_words), strict=True))
        encoded = [b"".join(map(cache.__getitem__, words)) for words in texts]
        while len(cache) > MAX_CACHED_WORDS:
            cache.popitem()
        return encoded
