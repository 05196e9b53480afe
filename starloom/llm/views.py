"""Extract hashed binary features for two views of a page: its text content and its metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.texts import (
    GOLDEN,
    TokenizedTexts,
    distinct,
    hash_values,
    mix64,
    to_utf8_bytes,
)

# The lowest bit of a feature hash identifies its view.
CONTENT, METADATA = 0, 1
PUNCTUATION = string.punctuation.encode()
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    PUNCTUATION,
)
STEM_PREFIX_LENGTHS = (4, 6)
# Additive smoothing: ratios include a few plain pseudo-words so that very short pages do not get extreme values.
DAMPING_WORDS, DAMPING_BYTES = 8, 48
RATIO_BIN_EDGES = 2.0 ** np.arange(-7, 0, 0.5)
SIZE_BIN_EDGES = 2.0 ** np.arange(1, 15)


@dataclass(frozen=True)
class SparseFeatures:
    """Binary features in COO format: page ``pages[i]`` has feature ``hashes[index[i]]``, with no duplicate pairs."""

    hashes: np.ndarray
    pages: np.ndarray
    index: np.ndarray


def extract_features(texts: pa.Array, attributes: pa.ListArray) -> SparseFeatures:
    """Extract both views for a batch of pages. ``attributes`` holds hashed metadata such as source and language."""
    words = TokenizedTexts.of(to_utf8_bytes(texts), lower=False)
    vocab_size = max(len(words.vocabulary), 1)
    word_pages, word_codes = np.divmod(
        distinct(words.owners() * vocab_size + words.codes), vocab_size
    )
    content_hashes = _hash_content_features(words.vocabulary)
    metadata_pages, metadata_hashes = _metadata(
        words, np.bincount(word_pages, minlength=len(texts)), attributes
    )
    tagged_hashes = np.append(
        content_hashes << 1 | CONTENT, metadata_hashes << 1 | METADATA
    ).view(np.int64)
    hashes, index = np.unique(tagged_hashes, return_inverse=True)
    content_pairs = (
        word_pages * len(hashes)
        + index[: content_hashes.size].reshape(content_hashes.shape)[:, word_codes]
    )
    pairs = distinct(
        np.append(
            content_pairs, metadata_pages * len(hashes) + index[content_hashes.size :]
        )
    )
    return SparseFeatures(hashes, *np.divmod(pairs, len(hashes)))


def _hash_content_features(vocabulary: list[bytes]) -> np.ndarray:
    """Hash each word's lowercased, punctuation-stripped form, that form's prefixes, and the word's raw 2-byte suffix."""
    normalised_words = [word.lower().strip(PUNCTUATION) for word in vocabulary]
    stems = ([word[:size] for word in normalised_words] for size in STEM_PREFIX_LENGTHS)
    form_hashes = np.stack(
        [
            hash_values(form)
            for form in (normalised_words, *stems, [word[-2:] for word in vocabulary])
        ]
    )
    return form_hashes + np.arange(len(form_hashes), dtype=np.uint64)[:, None] * GOLDEN


def _metadata(
    words: TokenizedTexts, n_distinct: np.ndarray, attributes: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return page indices and feature hashes for the attributes and for size and layout metrics thresholded per bin edge."""
    starts = words.text_starts[:-1]
    n_bytes = np.diff(words.text_starts)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def count_characters(characters: bytes) -> np.ndarray:
        lookup_table = bytes(byte in characters for byte in range(256))
        return np.add.reduceat(
            np.frombuffer(words.data.tobytes().translate(lookup_table), np.uint8),
            starts,
            dtype=np.int64,
        )

    word_pages = words.owners()
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        word_pages[1:] == word_pages[:-1]
    )
    n_adjacent_repeats = np.bincount(
        word_pages[1:][is_adjacent_repeat], minlength=len(starts)
    )
    ratios = [
        count_characters(characters) / (n_bytes + DAMPING_BYTES)
        for characters in CHARACTER_CLASSES
    ]
    ratios += [
        n / (n_words + DAMPING_WORDS)
        for n in (n_distinct + DAMPING_WORDS, n_adjacent_repeats)
    ]
    ratios += [(n_words + DAMPING_WORDS) / (n_bytes + DAMPING_BYTES)]
    sizes = [n_words, n_words / count_characters(b"\n")]
    indicators = [ratio[:, None] >= RATIO_BIN_EDGES for ratio in ratios] + [
        size[:, None] >= SIZE_BIN_EDGES for size in sizes
    ]
    indicators = np.hstack(indicators)
    indicator_hashes = mix64(
        (2 * np.arange(1, indicators.shape[1] + 1) + indicators).astype(np.uint64)
    )
    pages = np.arange(len(starts))
    return (
        np.append(
            pages.repeat(indicators.shape[1]), pages.repeat(np.diff(attributes.offsets))
        ),
        np.append(indicator_hashes, attributes.flatten().to_numpy().view(np.uint64)),
    )
