"""Column expressions for titles, genres and tags."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    floor,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

_YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)\z"


def genre_names() -> Column:
    """Split ``genres`` into distinct non-empty names sorted by code point, or an empty array if there are none."""
    names = split(coalesce("genres", lit("")), r"\|")
    return sort_array(array_distinct(array_remove(names, "")))


def release_year() -> Column:
    """Extract the parenthesized year at the end of ``title``, ignoring trailing spaces, or null if absent."""
    return regexp_extract(rtrim("title"), _YEAR_SUFFIX_PATTERN, 1).try_cast("int")


def release_decade() -> Column:
    """Return the decade of :func:`release_year`, e.g. ``1990s``, or null if there is no year."""
    return concat((floor(release_year() / 10) * 10).cast("string"), lit("s"))


def title_without_year() -> Column:
    return rtrim(regexp_replace(rtrim("title"), _YEAR_SUFFIX_PATTERN, ""))


def numbered_title() -> Column:
    """Format a list entry as ``position`` padded to width 2, a colon and the full ``title``."""
    return format_string("%2d: %s", "position", coalesce("title", lit("")))


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase a column and normalize it to Unicode NFC."""
    lowercased = lower(trim(col_name))
    non_ascii_text = when(octet_length(col_name) > length(col_name), lowercased)
    return coalesce(arrow_udf(_normalize_nfc, "string")(non_ascii_text), lowercased)


def _normalize_nfc(texts: pa.Array) -> pa.Array:
    """Apply NFC normalization once per distinct text in a batch. Spark has no built-in equivalent."""
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", text) for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
