"""CSV layouts of the source files, and expressions that parse and validate their lines.

Spark's CSV reader accepts signs, padding, ``NaN`` and stray quotes, and does not report why it rejected
a line. The source formats are stricter, and every rejected line needs a rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    when,
)

from starloom.functions.ratings import is_valid_rating

BLANK = "blank"
HEADER = "header"
BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
OFF_SCALE = "off_scale"

# Matches one RFC 4180 field. Possessive quantifiers prevent a stack overflow on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


@dataclass(frozen=True)
class FieldType:
    sql_type: str
    pattern: str | None = None


INTEGER = FieldType("bigint", "[0-9]{1,18}")
OPTIONAL_INTEGER = FieldType("bigint", "[0-9]{0,18}")
DIGITS = FieldType("string", INTEGER.pattern)
RATING_VALUE = FieldType("double", r"[0-9]++(?:\.[0-9]++)?")
TEXT = FieldType("string")


@dataclass(frozen=True)
class CsvLayout:
    """Schema of a CSV file. If ``quoting`` is false, every comma is a delimiter."""

    header: str
    fields: Mapping[str, FieldType]
    quoting: bool = False
    extra_fields: bool = False


_RATING_FIELDS = {"user_id": INTEGER, "movie_id": INTEGER, "rating": RATING_VALUE}

RATINGS = CsvLayout(
    "userId,movieId,rating,timestamp", {**_RATING_FIELDS, "rated_at": INTEGER}
)
PROFILES = CsvLayout("userId,movieId,rating", _RATING_FIELDS)
MOVIES = CsvLayout(
    "movieId,title,genres", {"movie_id": INTEGER, "title": TEXT, "genres": TEXT}, True
)
TAGS = CsvLayout(
    "userId,movieId,tag,timestamp",
    {"user_id": INTEGER, "movie_id": INTEGER, "tag": TEXT, "tagged_at": INTEGER},
    quoting=True,
)
LINKS = CsvLayout(
    "movieId,imdbId,tmdbId",
    {"movie_id": INTEGER, "imdb_id": DIGITS, "tmdb_id": OPTIONAL_INTEGER},
    quoting=True,
)
# Training does not need timestamps, so any fields after the rating are ignored.
UNTIMED_RATINGS = replace(RATINGS, fields=_RATING_FIELDS, extra_fields=True)


def strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def parse_lines(
    lines_df: DataFrame, layout: CsvLayout, text: Column | None = None
) -> DataFrame:
    """Add the typed columns of ``layout`` and a ``problem`` column, which is null for valid lines.

    ``text`` is the column to parse and defaults to ``line`` with one trailing CR removed.
    Empty fields become null.
    """
    text = strip_trailing_cr(col("line")) if text is None else text
    # The generator acts as an optimizer barrier; without it, the split is re-evaluated for every reference.
    split_generator = inline(
        array(struct("text", _split_fields(layout.quoting).alias("fields")))
    )
    split_df = lines_df.withColumn("text", text).select(
        *lines_df.columns, split_generator
    )
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(layout.fields)
    }
    if layout.quoting:
        raw_fields = {name: _unquote(field) for name, field in raw_fields.items()}
    split_df = split_df.withColumns(raw_fields)

    is_well_formed = lit(True)
    for name, field_type in layout.fields.items():
        if field_type.pattern:
            is_well_formed &= col(name).rlike(rf"\A{field_type.pattern}\z")
    field_count_diff = size("fields") - len(layout.fields)
    reject_reason = (
        when(col("text").isNull() | (col("text") == ""), BLANK)
        .when(col("text") == layout.header, HEADER)
        .when(col("fields").isNull(), BAD_QUOTING)
        .when(
            field_count_diff < 0 if layout.extra_fields else field_count_diff != 0,
            FIELD_COUNT,
        )
        .when(~is_well_formed, BAD_VALUE)
    )
    if "rating" in layout.fields:
        reject_reason = reject_reason.when(
            ~is_valid_rating(col("rating").try_cast("double")), OFF_SCALE
        )
    typed_columns = (
        nullif(col(name), lit("")).try_cast(field_type.sql_type).alias(name)
        for name, field_type in layout.fields.items()
    )
    return split_df.select(
        *lines_df.columns, *typed_columns, reject_reason.alias("problem")
    )


def _split_fields(quoting: bool) -> Column:
    comma_split = split("text", ",")
    if not quoting:
        return comma_split
    fields = regexp_extract_all(
        concat("text", lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_valid_record = col("text").rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(col("text").rlike(r'\A[^"\r\n]*+\z'), comma_split).when(
        is_valid_record, fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
