"""Column expressions for ratings: validation, date fields and deterministic hash bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
)

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0
MAX_TIMESTAMP = 4_000_000_000
SECONDS_PER_DAY = 86_400

ENTITY_KINDS = ("user", "movie")
USER_MOVIE_KEY = ["user_id", "movie_id"]


def explode_user_and_movie() -> Column:
    """Explode each row into two ``kind, id`` rows, one for its user and one for its movie."""
    entities = (
        struct(lit(kind).alias("kind"), col(key).alias("id"))
        for kind, key in zip(ENTITY_KINDS, USER_MOVIE_KEY)
    )
    return inline(array(*entities))


def is_valid_rating(rating: Column | None = None) -> Column:
    """Return true for ratings from 0.5 to 5, false for other numbers and NaN, and null for null."""
    return (col("rating") if rating is None else rating).between(MIN_RATING, MAX_RATING)


def clip_to_scale(rating: Column) -> Column:
    return least(greatest(rating, lit(MIN_RATING)), lit(MAX_RATING))


def liked() -> Column:
    return col("rating").between(LIKE_THRESHOLD, MAX_RATING)


def has_valid_timestamp() -> Column:
    """Return whether ``rated_at`` is a plausible timestamp rather than a placeholder, or null if it is null."""
    return col("rated_at").between(1, MAX_TIMESTAMP)


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Perform integer division without losing precision on 64-bit values."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value, lit(divisor))


def utc_day() -> Column:
    """Return the UTC date of ``rated_at`` regardless of session time zone, or null for an invalid timestamp."""
    epoch_days = integer_divide("rated_at", SECONDS_PER_DAY)
    return when(has_valid_timestamp(), date_from_unix_date(epoch_days.cast("int")))


def utc_month() -> Column:
    return trunc(utc_day(), "month")


def hash_bucket(*id_cols: str, seed: int = 0, buckets: int = 10) -> Column:
    """Assign a deterministic bucket from the seed and the id columns, reproducible in any engine.

    The bucket is the first 32 bits of the MD5 of ``seed:id:id``, modulo ``buckets``.
    """
    digest = md5(
        concat_ws(":", lit(str(seed)), *(col(name).cast("string") for name in id_cols))
    )
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def assign_block(*keys: Column | str, blocks: int) -> Column:
    """Hash-partition keys evenly into block ids from 0 to ``blocks - 1``."""
    return pmod(xxhash64(*keys), lit(blocks)).cast("int")
