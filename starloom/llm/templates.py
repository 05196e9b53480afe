"""Texts as templates, in which numbers, units and names are typed placeholders. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

# The scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN_PATTERNS = (
    rf"[a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++",
    r"\p{N}++(?:[.,]\p{N}++)*+",
    r"[\p{L}\p{M}%°\p{Sc}]",
    r"[-+*/=^<>×÷−](?=\s*+[\p{N}(])",
)
# English words for numbers and for units, words that open sentences without being names, and other function words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
UNIT_WORDS = """mm cm m km ft millimeter centimeter meter metre kilometer kilometre inch inches foot feet
    yard mile mg g kg lb oz gram kilogram pound ounce ton ml l liter litre gallon cup pint second minute
    hour day week month year mph kph dollar cent euro usd eur percent degree""".split()
SENTENCE_STARTERS = """After All An And As At Before But By Each Every Find For From How If In It Let On So That The
    Then There These They This To We What When Where Which While Who Why With You""".split()
FUNCTION_WORDS = """a about are be been can did do does had has have he her his i into is its many more
    much no not of or she than their was were will""".split()
NUMBER, UNIT, NAME = "#number", "#unit", "#name"


def with_template(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by two arrays of equal length: its lower-cased ``tokens`` and its ``template``.

    Tokens are words, single characters of unspaced scripts, numbers, and the arithmetic signs before
    a number. A name is a capitalised word, and a unit is a sign such as ``%`` or a unit's name after
    a number. A text without tokens has one empty one.
    """
    tokens = array_join(
        regexp_extract_all("text", lit(f" ?+({'|'.join(TOKEN_PATTERNS)})")), " "
    )
    rows = rows.withColumn("text", concat(lit(" "), tokens, lit(" ")))
    template = col("text")
    for placeholder, pattern in (
        (NUMBER, rf"\p{{N}}[^ ]*+|(?i:{_build_alternation(NUMBER_WORDS)})"),
        (UNIT, rf"[%°\p{{Sc}}]|(?<={NUMBER} )(?i:{_build_alternation(UNIT_WORDS)}s?)"),
        (
            NAME,
            rf"(?=\p{{Lu}}\p{{Ll}})(?!{_build_alternation(SENTENCE_STARTERS)} )[^ ]++",
        ),
    ):
        template = regexp_replace(template, f" (?:{pattern})(?= )", f" {placeholder}")
    arrays = {"tokens": col("text"), "template": template}
    return rows.withColumns(
        {name: split(lower(trim(text)), " ") for name, text in arrays.items()}
    ).drop("text")


def is_slot(token: Column) -> Column:
    return token.startswith("#")


def is_informative(token: Column) -> Column:
    """Whether a template token says anything about which text this is."""
    return ~is_slot(token) & ~token.isin(
        [*map(str.lower, SENTENCE_STARTERS), *FUNCTION_WORDS]
    )


def _build_alternation(words: list[str]) -> str:
    """An alternation by first letters, which a regex engine rejects sooner than a flat one."""
    initials = sorted({word[0] for word in words})
    tails = (
        "|".join(word[1:] for word in words if word[0] == initial)
        for initial in initials
    )
    return (
        "(?:"
        + "|".join(
            f"{initial}(?:{tail})"
            for initial, tail in zip(initials, tails, strict=True)
        )
        + ")"
    )
