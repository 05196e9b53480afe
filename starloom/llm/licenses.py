"""License notice detection using dictionary compression.

Text around license keywords (cues) is compressed with each notice as a raw Zstandard dictionary.
If a notice is present, its dictionary saves most of the bytes needed to encode it, so notices are
ranked by that fraction. The top candidates are then verified with a word-level diff, and the
differences are reported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.license_notices import build_standard_notices
from starloom.llm.texts import doc_id, split_batches, sanitized_text

CUE_PATTERN = r"(?i)licen[cs]e|copyright|reserved|permission|redistribut|unencumbered|creative\W+commons|\bcc[ -]?(?:by|0)\b"
# A version number such as 2.1 is treated as a single word.
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+(?:(?<=[0-9])\.[0-9]+)*")
WORD_TAIL_PATTERN = re.compile(rb"\S{0,32}")
# Negative levels disable entropy coding of literals, so the size reduction reflects only matched bytes.
COMPRESSION_LEVEL = -1
# The compressor skips matches in the last bytes of a dictionary or block, so pad both, with different bytes.
# The block padding must be compressible, or the fixed overhead of the first match would mask a short notice.
DICTIONARY_PADDING = bytes(range(1, 13))
BLOCK_PADDING = bytes(48)
MIN_REDUCTION, MIN_SIMILARITY = 0.3, 0.8
FINDING_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("reduction", pa.float64()),
        ("similarity", pa.float64()),
        ("missing", pa.list_(pa.string())),
        ("added", pa.list_(pa.string())),
    ]
)

_Match = tuple[int, int, float, list[str], list[str]]


class LicenseFinding(NamedTuple):
    license: str
    start: int
    end: int
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Return ``doc_id, licenses, findings`` per document. Both arrays are empty if no notice is found.

    ``notices`` holds (license name, notice text) pairs and defaults to the standard notices. Each
    text must match the regex ``cue_pattern``. Matching ignores case, punctuation and line breaks.
    A finding contains the byte span, the fraction of the notice's size saved by compression, the
    text ``similarity``, and the ``missing`` and ``added`` phrases. Overlapping notices are resolved
    by the most matching words, with ties broken by license name. Every occurrence of a repeated
    notice is reported. No shuffle is required.
    """
    notices = list(build_standard_notices() if notices is None else notices)
    if names_without_cue := [
        name for name, notice_text in notices if not re.search(cue_pattern, notice_text)
    ]:
        raise ValueError(
            f"No cue word would lead to the notices of {names_without_cue}"
        )
    schema = pa.schema([("doc_id", pa.int64()), ("findings", pa.list_(FINDING_TYPE))])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, cue_pattern)
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.binary())
            cue_mask = pc.match_substring_regex(texts, cue_pattern).to_pylist()
            findings = [
                scanner.scan(texts[row].as_py()) if has_cue else []
                for row, has_cue in enumerate(cue_mask)
            ]
            yield pa.record_batch([batch["doc_id"], findings], schema)

    findings_df = docs_df.select(doc_id(), sanitized_text()).mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )
    return findings_df.select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


@dataclass(frozen=True)
class _NoticeTemplate:
    """A preprocessed notice. ``full_saving`` is the bytes its dictionary saves on the notice itself."""

    license: str
    words: list[bytes]
    required: list[bytes]
    compressor: zstandard.ZstdCompressor
    full_saving: int


class LicenseScanner:
    """Finds notices in text. Templates are grouped by search radius, so short notices use short blocks."""

    def __init__(self, notices: Sequence[tuple[str, str]], cue_pattern: str) -> None:
        self._cues = re.compile(cue_pattern.encode())
        self._plain = _build_compressor(None)
        self._by_reach: dict[int, list[_NoticeTemplate]] = {}
        for name, notice_text in notices:
            words = _words(notice_text.encode())
            required_phrases = [
                _join_words(_words(phrase))
                for phrase in re.findall(rb"\{([^}]*)\}", notice_text.encode())
            ]
            notice = _join_words(words)
            compressor = _build_compressor(notice)
            bytes_saved = _compressed_size(self._plain, notice) - _compressed_size(
                compressor, notice
            )
            templates = self._by_reach.setdefault(2 << len(notice).bit_length(), [])
            templates.append(
                _NoticeTemplate(
                    name, words, required_phrases, compressor, max(bytes_saved, 1)
                )
            )

    def scan(self, text: bytes) -> list[LicenseFinding]:
        """Return the non-overlapping notices in ``text``, ordered by position."""
        cue_offsets = [cue.start() for cue in self._cues.finditer(text)]
        candidates = []
        for radius, templates in self._by_reach.items():
            for start, end in _iter_candidate_blocks(text, cue_offsets, radius):
                candidates += self._scan_block(text[start:end], start, templates)
        findings: list[LicenseFinding] = []
        for _, finding in sorted(
            candidates,
            key=lambda candidate: (
                -candidate[0],
                candidate[1].license,
                candidate[1].start,
            ),
        ):
            index = bisect(findings, finding.start, key=lambda other: other.start)
            neighbours = findings[max(index - 1, 0) : index + 1]
            if all(
                finding.end <= other.start or other.end <= finding.start
                for other in neighbours
            ):
                findings.insert(index, finding)
        return findings

    def _scan_block(
        self, block: bytes, offset: int, templates: list[_NoticeTemplate]
    ) -> Iterator[tuple[int, LicenseFinding]]:
        """Yield (net matching word count, finding) for each verified match, by descending size reduction."""
        words, spans = _words(block), None
        scored_templates = zip(
            self._reductions(words, templates), templates, strict=True
        )
        for reduction, template in sorted(scored_templates, key=lambda pair: -pair[0]):
            if reduction < MIN_REDUCTION:
                break
            for first, stop, similarity, missing, added in self._occurrences(
                template, words
            ):
                spans = spans or [
                    word_match.span() for word_match in WORD_PATTERN.finditer(block)
                ]
                start = offset + spans[first][0]
                end = offset + spans[stop - 1][1]
                (match_reduction,) = self._reductions(words[first:stop], [template])
                n_matching = len(template.words) - sum(
                    len(phrase.split()) for phrase in missing + added
                )
                yield n_matching, LicenseFinding(
                    template.license,
                    start,
                    end,
                    match_reduction,
                    similarity,
                    missing,
                    added,
                )

    def _occurrences(
        self, template: _NoticeTemplate, words: list[bytes]
    ) -> Iterator[_Match]:
        """Verify the notice around its longest exact match, then search each side that still meets ``MIN_REDUCTION``."""
        stack = [(0, len(words))]
        while stack:
            first, stop = stack.pop()
            segment = words[first:stop]
            if (
                not _has_required_phrases(template, segment)
                or self._reductions(segment, [template])[0] < MIN_REDUCTION
            ):
                continue
            seed = SequenceMatcher(
                None, segment, template.words, autojunk=False
            ).find_longest_match()
            start, end, *diff = _verify_match(template, segment, seed) or (
                seed.a,
                seed.a + seed.size,
            )
            if diff:
                yield first + start, first + end, *diff
            if seed.size:
                stack += (first, first + start), (first + end, stop)

    def _reductions(
        self, words: list[bytes], templates: list[_NoticeTemplate]
    ) -> list[float]:
        block = _join_words(words)
        baseline_size = _compressed_size(self._plain, block)
        return [
            (baseline_size - _compressed_size(template.compressor, block))
            / template.full_saving
            for template in templates
        ]


def _iter_candidate_blocks(
    text: bytes, cue_offsets: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield bounded byte ranges ending on word boundaries, so that the text within ``radius`` of any cue fits in one."""
    covered_until = 0
    for cue_offset in cue_offsets:
        if cue_offset >= covered_until:
            covered_until = cue_offset + radius
            yield max(0, cue_offset - radius), WORD_TAIL_PATTERN.match(
                text, min(covered_until + radius, len(text))
            ).end()


def _verify_match(
    template: _NoticeTemplate, words: list[bytes], seed: Match
) -> _Match | None:
    """Return the word range, similarity and diff of the notice around the exact match ``seed``, or None if rejected."""
    expected = template.words
    margin = int(len(expected) * (1 / MIN_SIMILARITY - 1)) + 1
    offset = max(0, seed.a - seed.b - margin)
    window = words[offset : seed.a - seed.b + len(expected) + margin]
    opcodes = SequenceMatcher(None, window, expected, autojunk=False).get_opcodes()
    equal_spans = [
        (first, stop) for tag, first, stop, _, _ in opcodes if tag == "equal"
    ]
    if not equal_spans:
        return None
    start, end = equal_spans[0][0], equal_spans[-1][1]
    missing = [
        expected[first:stop]
        for tag, _, _, first, stop in opcodes
        if tag != "equal" and first < stop
    ]
    added = [
        window[first:stop]
        for tag, first, stop, _, _ in opcodes
        if tag != "equal" and start < first < stop < end
    ]
    similarity = (len(expected) - sum(map(len, missing))) / (
        len(expected) + sum(map(len, added))
    )
    if similarity < MIN_SIMILARITY or not _has_required_phrases(
        template, window[start:end]
    ):
        return None
    phrases = (
        [b" ".join(phrase).decode(errors="replace") for phrase in side]
        for side in (missing, added)
    )
    return offset + start, offset + end, similarity, *phrases


def _has_required_phrases(template: _NoticeTemplate, words: list[bytes]) -> bool:
    joined = _join_words(words)
    return all(phrase in joined for phrase in template.required)


def _words(text: bytes) -> list[bytes]:
    return WORD_PATTERN.findall(text.lower().replace(b"licence", b"license"))


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _compressed_size(compressor: zstandard.ZstdCompressor, block: bytes) -> int:
    return len(compressor.compress(block + BLOCK_PADDING))


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed parameters, so sizes with and without a dictionary are comparable."""
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary + DICTIONARY_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=1 << 14, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
