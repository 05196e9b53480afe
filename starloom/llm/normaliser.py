"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()
SPACE = ord(" ")

# Field numbers and enum values of the public SentencePiece model format.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
TRAINER_MODEL_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
BPE = 2
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5

RuleMatches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A precompiled character map: a double-array trie of source strings, followed by their replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = compiled[4 + trie_size :]
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF

    @property
    def is_empty(self) -> bool:
        return not len(self._labels)

    def longest_matches(self, data: np.ndarray) -> RuleMatches:
        """Map each offset where a rule matches to the length and replacement of the longest such rule.

        Trie traversal is vectorised over all character offsets, advancing one byte per step.
        """
        if self.is_empty:
            return {}
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children[0])
        matches = {}
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._labels[nodes] == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            for start, value in zip(
                starts[is_terminal].tolist(),
                self._values[nodes[is_terminal]].tolist(),
                strict=True,
            ):
                matches[start] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's normalisation settings. ``protected`` matches its user-defined symbols."""

    rules: CharacterMap
    protected: re.Pattern[bytes] | None
    add_dummy_space: bool
    remove_extra_spaces: bool
    space_as_suffix: bool
    is_bpe: bool

    @classmethod
    def of(cls, model: bytes) -> Normaliser:
        specs: dict[int, dict] = {MODEL_TRAINER: {}, MODEL_NORMALIZER: {}}
        user_symbols = []
        for field_number, message in _iter_protobuf_fields(model):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))
            elif (
                field_number == MODEL_PIECES
                and bytes([PIECE_TYPE << 3, USER_DEFINED]) in message
            ):
                if (piece := dict(_iter_protobuf_fields(message))).get(
                    PIECE_TYPE
                ) == USER_DEFINED:
                    user_symbols.append(piece[PIECE_TEXT])
        trainer_spec = specs[MODEL_TRAINER]
        normaliser_spec = specs[MODEL_NORMALIZER]
        if not normaliser_spec.get(ESCAPE_SPACES, True):
            raise ValueError(
                "Models that leave white space unescaped are not supported"
            )
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        return cls(
            rules=CharacterMap(normaliser_spec.get(CHARACTER_MAP, b"")),
            protected=(
                re.compile(b"(?=(%s))" % symbol_pattern) if user_symbols else None
            ),
            add_dummy_space=bool(normaliser_spec.get(ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normaliser_spec.get(REMOVE_EXTRA_SPACES, True)),
            space_as_suffix=bool(trainer_spec.get(TRAINER_SPACE_AS_SUFFIX)),
            is_bpe=trainer_spec.get(TRAINER_MODEL_TYPE) == BPE,
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each of its bytes, plus the end offset.

        All bytes of a character or replacement map to the start of its source span.
        """
        matches = self._matches(text)
        data, offsets = _apply_replacements(text, matches)
        start = 0
        if self.remove_extra_spaces:
            while (leading_match := matches.get(start, (1, text[start : start + 1])))[
                1
            ] == b" ":
                start += leading_match[0]
            is_space = data == SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[np.append(keep_mask, True)]
        if start == len(text):
            return b"", offsets[-1:]
        normalised = data.tobytes().replace(b" ", SPACE_MARK)
        offsets = np.repeat(
            offsets, np.append(np.where(data == SPACE, len(SPACE_MARK), 1), 1)
        )
        if self.add_dummy_space and not self.space_as_suffix:
            normalised = SPACE_MARK + normalised
            offsets = np.insert(offsets, 0, [start] * len(SPACE_MARK))
        while self.remove_extra_spaces and normalised.endswith(SPACE_MARK):
            normalised = normalised[: -len(SPACE_MARK)]
            offsets = offsets[: -len(SPACE_MARK)]
        if self.add_dummy_space and self.space_as_suffix:
            normalised = normalised + SPACE_MARK
            offsets = np.append(offsets, offsets[-1:].repeat(len(SPACE_MARK)))
        return normalised, offsets

    def _matches(self, text: bytes) -> RuleMatches:
        matches = self.rules.longest_matches(np.frombuffer(text, np.uint8))
        if matches and self.protected:
            matches |= {
                match.start(): (len(match[1]), match[1])
                for match in self.protected.finditer(text)
            }
        return matches


def _apply_replacements(
    text: bytes, matches: RuleMatches
) -> tuple[np.ndarray, np.ndarray]:
    """Apply non-overlapping matches from left to right, returning the output bytes and their source offsets."""
    data = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(data) + 1, dtype=np.int32)
    if not text.isascii():
        offsets[:-1][data & 0xC0 == 0x80] = 0
        offsets = np.maximum.accumulate(offsets)
    if not matches:
        return data, offsets
    parts = []
    repeats = np.ones(len(offsets), np.int64)
    cursor = 0
    for start, (length, replacement) in sorted(matches.items()):
        if start >= cursor:
            parts += text[cursor:start], replacement
            cursor = start + length
            repeats[start], repeats[start + 1 : cursor] = len(replacement), 0
    return np.frombuffer(b"".join([*parts, text[cursor:]]), np.uint8), np.repeat(
        offsets, repeats
    )


def disable_normalisation(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Appending works because later protobuf fields override earlier ones."""
    spec = bytes(
        [
            CHARACTER_MAP << 3 | 2,
            0,
            ADD_DUMMY_PREFIX << 3,
            0,
            REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([MODEL_NORMALIZER << 3 | 2, len(spec)]) + spec


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1
