"""SentencePiece normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mirrorproof.llm.arrays import counts_to_offsets, expand_run_lengths

SPACE = ord(" ")
SPACE_MARK = "▁".encode()

# Protobuf field numbers in the model file, and the enum value for user-defined pieces.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, LENGTH_DELIMITED = 0, 2
FIXED_BYTES = {1: 8, 5: 4}


class CharacterMap:
    """Compiled rules: a double-array trie of byte strings, then null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self.label = units & 0x800000FF
        self.ends_rule = (units & 0x100) != 0
        self.offset = (units >> 10) << ((units & 0x200) >> 6)
        self.value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(self, source: np.ndarray, starts: np.ndarray):
        """Return the longest match length (0 if none) and its replacement offset for each start."""
        lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active_idx = np.arange(len(starts))
        nodes = np.full(len(starts), self.offset[0])
        depth = 0
        # No rule contains a null byte, so a trailing null sentinel ends every traversal.
        padded = np.append(source, np.uint8(0))
        while len(active_idx):
            labels = padded[starts[active_idx] + depth]
            nodes ^= labels
            has_child = (labels != 0) & (self.label[nodes] == labels)
            active_idx = active_idx[has_child]
            nodes = nodes[has_child]
            depth = depth + 1
            is_match = self.ends_rule[nodes]
            nodes ^= self.offset[nodes]
            lengths[active_idx[is_match]], replacement_offsets[active_idx[is_match]] = (
                depth,
                self.value[nodes[is_match]],
            )
        return lengths, replacement_offsets

    def replacement_lengths(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte lengths of the replacements at ``offsets``."""
        return self.terminators[np.searchsorted(self.terminators, offsets)] - offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies the normalisation configured in a SentencePiece model."""

    compiled_map: bytes
    user_symbols: tuple[bytes, ...]
    adds_dummy_space: bool
    dummy_is_suffix: bool
    collapses_spaces: bool
    escapes_spaces: bool

    @classmethod
    def of_model(cls, model: bytes) -> "Normalizer":
        """Read the normalisation settings from a serialised model."""
        fields = list(_iter_protobuf_fields(model))

        def parse_submessage(field_number: int) -> dict:
            return dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for number, value in fields if number == field_number
                    )
                )
            )

        pieces = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == PIECES
        )
        spec = parse_submessage(NORMALIZER_SPEC)
        return cls(
            compiled_map=spec.get(CHARACTER_MAP, b""),
            user_symbols=tuple(
                p[PIECE_TEXT] for p in pieces if p.get(PIECE_TYPE) == USER_DEFINED
            ),
            adds_dummy_space=bool(spec.get(ADD_DUMMY_PREFIX, True)),
            dummy_is_suffix=bool(
                parse_submessage(TRAINER_SPEC).get(WHITESPACE_AS_SUFFIX)
            ),
            collapses_spaces=bool(spec.get(REMOVE_EXTRA_WHITESPACES, True)),
            escapes_spaces=bool(spec.get(ESCAPE_WHITESPACES, True)),
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus an end offset."""
        starts, output, source_offsets = self._rewrite(text)
        content_start = 0
        if self.collapses_spaces:
            content_start = _find_first_non_space(starts, output, source_offsets)
            keep_mask = _collapse_spaces_mask(output == SPACE, source_offsets)
            output = output[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if not text or content_start is None:
            return b"", np.zeros(1, np.int32)

        space = SPACE_MARK if self.escapes_spaces else b" "
        normalized = output.tobytes().replace(b" ", space)
        source_offsets = np.repeat(
            source_offsets, 1 + (output == SPACE) * (len(space) - 1)
        )
        source_offsets = np.append(source_offsets, np.int32(len(text)))
        if self.adds_dummy_space and not self.dummy_is_suffix:
            prefix_offsets = np.full(len(space), content_start, np.int32)
            normalized = space + normalized
            source_offsets = np.concatenate((prefix_offsets, source_offsets))
        if self.collapses_spaces:
            normalized = normalized.decode().rstrip(space.decode()).encode()
            source_offsets = source_offsets[: len(normalized) + 1]
        if self.adds_dummy_space and self.dummy_is_suffix:
            normalized = normalized + space
            source_offsets = np.pad(source_offsets, (0, len(space)), "edge")
        return normalized, source_offsets

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rewrite the text in segments: the longest user symbol, else rule, else one character.

        Returns the segment start offsets, the output bytes, and each output byte's segment start.
        """
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((source & 0xC0) != 0x80).astype(np.int32)
        lengths = np.diff(starts, append=np.int32(len(source)))
        if not self.compiled_map and not self.user_symbols:
            return starts, source, np.repeat(starts, lengths)

        replacement_offsets = np.full(len(starts), -1)
        if self.compiled_map:
            rule_lengths, rule_offsets = self._map.longest_rules(source, starts)
            lengths = np.where(rule_lengths, rule_lengths, lengths)
            replacement_offsets = np.where(rule_lengths, rule_offsets, -1)
        for symbol in self._symbols.finditer(text) if self.user_symbols else ():
            segment = np.searchsorted(starts, symbol.start())
            lengths[segment], replacement_offsets[segment] = len(symbol[1]), -1
        keep_mask = _non_overlapping_mask(starts, lengths)
        starts = starts[keep_mask]
        sizes = lengths[keep_mask]
        replacement_offsets = replacement_offsets[keep_mask]

        if (replacement_offsets >= 0).any():
            sizes[replacement_offsets >= 0] = self._map.replacement_lengths(
                replacement_offsets[replacement_offsets >= 0]
            )
        segments, positions = expand_run_lengths(sizes)
        output = source.take(starts[segments] + positions, mode="clip")
        if (is_replaced := replacement_offsets[segments] >= 0).any():
            output[is_replaced] = self._map.replacements[
                (replacement_offsets[segments] + positions)[is_replaced]
            ]
        return starts, output, starts[segments]

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self.compiled_map)

    @cached_property
    def _symbols(self) -> re.Pattern:
        longest_first = sorted(self.user_symbols, key=len, reverse=True)
        return re.compile(b"(?=(%s))" % b"|".join(map(re.escape, longest_first)))


def without_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for use on already normalised text."""
    flag_fields = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    tags = [
        CHARACTER_MAP << 3 | LENGTH_DELIMITED,
        *(field << 3 | VARINT for field in flag_fields),
    ]
    overrides = b"".join(bytes((tag, 0)) for tag in tags)
    # In protobuf, later occurrences of a field override earlier ones.
    return (
        model
        + bytes((NORMALIZER_SPEC << 3 | LENGTH_DELIMITED, len(overrides)))
        + overrides
    )


def _non_overlapping_mask(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping segments from left to right."""
    keep_mask = np.ones(len(starts), bool)
    next_segment = np.searchsorted(starts, starts + lengths)
    for segment in np.flatnonzero(next_segment > np.arange(1, len(starts) + 1)):
        if keep_mask[segment]:
            keep_mask[segment + 1 : next_segment[segment]] = False
    return keep_mask


def _find_first_non_space(
    starts: np.ndarray, output: np.ndarray, source_offsets: np.ndarray
):
    """Return the start of the first segment that does not normalise to a single space, or None."""
    output_starts = np.searchsorted(source_offsets, starts)
    output_ends = np.searchsorted(source_offsets, starts, "right")
    is_single_space = (output_ends - output_starts == 1) & (
        np.append(output, 0)[output_starts] == SPACE
    )
    return next(iter(starts[~is_single_space]), None)


def _collapse_spaces_mask(
    is_space: np.ndarray, source_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask that drops a segment's leading spaces at the text start or after a space."""
    segment_start = np.searchsorted(source_offsets, source_offsets)
    non_spaces_before = counts_to_offsets(~is_space)
    is_leading_space = non_spaces_before[1:] == non_spaces_before[segment_start]
    return ~(is_leading_space & np.append(True, is_space)[segment_start])


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == VARINT:
            yield field_number, read_varint()
        else:
            size = (
                read_varint()
                if wire_type == LENGTH_DELIMITED
                else FIXED_BYTES[wire_type]
            )
            yield field_number, message[position : position + size]
            position += size
