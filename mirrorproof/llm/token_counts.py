"""Per-field and per-section token counts that sum to the document's token count.

Tokens can span section boundaries, so tokenising each section separately gives different tokens
from those a model sees. Instead, each document is encoded once and tokens are attributed by span.
"""

import base64
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from mirrorproof.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    find_run_offsets,
    to_struct_array,
    expand_run_lengths,
)
from mirrorproof.llm.frames import with_struct_fields
from mirrorproof.llm.tasks import broadcast_model, make_text_udf, text_or_empty

# How to attribute a token that overlaps several sections: to the first, to the last, to the one
# with most of its characters (ties go to the first), or to each in proportion to its overlap.
ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

RESULT_SCHEMA = """n_tokens bigint, unattributed_tokens bigint, section_tokens
    array<struct<start: bigint, end: bigint, tokens: double, crossing_tokens: bigint>>"""

# The pre-tokenisation pattern used to train GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# The pre-tokeniser cannot backtrack through a very long whitespace run. It would split before the
# run's last character anyway, so splitting the text there does not change any token.
LONG_RUN_THRESHOLD = 50_000
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_RUN_THRESHOLD},}}"
)

# (section count per text, flattened start offsets, flattened end offsets)
Sections = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: the contents of a tiktoken rank file, and its split pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Read a rank file. The file only needs to exist on the driver."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, treating special tokens as ordinary text."""
        runs = (
            LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > LONG_RUN_THRESHOLD
            else ()
        )
        split_points = [
            0,
            *(run.end() - 1 for run in runs if run.end() < len(text)),
            len(text),
        ]
        chunks = (text[start:end] for start, end in pairwise(split_points))
        return np.concatenate(
            [self._encoding.encode_to_numpy(chunk) for chunk in chunks]
        )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count per text and each token's start and end in the concatenated texts.

        Offsets are in code points. A token containing part of a character spans the whole character.
        """
        token_ids = [self.encode(text) for text in texts]
        offsets = counts_to_offsets(self._widths[np.concatenate(token_ids)])
        encoded = np.frombuffer("".join(texts).encode(), np.uint8)
        char_ends = np.cumsum((encoded & 0xC0) != 0x80, dtype=np.int32)
        return (
            np.array(list(map(len, token_ids))),
            char_ends[offsets[:-1]] - 1,
            char_ends[offsets[1:] - 1],
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.rank_file.strip().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        byte_lengths = np.zeros(max(self._ranks.values()) + 1, np.int32)
        byte_lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return byte_lengths


def count_by_sections(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    sections: Column | str,
    rule: str = "majority",
    text: Column | str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``section_tokens``, which has one entry per section in input order.

    ``sections`` is an array of structs with a ``start`` and an exclusive ``end`` in code points.
    Sections are clipped to the text, a null bound makes a section empty, and any overlap goes to
    the section that starts first. ``rule``, one of ``ATTRIBUTION_RULES``, attributes tokens that
    span several sections; ``crossing_tokens`` counts those that cross a section's boundaries.
    Tokens outside every section count as ``unattributed_tokens``, so the counts always sum to
    ``n_tokens``. A null text has no tokens, and a null array has no sections. Requires no shuffle.
    """

    def flatten_sections(
        texts: list[str], starts: pa.ListArray, ends: pa.ListArray
    ) -> Sections:
        counts = pc.list_value_length(starts).fill_null(0).to_numpy()
        starts, ends = starts.flatten(), ends.flatten()
        ends = pc.if_else(starts.is_valid(), ends, 0)
        return counts, starts.fill_null(0).to_numpy(), ends.fill_null(0).to_numpy()

    sections = col(sections) if isinstance(sections, str) else sections
    bounds = (sections[name].cast("array<bigint>") for name in ("start", "end"))
    return _with_token_counts(
        documents, vocabulary, rule, flatten_sections, text, *bounds
    )


def count_by_fields(
    records: DataFrame,
    vocabulary: ByteVocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Apply ``count_by_sections`` to ``fields`` joined by ``separator``, treating nulls as empty."""
    texts = [text_or_empty(field) for field in fields]
    sections = []
    start = lit(0)
    for text in texts:
        sections.append(
            struct(start.alias("start"), (start + length(text)).alias("end"))
        )
        start += length(text) + len(separator)
    joined_text = concat_ws(separator, *texts)
    return count_by_sections(records, vocabulary, array(*sections), rule, joined_text)


def count_by_delimiter(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    delimiter: str = r"\n",
    rule: str = "majority",
    text: str = "text",
) -> DataFrame:
    """Count tokens like ``count_by_sections``, splitting after each ``delimiter`` regex match.

    The sections cover the whole text. A null or empty text has one empty section.
    """
    pattern = re.compile(delimiter)

    def split_sections(texts: list[str]) -> Sections:
        counts, starts, ends = [], [], []
        for doc in texts:
            split_points = [
                match.end() for match in pattern.finditer(doc) if match.end() < len(doc)
            ]
            counts.append(len(split_points) + 1)
            starts += [0, *split_points]
            ends += [*split_points, len(doc)]
        return np.array(counts), np.array(starts), np.array(ends)

    return _with_token_counts(documents, vocabulary, rule, split_sections, text)


def _with_token_counts(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    rule: str,
    find_sections: Callable[..., Sections],
    *columns: Column | str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    vocab_broadcast = broadcast_model(
        documents.sparkSession, ByteVocabulary(vocabulary.rank_file, vocabulary.pattern)
    )

    def count_tokens(texts: list[str], *extra_arrays: pa.Array) -> pa.StructArray:
        return _attribute_tokens(
            vocab_broadcast.value, texts, find_sections(texts, *extra_arrays), rule
        )

    return with_struct_fields(
        documents, make_text_udf(count_tokens, RESULT_SCHEMA)(*columns)
    )


def _attribute_tokens(
    vocabulary: ByteVocabulary, texts: list[str], sections: Sections, rule: str
) -> pa.StructArray:
    n_tokens, token_starts, token_ends = vocabulary.spans(texts)
    counts, starts, ends = sections
    text_offsets = counts_to_offsets(list(map(len, texts)))
    rows = expand_run_lengths(counts)[0]
    lengths = np.diff(text_offsets)[rows]
    clipped = (
        text_offsets[rows] + np.clip(bound, 0, lengths) for bound in (starts, ends)
    )
    starts, ends = _trim_overlaps(*clipped)

    # Interval join: token spans are sorted, so each section overlaps a contiguous range of tokens.
    non_empty = np.flatnonzero(starts < ends)
    non_empty = non_empty[np.argsort(starts[non_empty], kind="stable")]
    first_token = np.searchsorted(token_ends, starts[non_empty], "right")
    group_ids, positions = expand_run_lengths(
        np.searchsorted(token_starts, ends[non_empty]) - first_token
    )
    section_idx = non_empty[group_ids]
    token_idx = first_token[group_ids] + positions
    token_start = token_starts[token_idx]
    token_end = token_ends[token_idx]
    overlap = np.minimum(ends[section_idx], token_end) - np.maximum(
        starts[section_idx], token_start
    )

    weights = np.ones(len(token_idx))
    crossing = np.flatnonzero(overlap < token_end - token_start)
    weights[crossing] = _compute_attribution_weights(
        token_idx[crossing], overlap[crossing], rule
    )
    section_tokens = np.bincount(section_idx, weights, len(rows)).astype(float)
    n_attributed = np.rint(np.bincount(rows, section_tokens, len(texts))).astype(
        np.int64
    )
    section_structs = to_struct_array(
        start=starts - text_offsets[rows],
        end=ends - text_offsets[rows],
        tokens=section_tokens,
        crossing_tokens=np.bincount(section_idx[crossing], minlength=len(rows)),
    )
    return to_struct_array(
        n_tokens=n_tokens,
        unattributed_tokens=n_tokens - n_attributed,
        section_tokens=to_list_array(counts_to_offsets(counts), section_structs),
    )


def _trim_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each section's start so that it does not overlap any earlier section."""
    order = np.argsort(starts, kind="stable")
    new_starts = starts.copy()
    new_starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order])[:-1]
    )
    return new_starts, np.maximum(ends, new_starts)


def _compute_attribution_weights(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Weight each token-section pair. A token's pairs must be contiguous and in text order."""
    offsets = find_run_offsets(token_idx)
    group_ids = expand_run_lengths(np.diff(offsets))[0]
    if rule == "proportional":
        return overlap / np.bincount(group_ids, overlap)[group_ids]
    selected_by_rule = {
        "first": offsets[:-1],
        "last": offsets[1:] - 1,
        "majority": np.lexsort((-overlap, group_ids))[offsets[:-1]],
    }
    return np.bincount(selected_by_rule[rule], minlength=len(token_idx))
