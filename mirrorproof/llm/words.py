"""Vectorized word tokenization for batches of texts, without a Python object per word."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import regex

from mirrorproof.llm.arrays import counts_to_offsets, splitmix64, expand_run_lengths

# A word is a run of letters, combining marks and digits. Words are case-insensitive.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Tokenized texts, concatenated with a newline after each. Positions are in code points.

    ``codes`` holds the original code points, and ``folded`` their lowercase forms with 0 outside
    words. Text ``n`` starts at position ``origins[n]``, and its first word has index ``bounds[n]``.
    """

    codes: np.ndarray
    folded: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize ``texts`` into words."""
        codes = code_points("\n".join([*texts, ""]))
        folded = _build_case_folding_table().take(codes)
        word_boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        text_offsets = counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            codes,
            folded,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return hash_segments(self.folded, self.starts)

    @cached_property
    def gap_hashes(self) -> np.ndarray:
        """A hash of the whitespace and punctuation that follow each word in its text."""
        separators = np.where(self.folded == 0, self.codes, 0)
        starts = np.sort(np.concatenate((self.ends, self.origins[:-1])), kind="stable")
        return np.delete(
            hash_segments(separators, starts),
            self.bounds[:-1] + np.arange(len(self.counts)),
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``size`` words, and each text's offsets into them.

        A text with fewer than ``size`` words, including an empty one, gets a single padded hash.
        """
        offsets = counts_to_offsets(np.maximum(self.counts - size + 1, 1))
        padded_offsets = counts_to_offsets(np.maximum(self.counts, size))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[
            np.arange(len(self.rows)) + (padded_offsets - self.bounds)[self.rows]
        ] = self.hashes
        rows, positions = expand_run_lengths(np.diff(offsets))
        return ngram_hashes(padded, size)[padded_offsets[rows] + positions], offsets


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` consecutive ``hashes`` into one hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= np.uint64(HASH_BASE)
        combined += hashes[offset : offset + count]
    return splitmix64(combined)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_segments(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each segment between ``starts``, ignoring trailing zeros."""
    powers = np.full(len(codes), HASH_BASE, np.uint64).cumprod()
    sums = np.add.reduceat(codes * powers, starts)
    # Scale every sum to the same power of the base, then divide that power out.
    inverse = np.uint64(pow(HASH_BASE, -len(codes), 1 << 64))
    return splitmix64(sums * powers[len(codes) - 1 - starts] * inverse)


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table mapping word characters to lowercase and other code points to 0."""
    all_codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros_like(all_codes)
    for match in regex.finditer(
        WORD_PATTERN, all_codes.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        span = slice(*match.span())
        is_folded = match[0] == match[0].lower()
        table[span] = (
            all_codes[span]
            if is_folded
            else [ord(char.lower()[0]) for char in match[0]]
        )
    return table
