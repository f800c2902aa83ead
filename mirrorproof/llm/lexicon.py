"""Fuzzy matching of weighted terms by intersecting Levenshtein automata with a trie."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mirrorproof.llm.arrays import (
    counts_to_offsets,
    find_run_offsets,
    expand_run_lengths,
)
from mirrorproof.llm.words import Words, code_points

# Minimum term length and weight multiplier for matches at edit distances 0, 1 and 2.
MIN_TERM_LENGTHS = (1, 4, 7)
EDIT_DISTANCE_WEIGHTS = (1.0, 0.8, 0.5)
MAX_EDITS = len(EDIT_DISTANCE_WEIGHTS) - 1

# Unless a word is all digits, the digits 0 to 9 also match these letters at no edit cost.
LEETSPEAK_LETTERS = "oizeasgtbg"

# A term ending in the wildcard is a stem, which allows a suffix up to this length at no edit cost.
STEM_WILDCARD = "*"
MAX_SUFFIX_LENGTH = 4

# An automaton uses one bit per prefix of its word and must fit in 64 bits.
MAX_TERM_LENGTH = 60

# Number of words matched in one vectorised trie traversal.
WORDS_PER_BATCH = 4096

# Each worker caches up to this many unmatched words to avoid looking them up again.
WORD_CACHE_SIZE = 1 << 20


@dataclass(frozen=True)
class Matches:
    """Parallel arrays of the word index, term index, edit distance and weight of each match."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray

    def where(self, selector: np.ndarray) -> "Matches":
        """Select matches by boolean mask or index array."""
        return Matches(*(column[selector] for column in vars(self).values()))

    def closest(self) -> "Matches":
        """Return one match per word, in order, by fewest edits, highest weight, then first term."""
        ranked = self.where(
            np.lexsort((self.terms, -self.weights, self.edits, self.words))
        )
        return ranked.where(find_run_offsets(ranked.words)[:-1])


@dataclass(frozen=True)
class Lexicon:
    """Lower-case single words and stems such as ``twerp*``, with one weight per edit distance.

    ``harmless`` is an allowlist of words that never match, however close they are to a term.
    """

    weights: Mapping[str, Sequence[float]]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Mapping[str, float], harmless: Iterable[str] = ()) -> "Lexicon":
        """Build a lexicon with length-based edit limits and the default edit distance weights."""
        weights = {
            term.lower(): [
                weight * factor
                for factor in EDIT_DISTANCE_WEIGHTS[: _default_max_edits(term) + 1]
            ]
            for term, weight in terms.items()
        }
        return cls(weights, frozenset(harmless))

    def __post_init__(self):
        words = Words.of(self.terms)
        length_bounds = [_word_length_bounds(term) for term in self.terms]
        all_single_words = (words.ends - words.starts).tolist() == [
            min_len for min_len, _ in length_bounds
        ]
        if not all_single_words or any(
            max_len > MAX_TERM_LENGTH for _, max_len in length_bounds
        ):
            raise ValueError(
                f"a term must be one word of up to {MAX_TERM_LENGTH} characters"
            )

    def __reduce__(self):
        """Pickle only the weights and allowlist, so cached tables are not sent to executors."""
        return Lexicon, (self.weights, self.harmless)

    @cached_property
    def terms(self) -> list[str]:
        """The sorted terms. Term indices refer to positions in this list."""
        return sorted(self.weights)

    def find(self, words: Words) -> Matches:
        """Return the best match, if any, for each word. Duplicate words share one automaton."""
        cache_slots = (words.hashes % WORD_CACHE_SIZE).astype(np.int64)
        candidates = np.flatnonzero(self._cleared[cache_slots] != words.hashes)
        unique_hashes, inverse = np.unique(
            words.hashes[candidates], return_inverse=True
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = candidates
        is_allowlisted = np.isin(
            unique_hashes, self._harmless_hashes, assume_unique=True
        )
        matches = self.all_matches(words, unique_indices[~is_allowlisted])
        matches = matches.where(matches.weights > 0).closest()

        is_match = np.isin(unique_indices, matches.words)[inverse]
        self._cleared[cache_slots[candidates[~is_match]]] = words.hashes[
            candidates[~is_match]
        ]
        matches = matches.where(
            np.searchsorted(matches.words, unique_indices[inverse[is_match]])
        )
        return Matches(
            candidates[is_match], matches.terms, matches.edits, matches.weights
        )

    def all_matches(self, words: Words, word_indices: np.ndarray) -> Matches:
        """Return all matches within each term's edit limit for the words at ``word_indices``."""
        word_indices = word_indices[
            words.ends[word_indices] - words.starts[word_indices]
            <= MAX_TERM_LENGTH + MAX_EDITS
        ]
        batches = np.array_split(word_indices, len(word_indices) // WORDS_PER_BATCH + 1)
        matched_words, terms, edits = np.hstack(
            [self._trie.intersect(words, batch) for batch in batches]
        )
        return Matches(matched_words, terms, edits, self._weight_table[terms, edits])

    @cached_property
    def _trie(self) -> "Trie":
        return Trie(self.terms, [len(self.weights[term]) - 1 for term in self.terms])

    @cached_property
    def _weight_table(self) -> np.ndarray:
        table = np.zeros((len(self.terms), MAX_EDITS + 1))
        for row, term in zip(table, self.terms):
            row[: len(self.weights[term])] = self.weights[term]
        return table

    @cached_property
    def _cleared(self) -> np.ndarray:
        return np.zeros(WORD_CACHE_SIZE, np.uint64)

    @cached_property
    def _harmless_hashes(self) -> np.ndarray:
        return np.unique(Words.of(list(self.harmless)).hashes)


class Trie:
    """A prefix tree of terms, with nodes numbered breadth-first so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]):
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self.children = 1 + counts_to_offsets(
            np.bincount(parents, minlength=len(node_ids))
        )
        last_letters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self.alphabet, self.letter = np.unique(last_letters, return_inverse=True)
        self.is_mark = np.equal(last_letters, ord(STEM_WILDCARD))

        self.allowed_edits = np.array(allowed_edits, np.int64)
        self.term = np.full(len(node_ids), -1)
        # Pruning bounds per subtree: the maximum edit distance and a bitmask of valid word lengths.
        self.reach = np.zeros(len(node_ids), np.int64)
        self.lengths = np.zeros(len(node_ids), np.uint64)
        for term_idx, (term, edits) in enumerate(zip(terms, allowed_edits)):
            path = [node_ids[term[:length]] for length in range(len(term) + 1)]
            self.term[path[-1]] = term_idx
            self.reach[path] = np.maximum(self.reach[path], edits)
            min_len, max_len = _word_length_bounds(term)
            self.lengths[path] |= (2 << max_len + edits) - (
                1 << max(min_len - edits, 0)
            )

    def intersect(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Return the accepted matches as three rows: word indices, term indices and edit distances.

        Bit ``i`` of ``states[d]`` is set if a node's prefix is within ``d`` edits of the first
        ``i`` letters of the word. A branch is pruned once no state within its edit limit is active.
        """
        lengths = words.ends[word_indices] - words.starts[word_indices]
        accept_bits = np.uint64(1) << lengths.astype(np.uint64)
        letter_masks = self._letter_positions(words, word_indices, lengths)
        automaton = np.arange(len(word_indices))
        node = np.zeros(len(word_indices), np.int64)
        initial_states = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint64
        )
        states = np.repeat(initial_states[:, None], len(word_indices), axis=1)
        matches = [np.empty((3, 0), np.int64)]
        while len(automaton):
            parent, child_offset = expand_run_lengths(
                self.children[node + 1] - self.children[node]
            )
            automaton = automaton[parent]
            node = self.children[node][parent] + child_offset
            valid_idx = np.flatnonzero(self.lengths[node] & accept_bits[automaton])
            automaton = automaton[valid_idx]
            node = node[valid_idx]
            prev_states = states.take(parent[valid_idx], axis=1)
            wildcard_idx = np.flatnonzero(self.is_mark[node])
            states = _advance_states(
                prev_states, letter_masks[automaton, self.letter[node]]
            )
            states[:, wildcard_idx] = _skip_suffix(prev_states[:, wildcard_idx])
            states &= 2 * accept_bits[automaton] - 1

            terminal_idx = np.flatnonzero(self.term[node] >= 0)
            terms = self.term[node[terminal_idx]]
            edits = (
                states[:, terminal_idx] & accept_bits[automaton[terminal_idx]] == 0
            ).sum(axis=0)
            is_accepted = edits <= self.allowed_edits[terms]
            matches.append(
                np.stack((word_indices[automaton[terminal_idx]], terms, edits))[
                    :, is_accepted
                ]
            )

            active_idx = np.flatnonzero(states[self.reach[node], np.arange(len(node))])
            automaton = automaton[active_idx]
            node = node[active_idx]
            states = states.take(active_idx, axis=1)
        return np.hstack(matches)

    def _letter_positions(
        self, words: Words, word_indices: np.ndarray, lengths: np.ndarray
    ):
        """Return a bitmask of the 1-based positions of each alphabet letter in each word."""
        rows, positions = expand_run_lengths(lengths)
        codes = words.folded[words.starts[word_indices][rows] + positions]
        is_digit = codes - np.uint32(ord("0")) < len(LEETSPEAK_LETTERS)
        is_leetspeak = is_digit & (np.bincount(rows, ~is_digit) > 0)[rows]
        codes = np.append(
            codes, code_points(LEETSPEAK_LETTERS)[codes[is_leetspeak] - ord("0")]
        )
        rows = np.append(rows, rows[is_leetspeak])
        positions = np.append(positions, positions[is_leetspeak])
        letter_idx = np.searchsorted(self.alphabet, codes, "right") - 1
        bits = (self.alphabet[letter_idx] == codes).astype(np.uint64) << (
            positions + 1
        ).astype(np.uint64)
        letter_masks = np.zeros(len(word_indices) * len(self.alphabet), np.uint64)
        np.add.at(letter_masks, rows * len(self.alphabet) + letter_idx, bits)
        return letter_masks.reshape(len(word_indices), len(self.alphabet))


def _advance_states(states: np.ndarray, letter_masks: np.ndarray) -> np.ndarray:
    """Advance each automaton by one letter, given a bitmask of its positions in the word."""
    next_states = (states << 1) & letter_masks
    for edits in range(1, len(states)):
        inserted = states[edits - 1]
        replaced_or_deleted = (states[edits - 1] | next_states[edits - 1]) << 1
        next_states[edits] |= inserted | replaced_or_deleted
    return next_states


def _skip_suffix(states: np.ndarray) -> np.ndarray:
    """Let each automaton skip up to ``MAX_SUFFIX_LENGTH`` letters of its word at no edit cost."""
    return np.bitwise_or.reduce(
        [states << length for length in range(MAX_SUFFIX_LENGTH + 1)]
    )


def _word_length_bounds(term: str) -> tuple[int, int]:
    """Return the minimum and maximum length of a word that matches ``term`` with no edits."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return length, length + MAX_SUFFIX_LENGTH * term.endswith(STEM_WILDCARD)


def _default_max_edits(term: str) -> int:
    """Return the length-based edit limit, reduced by one for stems, which already match broadly."""
    length, _ = _word_length_bounds(term)
    edits = sum(length >= min_len for min_len in MIN_TERM_LENGTHS[1:])
    return max(edits - term.endswith(STEM_WILDCARD), 0)
