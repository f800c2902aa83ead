"""Skip-chain CRF graph construction (Sutton and McCallum, 2004) and initial weights.

Chain edges connect adjacent words in a phrase. Skip edges connect mentions of the same word at any
distance, ignoring case and, for mailboxes, digit suffixes. Mentions also share their potentials:
word features are averaged over all mentions, while a cue at any mention keeps its full weight.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

from mirrorproof.llm.arrays import find_run_offsets, splitmix64, expand_run_lengths
from mirrorproof.llm.crf import Field, Graph
from mirrorproof.llm.pii_patterns import Span
from mirrorproof.llm.words import Words, code_points, hash_segments

Label = IntEnum("Label", "none name secret number", start=0)
Edge = IntEnum("Edge", "PHRASE SENTENCE_START REPEATED SIMILAR", start=0)
Cue = IntEnum("Cue", "NONE TITLE NAME SECRET NUMBER MAILBOX FILLER ROLE", start=0)
Shape = IntEnum(
    "Shape", "LOWER CAPITALISED SENTENCE_START MAILBOX DIGITS MIXED KEY_LIKE", start=0
)

# Cue words that precede PII, fillers allowed between a cue and its value, and role-based mailboxes.
CUE_WORDS = {
    Cue.TITLE: "mr mrs ms miss dr prof dear herr frau madame mme monsieur señor señora sra",
    Cue.NAME: "name surname username author signed",
    Cue.SECRET: "password passwd pwd passphrase passwort contraseña secret token key apikey",
    Cue.NUMBER: "ssn passport iban account pin phone tel telephone mobile fax",
    Cue.FILLER: "is was number nr no",
    Cue.ROLE: "admin contact hello help info mail noreply office sales support team webmaster",
}

MIN_NAME_LENGTH = 3
MIN_KEY_LENGTH = 16

# Start offset of each feature group: shape and phrase continuation; whether the word also appears
# in lower case in the text; word hash; previous word hash; cue and shape.
HASH_BUCKETS = 1 << 14
FORM, COMMON, WORD, PRECEDING, CUED, FEATURES = np.cumsum(
    [0, 2 * len(Shape), 2, HASH_BUCKETS, HASH_BUCKETS, len(Cue) * len(Shape)]
).tolist()

# Initial weights. Without a cue, only key-like words score higher for a PII label than for none.
UNLIKELY = -16.0
CONTINUING = -1.0
COMMON_AS_NAME = -6.0
SHAPE_WEIGHTS = {
    Label.name: {Shape.CAPITALISED: -4, Shape.SENTENCE_START: -5, Shape.MAILBOX: -4},
    Label.secret: {
        Shape.LOWER: -6,
        Shape.CAPITALISED: -6,
        Shape.SENTENCE_START: -6,
        Shape.DIGITS: -5,
        Shape.MIXED: -4,
        Shape.KEY_LIKE: 3,
    },
    Label.number: {Shape.DIGITS: -4, Shape.MIXED: -5, Shape.KEY_LIKE: -4},
}
CUE_WEIGHTS = {
    Cue.TITLE: (Label.name, 20),
    Cue.NAME: (Label.name, 20),
    Cue.MAILBOX: (Label.name, 8),
    Cue.SECRET: (Label.secret, 14),
    Cue.NUMBER: (Label.number, 14),
}
EDGE_PENALTIES = {
    Edge.PHRASE: 6.0,
    Edge.SENTENCE_START: 1.5,
    Edge.REPEATED: 8.0,
    Edge.SIMILAR: 6.0,
}


def build_seed_crf() -> Field:
    """Build the CRF with its initial, untrained weights."""
    weights = np.zeros((len(Label), FEATURES))
    weights[1:, FORM:COMMON] = UNLIKELY
    for label, shape_weights in SHAPE_WEIGHTS.items():
        for shape, weight in shape_weights.items():
            weights[label, FORM + 2 * shape + np.arange(2)] = weight, max(
                weight, CONTINUING
            )
    weights[Label.name, COMMON + 1] = COMMON_AS_NAME
    for cue, (label, weight) in CUE_WEIGHTS.items():
        weights[
            label, CUED + cue * len(Shape) + np.array(list(SHAPE_WEIGHTS[label]))
        ] = weight
    return Field(weights, np.array([EDGE_PENALTIES[kind] for kind in Edge]))


@dataclass(frozen=True)
class SkipChain:
    """Skip-chain graph over the candidate words in a batch of texts.

    Plain lower-case words without a cue and words already matched by a pattern are excluded.
    Mailboxes (email local parts) are kept to propagate evidence for names, but not ``reported``.
    """

    graph: Graph
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    continues: np.ndarray
    reported: np.ndarray

    @classmethod
    def of(cls, texts: list[str], pattern_spans: list[list[Span]]) -> "SkipChain":
        """Build the graph from the texts and the spans matched by the PII patterns in each."""
        words = _WordFeatures(texts, pattern_spans)
        nodes = np.flatnonzero(words.can_take_label())
        shapes = words.shapes[nodes]
        cues = words.cues[nodes]
        continues = words.continue_at(nodes)

        # Link each mention to its group's first cued mention, or to the first if none has a cue.
        # This star topology keeps the edge count linear and any two mentions within two hops.
        order = np.lexsort((cues == Cue.NONE, words.keys[nodes]))
        offsets = find_run_offsets(words.keys[nodes][order])
        group_ids, positions = expand_run_lengths(np.diff(offsets))
        hubs = order[offsets[group_ids]][positions > 0]
        spokes = order[positions > 0]
        is_repeat = words.hashes[nodes[hubs]] == words.hashes[nodes[spokes]]
        is_repeat &= (
            words.codes[words.starts[nodes[hubs]]]
            == words.codes[words.starts[nodes[spokes]]]
        )
        chain_nodes = np.flatnonzero(continues)
        follows_sentence_start = shapes[chain_nodes - 1] == Shape.SENTENCE_START
        edge_kinds = (
            np.where(follows_sentence_start, Edge.SENTENCE_START, Edge.PHRASE),
            np.where(is_repeat, Edge.REPEATED, Edge.SIMILAR),
        )

        scales = np.empty(len(nodes))
        scales[order] = 1 / np.diff(offsets)[group_ids]
        prev_hashes = np.where(words.opens_text[nodes], 0, words.hashes[nodes - 1])
        features = (
            FORM + 2 * shapes + continues,
            COMMON + words.also_in_lower_case(nodes),
            WORD + (words.hashes[nodes] % HASH_BUCKETS).astype(np.int64),
            PRECEDING + (prev_hashes % HASH_BUCKETS).astype(np.int64),
            CUED + cues * len(Shape) + shapes,
        )
        graph = Graph(
            features=np.stack(features),
            values=np.stack((scales, scales, scales, scales, cues != Cue.NONE)),
            ends=np.hstack(((chain_nodes - 1, chain_nodes), (hubs, spokes))),
            kinds=np.concatenate(edge_kinds),
        )
        rows = words.rows[nodes]
        starts, ends = (
            bound[nodes] - words.origins[rows] for bound in (words.starts, words.ends)
        )
        return cls(graph, rows, starts, ends, continues, shapes != Shape.MAILBOX)

    def spans(self, labels: np.ndarray) -> list[tuple[int, Span]]:
        """Return ``(text index, span)`` for each run of words in a phrase sharing a PII label."""
        labels = labels * self.reported
        offsets = find_run_offsets(labels, np.cumsum(~self.continues))
        is_labelled = labels[offsets[:-1]] != Label.none
        return [
            (
                self.rows[lo],
                (Label(labels[lo]).name, int(self.starts[lo]), int(self.ends[hi - 1])),
            )
            for lo, hi in zip(offsets[:-1][is_labelled], offsets[1:][is_labelled])
        ]

    def labels(self, spans: list[list[Span]]) -> np.ndarray:
        """Convert each text's annotated spans to one label per node."""
        labels = np.zeros(len(self.rows), np.int64)
        offsets = np.searchsorted(self.rows, np.arange(len(spans) + 1))
        for start, end, annotations in zip(offsets, offsets[1:], spans):
            for kind, *span in annotations:
                if kind in Label.__members__ and None not in span:
                    lo, hi = start + np.searchsorted(self.starts[start:end], span)
                    labels[lo:hi] = Label[kind]
        # Mailboxes are never annotated directly, so they inherit the name label from a neighbour.
        for src, dst in (self.graph.ends, self.graph.ends[::-1]):
            labels[src[~self.reported[src] & (labels[dst] == Label.name)]] = Label.name
        return labels


class _WordFeatures:
    """Per-word features that do not depend on a model."""

    def __init__(self, texts: list[str], pattern_spans: list[list[Span]]):
        words = Words.of(texts)
        self.codes = words.codes
        self.origins = words.origins
        self.rows = words.rows
        self.starts = words.starts
        self.ends = words.ends
        self.hashes = words.hashes
        self.opens_text = np.arange(len(self.rows)) == words.bounds[self.rows]
        gap_starts = np.where(self.opens_text, self.starts, np.roll(self.ends, 1))
        self.gap_lengths = self.starts - gap_starts
        self.gap = self.codes[
            np.stack((gap_starts, np.minimum(gap_starts + 1, self.starts)))
        ]
        self.glued = (self.gap_lengths == 1) & ~self._gap_holds(" \t\r\n,;:'’")

        is_digit = words.folded - np.uint32(ord("0")) < 10
        self.shapes = self._shapes(words, is_digit)
        self.cue_words = _lookup_cues(self.hashes)
        self.announces = (self.cue_words > Cue.NONE) & (self.cue_words < Cue.MAILBOX)
        self.cues = self._cues()
        # The full stop in a title such as "Dr." is not a sentence boundary.
        follows_title = (self.cues == Cue.TITLE) & (self.shapes == Shape.SENTENCE_START)
        self.shapes[follows_title] = Shape.CAPITALISED
        self.claimed = np.zeros(len(self.rows), bool)
        for row, spans in enumerate(pattern_spans):
            for span in spans:
                self._claim(texts[row], self.origins[row], *span)

        # Ignore digits in mailboxes so that a numeric suffix does not change the grouping key.
        letter_hashes = hash_segments(words.folded * ~is_digit, self.starts)
        stem_hashes = np.where(self.shapes == Shape.MAILBOX, letter_hashes, self.hashes)
        self.keys = (
            stem_hashes
            ^ splitmix64(np.arange(1, len(texts) + 1, dtype=np.uint64))[self.rows]
        )

    def can_take_label(self) -> np.ndarray:
        """Return a mask of candidate words. Cue words qualify only if they follow a secret cue."""
        secret_keys = self.keys[self.cues == Cue.SECRET]
        is_candidate = (
            (self.shapes != Shape.LOWER) | self.glued | np.isin(self.keys, secret_keys)
        )
        return (
            is_candidate & ~self.claimed & (~self.announces | (self.cues == Cue.SECRET))
        )

    def continue_at(self, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node continues the previous node's phrase."""
        shapes = self.shapes[nodes]
        prev_shapes = self.shapes[nodes - 1]
        both_capitalised = (shapes == Shape.CAPITALISED) & np.isin(
            prev_shapes, (Shape.CAPITALISED, Shape.SENTENCE_START)
        )
        both_digits = (shapes == Shape.DIGITS) & (prev_shapes == Shape.DIGITS)
        follows_space = (self.gap_lengths[nodes] == 1) & (
            self.gap[0][nodes] == ord(" ")
        )
        can_continue = (np.diff(nodes, prepend=-2) == 1) & (
            self.cues[nodes] == Cue.NONE
        )
        return can_continue & (
            self.glued[nodes] | follows_space & (both_capitalised | both_digits)
        )

    def also_in_lower_case(self, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node's word also appears in lower case in the same text."""
        lowercase_keys = np.sort(
            self.keys[(self.shapes == Shape.LOWER) & ~self.claimed]
        )
        keys = self.keys[nodes]
        return (
            np.append(lowercase_keys, np.uint64(0))[
                np.searchsorted(lowercase_keys, keys)
            ]
            == keys
        )

    def _shapes(self, words: Words, is_digit: np.ndarray) -> np.ndarray:
        is_upper = (words.folded != 0) & (words.folded != self.codes)
        n_upper, n_digits = (
            np.add.reduceat(mask, self.starts, dtype=np.int32)
            for mask in (is_upper, is_digit)
        )
        lengths = self.ends - self.starts
        is_capitalised = is_upper[self.starts]
        conditions = {
            Shape.DIGITS: n_digits == lengths,
            Shape.KEY_LIKE: (n_digits > 0)
            & (lengths >= MIN_KEY_LENGTH)
            & (4 * n_upper >= lengths),
            Shape.MIXED: n_digits > 0,
            Shape.SENTENCE_START: is_capitalised
            & (self.opens_text | self._gap_holds(".!?\n")),
            Shape.CAPITALISED: is_capitalised,
        }
        return np.select(list(conditions.values()), list(conditions), Shape.LOWER)

    def _cues(self) -> np.ndarray:
        """Return the cue preceding each word, skipping fillers such as "number is"."""
        cues = np.zeros(len(self.rows), np.int64)
        is_assigned = self._gap_holds("=:")
        same_text = np.append(~self.opens_text, False)
        is_lowercase_title = (self.cue_words == Cue.TITLE) & (
            self.shapes == Shape.LOWER
        )
        position = np.flatnonzero(self.announces & ~is_lowercase_title)
        cue = self.cue_words[position]
        for n_fillers in range(3):
            position, cue = (
                position[same_text[position + 1]] + 1,
                cue[same_text[position + 1]],
            )
            # "name" and "key" are common words, so they are cues only before a colon or similar.
            is_value = is_assigned[position] | (n_fillers > 0) & (
                self.shapes[position] != Shape.LOWER
            )
            cue_applies = (
                is_value | (cue == Cue.NUMBER) | (cue == Cue.TITLE) & (n_fillers == 0)
            )
            cues[position[cue_applies]] = cue[cue_applies]
            is_filler = self.cue_words[position] == Cue.FILLER
            position = position[is_filler]
            cue = cue[is_filler]
        return cues

    def _claim(
        self, text: str, text_offset: int, kind: str, start: int, end: int
    ) -> None:
        mailbox_end = text.index("@", start) if kind == "email" else start
        boundaries = text_offset + np.array([start, mailbox_end, end])
        start_idx, domain_idx, end_idx = np.searchsorted(self.ends, boundaries, "right")
        self.claimed[start_idx:end_idx] = True
        for idx in range(start_idx, domain_idx):
            word = text[self.starts[idx] - text_offset : self.ends[idx] - text_offset]
            if (
                len(word.rstrip("0123456789")) >= MIN_NAME_LENGTH
                and not self.cue_words[idx]
            ):
                self.claimed[idx] = False
                self.shapes[idx], self.cues[idx] = Shape.MAILBOX, Cue.MAILBOX

    def _gap_holds(self, characters: str) -> np.ndarray:
        """Return whether the gap before each word has one of ``characters`` first or second."""
        return np.isin(self.gap, code_points(characters), kind="sort").any(axis=0)


def _lookup_cues(hashes: np.ndarray) -> np.ndarray:
    cue_hashes, cues = _build_cue_table()
    idx = np.searchsorted(cue_hashes, hashes, "right") - 1
    return np.where(cue_hashes[idx] == hashes, cues[idx], Cue.NONE)


@cache
def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(list(CUE_WORDS.values()))
    order = np.argsort(words.hashes)
    return words.hashes[order], np.array(list(CUE_WORDS))[words.rows[order]]
