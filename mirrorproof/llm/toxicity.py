"""Toxicity scoring by fuzzy lexicon matching, with each hit weighted by its context."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mirrorproof.llm.arrays import counts_to_offsets, to_list_array, to_struct_array
from mirrorproof.llm.frames import restore_columns, stash_columns, with_struct_fields
from mirrorproof.llm.lexicon import Lexicon
from mirrorproof.llm.tasks import broadcast_model, make_text_udf
from mirrorproof.llm.training import sigmoid
from mirrorproof.llm.words import Words

RESULT_SCHEMA = """score double, evidence double, n_words bigint,
    hits array<struct<term: string, start: bigint, end: bigint, edits: bigint, abuse: double>>"""

# Matches text in quotation marks on a single line, or an email-style quoted line.
QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|‘[^‘’\n]*’|(?<!\w)\'[^\'\n]*\'(?!\w)|^>.*',
    re.MULTILINE,
)

# Words that report or discuss speech, and words that address the reader, in four languages.
REPORTING_WORDS = """
    said says wrote writes called calling quoted quote reported shouted word words term slur insult
    sagte nannte schrieb wort dit écrit appelé mot dijo llamó escribió palabra"""
SECOND_PERSON_WORDS = (
    "you your yours yourself bist dich dein deine toi vous eres tú usted"
)


@dataclass(frozen=True)
class ContextWindow:
    """Context weights for a hit's log-odds of abuse, over a window of ``words`` on each side."""

    words: int = 6
    plain: float = 1.5
    quoted: float = -3.5
    per_reporting_word: float = -1.5
    addressed: float = 1.5
    among_other_hits: float = 0.5

    def abuse(self, texts: list[str], words: Words, hits: np.ndarray) -> np.ndarray:
        """Score each word index in ``hits``: near 1 if directed at someone, near 0 if quoted."""
        rows = words.rows[hits]
        window_start = np.maximum(hits - self.words, words.bounds[rows])
        window_end = np.minimum(hits + self.words + 1, words.bounds[rows + 1])

        def count_in_window(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(positions, window_end) - np.searchsorted(
                positions, window_start
            )

        def count_cues(cues: str) -> np.ndarray:
            return count_in_window(
                np.flatnonzero(np.isin(words.hashes, Words.of([cues]).hashes))
            )

        directed_logits = self.addressed * (count_cues(SECOND_PERSON_WORDS) > 0)
        directed_logits += self.among_other_hits * (count_in_window(hits) > 1)
        context_logits = np.where(
            _in_quotation(texts, words, hits), self.quoted, directed_logits
        )
        return sigmoid(
            self.plain
            + context_logits
            + self.per_reporting_word * count_cues(REPORTING_WORDS)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a context window, and logistic calibration weights for ``build_score_features``."""

    lexicon: Lexicon
    window: ContextWindow = ContextWindow()
    calibration: tuple[float, ...] = (-4.0, 5.0, 2.0)

    def assess(self, texts: list[str]) -> pa.StructArray:
        """Score the texts, returning one ``RESULT_SCHEMA`` struct per text."""
        words = Words.of(texts)
        matches = self.lexicon.find(words)
        rows = words.rows[matches.words]
        abuse_scores = self.window.abuse(texts, words, matches.words)
        evidence = np.bincount(rows, matches.weights * abuse_scores, len(texts)).astype(
            float
        )
        hits = to_struct_array(
            term=pa.array(self.lexicon.terms, pa.string()).take(matches.terms),
            start=words.starts[matches.words] - words.origins[rows],
            end=words.ends[matches.words] - words.origins[rows],
            edits=matches.edits,
            abuse=abuse_scores,
        )
        return to_struct_array(
            score=sigmoid(
                build_score_features(evidence, words.counts) @ self.calibration
            ),
            evidence=evidence,
            n_words=words.counts,
            hits=to_list_array(
                counts_to_offsets(np.bincount(rows, minlength=len(texts))), hits
            ),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and its supporting columns, without a shuffle.

    ``hits`` lists the matched terms with their span in code points, edit distance and context
    score. ``evidence`` is their weighted sum, and ``n_words`` is the word count that normalises it.
    A null or empty text has no hits and so gets the lowest score.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: model_broadcast.value.assess(texts), RESULT_SCHEMA
    )
    return with_struct_fields(documents, score_udf(text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(stash_columns(documents, text=col(text)), model)
    return restore_columns(scored_df.where(col("score") < threshold), documents)


def build_score_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Stack an intercept, log evidence and log evidence per 100 words (smoothed for short texts)."""
    density = 100 * evidence / (n_words + 50)
    return np.column_stack(
        (np.ones(len(evidence)), np.log1p(evidence), np.log1p(density))
    )


def _in_quotation(texts: list[str], words: Words, hits: np.ndarray) -> np.ndarray:
    boundaries = [
        words.origins[row] + offset
        for row in np.unique(words.rows[hits])
        for quotation in QUOTATION_PATTERN.finditer(texts[row])
        for offset in quotation.span()
    ]
    return np.searchsorted(boundaries, words.starts[hits], "right") % 2 == 1
