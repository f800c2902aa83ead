"""Synthetic texts, DataFrames and helpers for the corpus operator tests."""

import random

import numpy as np

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "?!",
    "one",
    "Two  WORDS",
    "nul\x00inside and no-break space",
    "İstanbul ÉCOLE straße ǅ é ﬁ ① ｶﾞ",
    "漢字かな交じり文 😀👩‍👩‍👧 𐍈",
    "▁marked ▁ <s> </s> <unk> <|endoftext|>",
    "  padded  both   ways  ",
]

SYLLABLES = (
    "ba be bo da de di fa fe ga go ka ke la le li ma mo na ne pa po ra ri va vo".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random pseudo-words, a few of them frequent and most rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def collect_by_id(df, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Label connected components by checking every pair of nodes."""
    labels = list(range(num_nodes))
    for right in range(num_nodes):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels = [low if label == high else label for label in labels]
    return labels


def numerical_gradient(func, point: np.ndarray, step: float) -> list[float]:
    """Approximate the gradient of ``func`` at ``point`` using central differences."""
    offsets = step * np.eye(len(point))
    return [
        (func(point + offset) - func(point - offset)) / (2 * step) for offset in offsets
    ]


def count_shuffles(df) -> int:
    """Count the exchanges in a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
