"""Tests that the array helpers match simple reference implementations."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorproof.llm.arrays import merge_roots
from mirrorproof.llm.training import minimize
from mirrorproof.llm.words import WORD_PATTERN, Words
from tests.llm.texts import brute_force_components


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ1漢 .\n\0", max_size=12), max_size=5))
def test_word_hashes_are_unique_per_word_and_batch_independent(texts):
    tokenized = [regex.findall(WORD_PATTERN, text.lower()) for text in texts]
    words = Words.of(texts)
    all_tokens = [token for tokens in tokenized for token in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert words.hashes.tolist() == [
        Words.of([token]).hashes[0] for token in all_tokens
    ]
    assert len(set(words.hashes)) == len(set(all_tokens))
    unbatched_gap_hashes = [
        gap_hash for text in texts for gap_hash in Words.of([text]).gap_hashes
    ]
    assert words.gap_hashes.tolist() == unbatched_gap_hashes


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_find_matches_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = brute_force_components(
        20, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert merge_roots(np.arange(20), left, right).tolist() == expected


def test_minimize_matches_closed_form_ridge_regression():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 6))
    targets = rng.normal(size=30)
    prior = rng.normal(size=6)

    def loss_and_gradient(weights):
        residuals = features @ weights - targets
        return residuals @ residuals / 2, residuals @ features

    exact = np.linalg.solve(
        features.T @ features + 2 * np.eye(6), targets @ features + 2 * prior
    )
    assert np.allclose(minimize(loss_and_gradient, prior, 2.0, 50), exact, atol=1e-5)
