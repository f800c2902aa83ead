"""Test fuzzy matching against brute force, context scoring, and accuracy on held-out texts.

All insults here are made up for the tests.
"""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorproof.llm.lexicon import MAX_SUFFIX_LENGTH, Lexicon
from mirrorproof.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from mirrorproof.llm.toxicity_training import fit_toxicity
from mirrorproof.llm.words import Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    count_shuffles,
)
from tests.support import frame

INSULTS = ["numbskull", "twerp", "dimwit", "stinker"]
MODEL = ToxicityModel(Lexicon.of(dict.fromkeys(INSULTS, 1.0), harmless=["sticker"]))
LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


def distance_to_term(word: str, term: str) -> int:
    suffix_lengths = (
        range(min(MAX_SUFFIX_LENGTH, len(word)) + 1) if term.endswith("*") else [0]
    )
    return min(
        distance(word[: len(word) - suffix_length], term.rstrip("*"))
        for suffix_length in suffix_lengths
    )


def assess(text: str, model: ToxicityModel = MODEL) -> dict:
    return model.assess([text])[0].as_py()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.from_regex(r"[abé]{1,7}\*?", fullmatch=True), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", min_size=1, max_size=14), max_size=12),
)
def test_automata_match_exactly_the_terms_within_max_edit_distance(max_edits, words):
    lexicon = Lexicon({term: [1.0] * (edits + 1) for term, edits in max_edits.items()})
    matches = lexicon.all_matches(Words.of(words), np.arange(len(words)))
    assert sorted(zip(matches.words, matches.terms, matches.edits)) == [
        (word_index, term_index, distance_to_term(word, term))
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(lexicon.terms)
        if distance_to_term(word, term) <= max_edits[term]
    ]


def test_matches_max_length_term_and_rejects_invalid_terms():
    lexicon = Lexicon.of({"a" * 60: 1.0})
    assert lexicon.find(
        Words.of(["a" * n for n in (57, 58, 62, 63, 900)])
    ).words.tolist() == [1, 2]
    for term in ("a" * 61, "a" * 57 + "*", "two words", "", "*", "a*b", "a**"):
        with pytest.raises(ValueError, match="one word"):
            Lexicon.of({term: 1.0})


def test_returns_spans_for_misspellings_and_ignores_allowlisted_words():
    hits = assess("😀 NUMSKUL, twurp and a sticker, d1mw17 57 5717637")["hits"]
    actual = [(hit["term"], hit["start"], hit["end"], hit["edits"]) for hit in hits]
    assert actual == [
        ("numbskull", 2, 9, 2),
        ("twerp", 11, 16, 1),
        ("dimwit", 32, 38, 0),
    ]


@pytest.mark.parametrize(
    "text, abusive",
    [
        ("You are a dimwit.", True),
        ("you d1mwit, you numbskul", True),
        ("Don't be a twerp, it's what a dimwit does", True),
        ('"Fine", you dimwit, "whatever"', True),
        ('The note said "you are a dimwit" in red ink.', False),
        ("«Twerp» and “dimwit” are on the list.", False),
        ("> you dimwit\nPlease keep it civil.", False),
        ("The word dimwit is an insult.", False),
    ],
)
def test_context_distinguishes_quotation_from_abuse(text, abusive):
    result = assess(text)
    assert result["hits"] and (result["score"] >= 0.5) == abusive


def test_context_does_not_leak_across_documents():
    texts = ['said the word "', "dimwit", '" you']
    assert MODEL.assess(texts)[1].as_py() == assess("dimwit")


def test_scores_edge_case_and_long_texts_without_truncation_or_shuffle(spark):
    long_text = (
        generate_text(random.Random(1), 200_000) + " you twerp, you dimwit, you stinker"
    )
    df = documents(spark, [*EDGE_CASE_TEXTS, long_text])
    assert count_shuffles(score_toxicity(df, MODEL)) == 0
    *benign_scores, toxic_score = collect_by_id(score_toxicity(df, MODEL), "score")
    assert len(set(benign_scores)) == 1 and 0 < benign_scores[0] < 0.5 < toxic_score
    assert collect_by_id(drop_toxic(df, MODEL), "text") == EDGE_CASE_TEXTS


def test_trained_model_generalises_and_is_robust_to_near_duplicates(spark):
    rng = random.Random(2)

    def make_example(toxic: bool) -> str:
        words = generate_text(rng, rng.randint(40, 200)).split() + rng.choices(
            INSULTS, k=3 * toxic
        )
        return " ".join(
            rng.sample(words, len(words)) + ["sticker"] * (rng.random() < 0.1)
        )

    duplicated_text = make_example(True) + " lighthouse"
    labelled = [(make_example(n % 6 == 0), int(n % 6 == 0)) for n in range(400)]
    labelled += [(edited(rng, duplicated_text, 1), 1) for _ in range(100)] + [
        (None, 0),
        ("twerp", None),
    ]
    labels_df = frame(
        spark, [(n, label) for n, (_, label) in enumerate(labelled)] * 2, LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, [text for text, _ in labelled]), labels_df)
    assert (
        set(INSULTS) <= set(model.lexicon.terms)
        and "lighthouse" not in model.lexicon.terms
    )
    assert "sticker" in model.lexicon.harmless

    true_labels = [n % 2 == 0 for n in range(200)]
    held_out_texts = [
        make_example(toxic).replace("i", "1") if toxic else make_example(toxic)
        for toxic in true_labels
    ]
    predicted = model.assess(held_out_texts).field("score").to_numpy() >= 0.5
    assert np.mean(predicted == true_labels) >= 0.97


def test_learned_stem_matches_unseen_forms_but_not_benign_words(spark):
    rng = random.Random(6)
    forms = [f"twerp{vowel}{consonant}" for vowel in "aeiou" for consonant in "mnrst"]
    labelled = [(f"{generate_text(rng, 60)} {form}", 1) for form in forms]
    labelled += [
        (generate_text(rng, 60) + " twerpish" * (n < 3), 0) for n in range(200)
    ]
    labels_df = frame(
        spark, [(n, label) for n, (_, label) in enumerate(labelled)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, [text for text, _ in labelled]), labels_df)
    assert model.lexicon.terms == ["twerp*"]
    for word, toxic in (
        ("twerpoxy", True),
        ("twerpish", False),
        ("twerpological", False),
    ):
        assert (
            assess(f"{generate_text(rng, 60)} {word}", model)["score"] >= 0.5
        ) == toxic


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (None, 1)]])
def test_falls_back_to_known_terms_when_a_class_is_missing(spark, labels):
    df = documents(spark, ["some text"])
    model = fit_toxicity(df, frame(spark, labels, LABELS_SCHEMA), known_terms=["twerp"])
    assert (
        assess("you twerp", model)["score"] > 0.5 > assess("some text", model)["score"]
    )
