"""Test the ordinal quality model's gradient, threshold ordering and held-out accuracy."""

import random

import numpy as np
import pytest

from mirrorproof.llm import training
from mirrorproof.llm.quality import (
    HashedTexts,
    fit_quality,
    grade_quality,
    ordinal_loss,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    count_shuffles,
    numerical_gradient,
)
from tests.support import frame

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(rng: random.Random, grade: int) -> str:
    """Generate text with more academic words and fewer spam words as the grade increases."""
    words = generate_text(rng, 60).split() + rng.choices(
        ["proof", "lemma", "hence"], k=6 * grade
    )
    words += rng.choices(["click", "free", "winner"], k=6 * (3 - grade))
    return " ".join(rng.sample(words, len(words)))


def test_ordinal_loss_gradient_matches_numerical_gradient():
    rng = random.Random(12)
    features = HashedTexts.of(
        ["", *(make_graded_text(rng, n % 4) for n in range(11))], 16
    )
    grades = np.arange(12) % 4
    params = np.random.default_rng(0).normal(size=19) / 9
    expected = numerical_gradient(
        lambda x: ordinal_loss(x, 16, features, grades)[0], params, 1e-6
    )
    assert ordinal_loss(params, 16, features, grades)[1] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("shard_bytes", [10**9, 80_000])
def test_predicts_held_out_grades_with_one_or_more_training_shards(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(training, "SHARD_BYTES", shard_bytes)
    rng = random.Random(13)
    true_grades = [n % 4 for n in range(800)]
    df = documents(
        spark,
        [
            *(make_graded_text(rng, g) for g in true_grades),
            *EDGE_CASE_TEXTS,
            generate_text(rng, 10**5),
        ],
    )
    ratings_df = frame(
        spark,
        [*enumerate(true_grades[:600]), (700, None), (None, 2), (800, 0)],
        RATINGS_SCHEMA,
    )
    model = fit_quality(df, ratings_df, grades=4, width=1 << 12)
    assert (np.diff(model.thresholds) > 0).all()

    graded_df = grade_quality(df, model, min_grade=2)
    assert count_shuffles(graded_df) == 0
    rows = collect_by_id(
        graded_df, "expected_grade", "tail_probability", "grade_probabilities"
    )
    expected_grades, tail_probs, grade_probs = map(np.array, zip(*rows))
    assert np.mean(np.rint(expected_grades[600:800]) == true_grades[600:]) >= 0.9
    assert (grade_probs >= 0).all() and np.allclose(grade_probs.sum(axis=1), 1)
    assert np.allclose(grade_probs @ np.arange(4), expected_grades) and np.allclose(
        grade_probs[:, 2:].sum(axis=1), tail_probs
    )
    assert expected_grades[800] == expected_grades[801]


def test_empty_ratings_give_middle_grade_and_out_of_range_ratings_raise(spark):
    df = documents(spark, ["a text", None])
    model = fit_quality(df, frame(spark, [], RATINGS_SCHEMA), grades=3)
    assert collect_by_id(
        grade_quality(df, model, 1), "expected_grade"
    ) == pytest.approx([1, 1])
    with pytest.raises(ValueError, match="from 0 to 2"):
        fit_quality(df, frame(spark, [(0, 3)], RATINGS_SCHEMA), grades=3)


def test_sample_is_bounded_and_independent_of_order_and_duplicates(spark):
    df = documents(spark, map(str, range(500)))
    ratings_df = frame(spark, [(n, 1) for n in range(500)], RATINGS_SCHEMA)
    duplicated_dfs = df.union(df), ratings_df.union(ratings_df).repartition(3)
    samples = [
        sorted(
            training.sample_labelled_texts(
                *input_dfs, "grade", "doc_id", "text", 40
            ).collect()
        )
        for input_dfs in ((df, ratings_df), duplicated_dfs)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
