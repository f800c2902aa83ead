"""Document quality grading with ordinal regression on hashed text features.

Uses a cumulative-link (proportional odds) model. One weight vector maps a text to a latent quality
score, and ordered thresholds split that scale into grades:
``P(grade >= k) = sigmoid(quality - threshold[k])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mirrorproof.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    find_run_offsets,
    splitmix64,
    to_struct_array,
    expand_run_lengths,
)
from mirrorproof.llm.frames import with_struct_fields
from mirrorproof.llm.tasks import broadcast_model, make_text_udf, iter_text_slices
from mirrorproof.llm.training import (
    fit_in_shards,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from mirrorproof.llm.words import Words
from mirrorproof.plans.staging import Scratch

RESULT_SCHEMA = (
    "expected_grade double, tail_probability double, grade_probabilities array<double>"
)

# Upweight the few structural features, which are outnumbered by thousands of word features.
FORM_WEIGHT = 2.0


@dataclass(frozen=True)
class HashedTexts:
    """Sparse feature matrix in which text ``n`` has ``counts[n]`` (bucket, value) entries."""

    counts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: list[str], width: int) -> "HashedTexts":
        """Hash each text's words, punctuation, and bucketized length and repetition statistics."""
        words = Words.of(texts)
        stats = _bucketize_text_stats(words)
        stat_rows = np.repeat(np.arange(len(texts)), stats.shape[1])
        stat_hashes = splitmix64(
            (stats * stats.shape[1] + np.arange(stats.shape[1])).astype(np.uint64)
        )
        feature_groups = (
            _normalized_bag_features(words.rows, words.hashes, width, 1.0),
            _normalized_bag_features(words.rows, words.gap_hashes, width, FORM_WEIGHT),
            _normalized_bag_features(
                stat_rows, stat_hashes.ravel(), width, FORM_WEIGHT
            ),
        )
        rows, buckets, values = map(np.concatenate, zip(*feature_groups))
        order = np.argsort(rows, kind="stable")
        return cls(np.bincount(rows), buckets[order], values[order])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the weighted sum of each text's features."""
        return np.add.reduceat(
            weights[self.buckets] * self.values, counts_to_offsets(self.counts)[:-1]
        )

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of each bucket's values across texts."""
        return np.bincount(
            self.buckets, np.repeat(row_weights, self.counts) * self.values, width
        )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with shared ``weights`` and increasing ``thresholds`` for grades 1 and up."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: HashedTexts) -> np.ndarray:
        """Return ``P(grade >= k)`` per text, for ``k`` from 0 to one above the highest grade."""
        cutpoints = np.concatenate(([-np.inf], self.thresholds, [np.inf]))
        return sigmoid(features.times(self.weights)[:, None] - cutpoints)


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    grade: str = "grade",
    identifier: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
    width: int = 1 << 17,
    penalty: float = 0.3,
    steps: int = 60,
) -> QualityModel:
    """Fit a model to a sample of at most ``max_examples`` documents rated from 0 to ``grades - 1``.

    Texts are hashed into ``width`` buckets, and each task runs up to ``steps`` L-BFGS iterations
    with an L2 ``penalty``. Null ratings are ignored, duplicate ids use their highest rating, and
    invalid ratings raise ``ValueError``. With no ratings, all texts get the middle grade.
    """
    if grades < 2:
        raise ValueError("a scale needs at least two grades")
    if not ratings.where(~col(grade).isin(*range(grades))).isEmpty():
        raise ValueError(f"every {grade} must be a whole number from 0 to {grades - 1}")
    # Parameter layout: weights, first threshold, then log gaps, which keep the thresholds ordered.
    initial_params = np.zeros(width + grades - 1)
    initial_params[width] = (2 - grades) / 2

    def fit_shard(examples: pa.Table) -> np.ndarray:
        batches = [
            vars(HashedTexts.of(texts, width))
            for _, texts in iter_text_slices(examples["text"])
        ]
        features = HashedTexts(
            *(np.concatenate([batch[name] for batch in batches]) for name in batches[0])
        )
        labels = examples["label"].to_numpy()
        return minimize(
            lambda params: ordinal_loss(params, width, features, labels),
            initial_params,
            penalty,
            steps,
        )

    with Scratch(documents.sparkSession) as scratch:
        sample = sample_labelled_texts(
            documents, ratings, grade, identifier, text, max_examples
        )
        return _unpack_parameters(
            fit_in_shards(scratch.stage(sample), fit_shard, initial_params), width
        )


def grade_quality(
    documents: DataFrame, model: QualityModel, min_grade: int, text: str = "text"
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``grade_probabilities`` for each full text.

    Filter documents on ``tail_probability``, which is ``P(grade >= min_grade)``. Null texts are
    graded as empty strings, using only structural features. Requires no shuffle.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"the model's grades run from 0 to {len(model.thresholds)}")
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def grade_batch(texts: list[str]) -> pa.StructArray:
        tail_probs = model_broadcast.value.tails(
            HashedTexts.of(texts, len(model_broadcast.value.weights))
        )
        grade_probs = tail_probs[:, :-1] - tail_probs[:, 1:]
        return to_struct_array(
            expected_grade=tail_probs[:, 1:].sum(axis=1),
            tail_probability=tail_probs[:, min_grade],
            grade_probabilities=to_list_array(
                np.arange(len(texts) + 1) * grade_probs.shape[1], grade_probs.ravel()
            ),
        )

    return with_struct_fields(
        documents, make_text_udf(grade_batch, RESULT_SCHEMA)(text)
    )


def ordinal_loss(
    parameters: np.ndarray, width: int, features: HashedTexts, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the grades in ``labels`` and its gradient."""
    tail_probs = _unpack_parameters(parameters, width).tails(features)
    rows = np.arange(len(labels))
    p_at_least = tail_probs[rows, labels]
    p_above = tail_probs[rows, labels + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    # Loss gradients with respect to the thresholds below and above each text's grade.
    lower_grad = p_at_least * (1 - p_at_least) / likelihood
    upper_grad = -p_above * (1 - p_above) / likelihood
    num_cutpoints = tail_probs.shape[1]
    threshold_grad = (
        np.bincount(labels, lower_grad, num_cutpoints)
        + np.bincount(labels + 1, upper_grad, num_cutpoints)
    )[1:-1]
    gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, np.exp(parameters[width + 1 :])
    )
    weight_grad = features.transposed_times(-lower_grad - upper_grad, width)
    return -np.log(likelihood).sum(), np.concatenate((weight_grad, gap_grad))


def _unpack_parameters(parameters: np.ndarray, width: int) -> QualityModel:
    gaps = np.append(parameters[width], np.exp(parameters[width + 1 :]))
    return QualityModel(parameters[:width], np.cumsum(gaps))


def _normalized_bag_features(
    rows: np.ndarray, hashes: np.ndarray, width: int, norm: float
):
    """Return rows, buckets and ``norm * sqrt(relative frequency)``, normalizing for text length."""
    flat_indices = np.sort(
        rows * width + ((hashes >> 32) * np.uint64(width) >> 32).astype(np.int64)
    )
    offsets = find_run_offsets(flat_indices)
    feature_rows, buckets = np.divmod(flat_indices[offsets[:-1]], width)
    return (
        feature_rows,
        buckets,
        norm * np.sqrt(np.diff(offsets) / np.bincount(rows)[feature_rows]),
    )


def _bucketize_text_stats(words: Words) -> np.ndarray:
    """Bucketize each text's word count, characters per word, and duplicate 2- and 5-gram ratios."""
    chars_per_word = np.diff(words.origins) / np.maximum(words.counts, 1)
    stats = [2 * np.log2(words.counts + 1), 6 * np.log2(chars_per_word)]
    for ngram_size in (2, 5):
        hashes, offsets = words.ngrams(ngram_size)
        rows = expand_run_lengths(np.diff(offsets))[0]
        packed_keys = np.sort(rows << 40 | (hashes >> 24).astype(np.int64))
        distinct_counts = np.bincount(rows[find_run_offsets(packed_keys)[:-1]])
        stats.append(10 * (1 - distinct_counts / np.diff(offsets)))
    return np.column_stack(stats).astype(np.int64)
