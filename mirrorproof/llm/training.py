"""Shared training utilities: bounded sampling, an L-BFGS optimiser, and data-parallel fitting."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.tasks import prepare_workers, text_or_empty
from mirrorproof.plans.staging import Staged

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Approximate size of the training data fitted by each task.
SHARD_BYTES = 8 << 20

REMEMBERED_STEPS = 8


def bounded_sample(frame: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hashing ``key``, so retries are deterministic."""
    uniform_hash = xxhash64(lit("training sample"), key) / 2.0**64 + 0.5
    # Pre-filter to keep the input to the final top-k proportional to the sample size.
    fraction = (1.2 * max_rows + 100) / max(frame.count(), 1)
    return (
        frame.where(uniform_hash <= fraction)
        .distinct()
        .orderBy(uniform_hash, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    identifier: str,
    text: str,
    max_rows: int,
) -> DataFrame:
    """Return ``id, text, label`` for up to ``max_rows`` labelled documents, deduplicated by id.

    Rows with a null id or label are dropped. Duplicate ids take their maximum label and text.
    """
    id_labels = labels.select(
        col(identifier).alias("id"), col(label).cast("int").alias("label")
    )
    id_labels = (
        id_labels.dropna().groupBy("id").agg(*aliased_columns(label="max(label)"))
    )
    return (
        documents.select(col(identifier).alias("id"), text_or_empty(text).alias("text"))
        .join(broadcast(bounded_sample(id_labels, "id", max_rows)), "id")
        .groupBy("id", "label")
        .agg(*aliased_columns(text="max(text)"))
    )


def fit_in_shards(
    examples: Staged, fit: Callable[[pa.Table], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Fit weights on hash-partitioned shards of the examples, one task each, and average them.

    The examples must have a ``text`` column. With no examples, the weights stay at ``start``.
    """
    prepare_workers()
    n_examples = examples.rows

    def compute_weight_deltas(shard: pa.Table) -> pa.Table:
        delta = (fit(shard.sort_by("text")) - start) * len(shard) / n_examples
        return pa.table(
            {"position": np.flatnonzero(delta), "change": delta[delta != 0]}
        )

    n_shards = max(math.ceil(examples.size_bytes / SHARD_BYTES), 1)
    mean_deltas = (
        examples.frame.withColumn(
            "shard", pmod(xxhash64("text"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(compute_weight_deltas, "position bigint, change double")
        .groupBy("position")
        .agg(*aliased_columns(change="sum(change)"))
        .toArrow()
    )
    weights = start.copy()
    weights[mean_deltas["position"].to_numpy()] += mean_deltas["change"].to_numpy()
    return weights


def minimize(
    loss: Objective, prior: np.ndarray, penalty: float, steps: int
) -> np.ndarray:
    """Run L-BFGS on ``loss`` (value and gradient) with an L2 ``penalty`` centred on ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        delta = weights - prior
        return value + penalty / 2 * (delta @ delta), gradient + penalty * delta

    weights, history = prior, deque(maxlen=REMEMBERED_STEPS)
    value, gradient = objective(weights)
    for _ in range(steps):
        direction = _compute_descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(20):
            step = step_size * direction
            next_value, next_gradient = objective(weights + step)
            if next_value < value + 1e-4 * (gradient @ step):
                break
        else:
            return weights
        if step @ (grad_diff := next_gradient - gradient) > 1e-12:
            history.append((step, grad_diff))
        weights, value, gradient = weights + step, next_value, next_gradient
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
