"""A conditional random field (CRF) on an arbitrary graph, with loopy belief propagation.

A node's unary potential for a label is the weighted sum of its features. An edge incurs the penalty
for its kind when its endpoints have different labels (a Potts model).
"""

from dataclasses import dataclass

import numpy as np

MAX_SWEEPS = 30
CONVERGENCE_TOLERANCE = 1e-3

# Fraction of the previous message retained in each update, to prevent oscillation on cycles.
DAMPING = 0.2


@dataclass(frozen=True)
class Graph:
    """Node ``features`` and their ``values``, plus edge endpoints (``ends``) and ``kinds``."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class Beliefs:
    """Node marginals, edge disagreement probabilities and the Bethe approximation of ``log Z``."""

    labels: np.ndarray
    disagreement: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class Field:
    """CRF parameters: a weight per label and feature, and a penalty per edge kind."""

    weights: np.ndarray
    penalties: np.ndarray

    def flat(self) -> np.ndarray:
        """Return all parameters as a flat vector."""
        return np.concatenate((self.weights.ravel(), self.penalties))

    def with_parameters(self, params: np.ndarray) -> "Field":
        """Return a CRF of the same shape built from a flat parameter vector."""
        weights, penalties = np.split(params, [self.weights.size])
        return Field(weights.reshape(self.weights.shape), penalties)

    def potentials(self, graph: Graph) -> np.ndarray:
        """Return the unary log-potentials, with one row per label and one column per node."""
        return np.stack(
            [(row[graph.features] * graph.values).sum(axis=0) for row in self.weights]
        )

    def infer(self, graph: Graph) -> Beliefs:
        """Run synchronous sum-product message passing until convergence or ``MAX_SWEEPS``."""
        scores = self.potentials(graph)
        num_edges = len(graph.kinds)
        connected_nodes, senders = np.unique(graph.ends.ravel(), return_inverse=True)
        receivers = np.roll(senders, num_edges)
        edge_potentials = np.tile(np.exp(-self.penalties[graph.kinds]), 2)

        def aggregate_messages(messages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return connected nodes' beliefs, and cavity beliefs that omit the receiver's message."""
            beliefs = scores[:, connected_nodes] + [
                np.bincount(receivers, m, len(connected_nodes)) for m in messages
            ]
            return beliefs, beliefs[:, senders] - np.roll(messages, num_edges, axis=1)

        messages = np.zeros((len(scores), 2 * num_edges))
        for _ in range(MAX_SWEEPS):
            sender_probs = _softmax_with_logsumexp(aggregate_messages(messages)[1])[0]
            delta = (
                np.log(edge_potentials + (1 - edge_potentials) * sender_probs)
                - messages
            )
            messages += (1 - DAMPING) * delta
            if np.abs(delta).max(initial=0) < CONVERGENCE_TOLERANCE:
                break
        scores[:, connected_nodes], cavity_scores = aggregate_messages(messages)

        marginals, node_log_z = _softmax_with_logsumexp(scores)
        cavity_probs, cavity_log_z = _softmax_with_logsumexp(cavity_scores)
        agree_mass = (cavity_probs[:, :num_edges] * cavity_probs[:, num_edges:]).sum(
            axis=0
        )
        disagree_mass = edge_potentials[:num_edges] * (1 - agree_mass)
        edge_log_z = cavity_log_z.sum() + np.log(agree_mass + disagree_mass).sum()
        log_partition = node_log_z.sum() + edge_log_z - node_log_z[graph.ends].sum()
        return Beliefs(
            marginals, disagree_mass / (agree_mass + disagree_mass), log_partition
        )

    def loss(self, graph: Graph, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the true ``labels`` and its flattened gradient."""
        beliefs = self.infer(graph)
        nodes = np.arange(len(labels))
        labels_differ = labels[graph.ends[0]] != labels[graph.ends[1]]
        score = (
            self.potentials(graph)[labels, nodes].sum()
            - self.penalties[graph.kinds] @ labels_differ
        )
        residuals = beliefs.labels.copy()
        residuals[labels, nodes] -= 1
        weight_grads = [
            np.bincount(
                graph.features.ravel(),
                (graph.values * row).ravel(),
                self.weights.shape[1],
            )
            for row in residuals
        ]
        penalty_grads = np.bincount(
            graph.kinds, labels_differ - beliefs.disagreement, len(self.penalties)
        )
        return beliefs.log_partition - score, np.concatenate(
            (*weight_grads, penalty_grads)
        )


def _softmax_with_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each column."""
    max_scores = scores.max(axis=0)
    exp_scores = np.exp(scores - max_scores)
    sum_exp = exp_scores.sum(axis=0)
    return exp_scores / sum_exp, max_scores + np.log(sum_exp)
