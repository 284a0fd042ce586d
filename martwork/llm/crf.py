"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Each position has named features, whose weights sum to its emission score for label 1. Each step
between adjacent positions has one of a few types, and each type has its own transition matrix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 32


@dataclass(frozen=True)
class Chain:
    """A sequence with features, an incoming step type and, for training, a label per position."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[bool] = ()


@dataclass(frozen=True)
class Crf:
    """Feature weights, and transition scores indexed by step type, previous label and next label."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Unknown features have zero weight."""
        get_weight = self.weights.get
        best_neg = best_pos = 0.0
        backpointers = []
        for features, step in zip(chain.features, chain.steps, strict=True):
            from_neg, from_pos = (
                self.transitions[step] if backpointers else ((0, 0), (0, 0))
            )
            to_neg = (best_neg + from_neg[0], best_pos + from_pos[0])
            to_pos = (best_neg + from_neg[1], best_pos + from_pos[1])
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            best_neg = max(to_neg)
            best_pos = max(to_pos) + sum(filter(None, map(get_weight, features)))
        labels, label = [], best_pos > best_neg
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    n_step_types: int,
    *,
    epochs: int = 12,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.02,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad.

    Training is deterministic given the same chains in the same order.
    """
    chains = sorted(
        (chain for chain in chains if chain.labels), key=lambda c: len(c.labels)
    )
    names = sorted(
        {name for chain in chains for features in chain.features for name in features}
    )
    feature_ids = {name: index for index, name in enumerate(names)}
    batches = [
        _Batch(chains[start : start + _BATCH_SIZE], feature_ids)
        for start in range(0, len(chains), _BATCH_SIZE)
    ]
    parameters = np.zeros(len(names) + 4 * n_step_types)
    weights = parameters[: len(names)]
    transitions = parameters[len(names) :].reshape(-1, 2, 2)
    squared_grad_sum = np.ones_like(parameters)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(batches)):
            gradient = (
                batches[index].gradient(weights, transitions) - l2_penalty * parameters
            )
            squared_grad_sum += gradient**2
            parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return Crf(dict(zip(names, weights.tolist(), strict=True)), transitions.tolist())


def compute_pairwise_marginals(scores: np.ndarray) -> np.ndarray:
    """Compute the probability of each label pair at each step with the forward-backward algorithm.

    Both arrays are indexed by position, chain, previous label and current label. ``scores`` are
    in log space.
    """
    forward = np.zeros((len(scores) + 1, scores.shape[1], 2))
    backward = np.zeros_like(forward)
    for t in range(len(scores)):
        forward[t + 1] = np.logaddexp.reduce(forward[t, :, :, None] + scores[t], axis=1)
    for t in reversed(range(len(scores))):
        backward[t] = np.logaddexp.reduce(
            scores[t] + backward[t + 1, :, None, :], axis=2
        )
    log_partition = np.logaddexp.reduce(forward[-1], axis=1)[:, None, None]
    return np.exp(
        forward[:-1, :, :, None] + scores + backward[1:, :, None, :] - log_partition
    )


class _Batch:
    """A batch of padded chains. Padding has no features or transitions, so it adds no gradient."""

    def __init__(self, chains: Sequence[Chain], feature_ids: Mapping[str, int]) -> None:
        shape = (max(len(chain.labels) for chain in chains), len(chains))
        self.labels = np.zeros(shape, int)
        self.steps = np.zeros(shape, int)
        self.has_step = np.zeros(shape, bool)
        cells, features = [], []
        for column, chain in enumerate(chains):
            length = len(chain.labels)
            self.labels[:length, column], self.steps[:length, column] = (
                chain.labels,
                chain.steps,
            )
            self.has_step[1:length, column] = True
            for row, names in enumerate(chain.features):
                cells += [row * len(chains) + column] * len(names)
                features += map(feature_ids.get, names)
        self.cells = np.array(cells, int)
        self.features = np.array(features, int)

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the gradient: observed minus expected counts for features, then transitions."""
        emissions = np.bincount(self.cells, weights[self.features], self.labels.size)
        scores = transitions[self.steps] * self.has_step[:, :, None, None]
        scores[..., 1] += emissions.reshape(*self.labels.shape, 1)
        observed = np.eye(4)[2 * np.roll(self.labels, 1, axis=0) + self.labels]
        residuals = observed.reshape(scores.shape) - compute_pairwise_marginals(scores)
        emission_grad = residuals[..., 1].sum(axis=2).ravel()
        transition_grad = np.zeros_like(transitions)
        np.add.at(transition_grad, self.steps[self.has_step], residuals[self.has_step])
        feature_grad = np.bincount(
            self.features, emission_grad[self.cells], len(weights)
        )
        return np.concatenate([feature_grad, transition_grad.ravel()])
