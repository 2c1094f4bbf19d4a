"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001).

With two labels, every forward and backward message is a single number: the log-odds of label 1.
"""

from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import offsets
from panelcast.llm.learning import minimize_adam, sigmoid

L2_PENALTY = 1e-3


class LinearChainCRF(NamedTuple):
    """CRF parameters: the feature weights for label 1 and the label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position of the concatenated sequences."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, self.transitions, lengths)
        return sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 150
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional likelihood of the labels with L2 regularization."""
    transition_starts = np.delete(np.arange(len(labels)), offsets(lengths)[1:] - 1)
    observed_counts = np.bincount(
        2 * labels[transition_starts] + labels[transition_starts + 1], minlength=4
    )

    def unpack_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        model = unpack_model(parameters)
        emissions = features @ model.weights
        forward, backward = _forward_backward(emissions, model.transitions, lengths)
        left = forward[transition_starts]
        right = backward[transition_starts + 1]
        scores = np.stack(
            [np.zeros_like(left), right, left, left + right]
        ) + model.transitions.reshape(4, 1)
        exp_scores = np.exp(scores - scores.max(axis=0))
        expected_counts = (exp_scores / exp_scores.sum(axis=0)).sum(axis=1)
        errors = sigmoid(forward + backward - emissions) - labels
        return (
            np.concatenate([expected_counts - observed_counts, errors @ features])
            / len(labels)
            + L2_PENALTY * parameters
        )

    return unpack_model(
        minimize_adam(
            compute_gradient, np.zeros(4 + features.shape[1]), steps, rate=0.2
        )
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log-odds at each position. Both include that position's emission."""
    return (
        _forward_pass(emissions, transitions, lengths),
        _forward_pass(emissions[::-1], transitions.T, lengths[::-1])[::-1],
    )


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the forward log-odds one time step at a time, vectorized across all sequences."""
    order = np.argsort(-lengths)
    starts = offsets(lengths)[order]
    log_odds = emissions.copy()
    time_steps = np.arange(1, lengths.max(initial=0))
    for time_step, n_active in zip(
        time_steps, np.searchsorted(-lengths[order], -time_steps)
    ):
        positions = starts[:n_active] + time_step
        to_zero, to_one = np.logaddexp(
            transitions[0, :, None], transitions[1, :, None] + log_odds[positions - 1]
        )
        log_odds[positions] += to_one - to_zero
    return log_odds
