"""A linear-chain conditional random field with two states (Lafferty, McCallum and Pereira, 2001).

Chains are processed in batches. Their items are concatenated, and ``lengths`` gives the size of each chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from turnout.llm import ragged

MAX_ITERATIONS = 2000
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with one row of ``weights`` each for the current, previous and next item's features.

    The weighted features sum to an item's unary score for the positive label. Adjacent items with the same
    label add ``coupling``; with two states, any transition matrix reduces to that plus a constant feature.
    """

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the positive label, given its whole chain."""
        unary, forward, backward = self._messages(features, lengths)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights and coupling."""
        unary, forward, backward = self._messages(features, lengths)
        same_chain = _same_chain_mask(lengths)
        sign = np.where(labels, 1.0, -1.0)
        conditional_logits = backward + self.coupling * np.append(
            0, sign[:-1] * same_chain
        )
        error = _sigmoid(forward + backward - unary) - labels
        errors = [
            error,
            np.append(error[1:] * same_chain, 0),
            np.append(0, error[:-1] * same_chain),
        ]
        left, right = forward[:-1], backward[1:]
        p_same_label = _sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        coupling_gradient = (p_same_label - (labels[:-1] == labels[1:])) @ same_chain
        return np.logaddexp(0, -sign * conditional_logits).sum(), np.append(
            errors @ features, coupling_gradient
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unary, forward and backward log odds. Both directions include the item's unary score."""
        unary, to_next, to_previous = self.weights @ features.T
        same_chain = _same_chain_mask(lengths)
        unary[1:] += to_next[:-1] * same_chain
        unary[:-1] += to_previous[1:] * same_chain
        return (
            unary,
            self._sweep(unary, lengths),
            self._sweep(unary[::-1], lengths[::-1])[::-1],
        )

    def _sweep(self, unary: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        logits = unary.copy()
        offsets = ragged.lengths_to_offsets(lengths)
        positions, ends = offsets[:-1] + 1, offsets[1:]
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            previous = logits[positions - 1]
            logits[positions] += np.logaddexp(
                previous + self.coupling, 0
            ) - np.logaddexp(previous, self.coupling)
            positions += 1
        return logits


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by minimizing the negative log-likelihood plus ``l2_penalty / 2`` times the squared L2 norm."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-1].reshape(3, -1), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, lengths, labels)
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return build_model(_minimize(objective, np.zeros(3 * features.shape[1] + 1)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        if -step @ gradient <= TOLERANCE * (1 + loss):
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} steps.")


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _same_chain_mask(lengths: np.ndarray) -> np.ndarray:
    """Return whether each item except the last is in the same chain as the next item."""
    return ~ragged.changes(ragged.lengths_to_row_ids(lengths))[1:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
