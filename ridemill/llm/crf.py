"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array, and ``is_first`` marks the start of each. A token's score
is the log potential of tag 1 relative to tag 0, and ``transitions[a, b]`` is the log potential of
tag ``b`` following ``a``. With two tags, every forward or backward message is a single ratio.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LANE_TOKENS = 128
_MAX_SCORE = 40.0
_LBFGS_HISTORY_SIZE = 12

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def marginals(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of tag 1, given its full sequence."""
    odds, forward, backward = _forward_backward(scores, is_first, transitions)
    odds = odds * forward * backward
    return odds / (1 + odds)


def log_loss(
    scores: np.ndarray,
    is_first: np.ndarray,
    transitions: np.ndarray,
    tags: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and transitions.

    ``weights`` holds the sequence weight for each token.
    """
    odds, forward, backward = _forward_backward(scores, is_first, transitions)
    factors = np.exp(transitions)
    prefix_odds = odds * forward
    suffix_odds = odds * backward
    left_idx = np.flatnonzero(~is_first[1:])
    normalizers = 1 + prefix_odds
    normalizers[left_idx] = factors[0, 0] + factors[1, 0] * prefix_odds[left_idx]
    observed = np.bincount(
        2 * tags[left_idx] + tags[left_idx + 1], weights[left_idx], 4
    ).reshape(2, 2)
    loss = (
        weights @ (np.log(normalizers) - tags * np.log(odds))
        - (observed * transitions).sum()
    )

    alpha = np.stack((np.ones(len(left_idx)), prefix_odds[left_idx]))
    beta = np.stack((np.ones(len(left_idx)), suffix_odds[left_idx + 1]))
    expected = factors * (
        alpha * weights[left_idx] / (alpha * (factors @ beta)).sum(0) @ beta.T
    )
    return (
        loss,
        weights * (1 - 1 / (1 + prefix_odds * backward) - tags),
        expected - observed,
    )


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, to a relative ``tolerance`` on its value."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * (gradient @ step) or not step.any():
                break
            step /= 2
        if value - next_value <= tolerance * max(abs(value), 1):
            return x + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - (grad_delta @ result) / (step @ grad_delta)) * step
    return result


def _forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    factors = np.exp(transitions)
    forward = _forward_messages(odds, np.roll(is_first, -1), factors)
    backward = _forward_messages(odds[::-1], is_first[::-1], factors.T)[::-1]
    return odds, forward, backward


def _forward_messages(
    odds: np.ndarray, is_last: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message: the odds of tag 1 given the preceding tokens.

    The recurrence is sequential, so it is vectorized as a prefix scan over fixed-size lanes. Each
    lane's tokens are composed into one 2 x 2 transfer matrix, a short loop propagates the message
    between lanes, and then all lanes are rerun from their correct initial messages.
    """
    padding = (0, -len(odds) % _LANE_TOKENS)
    lane_odds = np.pad(odds, padding).reshape(-1, _LANE_TOKENS).T.copy()
    lane_is_last = np.pad(is_last, padding).reshape(-1, _LANE_TOKENS).T.copy()

    to_zero, to_one = np.repeat(np.eye(2)[:, :, None], lane_odds.shape[1], axis=2)
    for step_odds, step_is_last in zip(lane_odds, lane_is_last):
        via_zero, via_one = to_zero, to_one * step_odds
        to_zero = factors[0, 0] * via_zero + factors[1, 0] * via_one
        to_one = np.where(
            step_is_last, to_zero, factors[0, 1] * via_zero + factors[1, 1] * via_one
        )
        scale = 1 / to_zero.sum(axis=0)
        to_zero, to_one = to_zero * scale, to_one * scale

    initial_messages = [1.0]
    for a, b, c, d in np.concatenate((to_one, to_zero)).T.tolist():
        initial_messages.append(
            (a + b * initial_messages[-1]) / (c + d * initial_messages[-1])
        )

    messages = np.empty_like(lane_odds)
    message = np.array(initial_messages[:-1])
    for step, (step_odds, step_is_last) in enumerate(zip(lane_odds, lane_is_last)):
        messages[step], ratio = message, message * step_odds
        message = (factors[0, 1] + factors[1, 1] * ratio) / (
            factors[0, 0] + factors[1, 0] * ratio
        )
        message[step_is_last] = 1
    return messages.T.ravel()[: len(odds)]
