"""A linear-chain conditional random field (CRF) with the binary labels 0 and 1.

A label sequence y scores sum(y[t] * emission[t]) + coupling * sum(y[t-1] * y[t]). Sequences are concatenated into
one array, and `is_continuation[t]` indicates whether position t belongs to the same sequence as t - 1.
"""

import numpy as np

_MAX_LOG_ODDS = 40.0


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) with the initial value x[-1] = 1.

    Adjacent steps compose into one, so each recursion level halves the length and no per-position loop is needed.
    """
    x = np.empty(len(a))
    if len(a) > 1:
        even = slice(0, len(a) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (c[odd] * b[even] + 1)
        x[odd] = _solve_recurrence(
            (a[odd] * a[even] + b[odd] * c[even]) * scale,
            (a[odd] * b[even] + b[odd]) * scale,
            (c[odd] * a[even] + c[even]) * scale,
        )
    previous_x = np.concatenate([[1.0], x[1::2]])[: (len(a) + 1) // 2]
    x[::2] = (a[::2] * previous_x + b[::2]) / (c[::2] * previous_x + 1)
    return x


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the factor that all earlier positions contribute to the odds of label 1 at each position."""
    previous_odds = np.roll(odds, 1)
    return _solve_recurrence(
        transitions * previous_odds, np.ones(len(odds)), previous_odds
    )


def marginals(
    emissions: np.ndarray, coupling: float, is_continuation: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run forward-backward to get each position's probability of label 1 and the expected count of 1-to-1 transitions."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(is_continuation, np.exp(coupling), 1.0)
    forward = odds * _forward_messages(odds, transitions)
    backward = _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    left_odds = np.roll(forward, 1)
    right_odds = odds * backward
    pair_weights = transitions * left_odds * right_odds
    marginal_odds = forward * backward
    return marginal_odds / (1 + marginal_odds), float(
        (pair_weights / (1 + left_odds + right_odds + pair_weights)).sum(
            where=is_continuation
        )
    )
