"""Forward and backward recursions over many sequences at once.

Sequences lie one after the other in flat arrays.  Each step handles one position of every sequence that is long
enough, so the work per position is a small matrix product over all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def segments(row_start: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows cut into pieces of at most ``longest`` positions: first position, length and row of each, in order."""
    n = np.diff(row_start)
    count = -(-n // longest)
    row = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    first = row_start[row] + nth * longest
    return first, np.minimum(longest, row_start[row + 1] - first), row


class Steps:
    """Positions of many sequences, first to last; long sequences come first in every step."""

    def __init__(self, first: np.ndarray, length: np.ndarray):
        self.order = np.argsort(-length, kind="stable")
        self._first = first[self.order]
        self._open = np.searchsorted(-length[self.order], -np.arange(length.max(initial=0)), side="left")

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self._first[:n] + t for t, n in enumerate(self._open))

    def __reversed__(self) -> Iterator[np.ndarray]:
        return (self._first[:n] + t for t, n in reversed([*enumerate(self._open)]))


def forward(steps: Steps, begin: np.ndarray, moves: np.ndarray, weights: Callable[[np.ndarray], np.ndarray],
            see: Callable[[np.ndarray, np.ndarray, np.ndarray], None] = lambda *_: None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled state weights after the last position of each sequence, and the logarithm of their scale.

    ``begin`` has the state weights before the first position (one row, or one per sequence), ``moves`` the weights
    from state to state, and ``weights`` gives those of the states at some positions.  ``see`` gets every step's
    positions, scaled weights and scales.
    """
    n = len(steps.order)
    state, log_scale = np.zeros((n, len(moves))), np.zeros(n)
    for t, at in enumerate(steps):
        before = np.broadcast_to(begin, state.shape)[steps.order][:len(at)] if t == 0 else state[:len(at)] @ moves
        now = before * weights(at)
        scale = now.sum(axis=1)
        now /= scale[:, None]
        state[:len(at)] = now
        log_scale[:len(at)] += np.log(scale)
        see(at, now, scale)
    back = np.empty_like(steps.order)
    back[steps.order] = np.arange(n)
    return state[back], log_scale[back]


def posteriors(steps: Steps, begin: np.ndarray, moves: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities at every position given the whole sequence, and the expected moves from state to state.

    ``weights`` has a row of state weights per position.
    """
    alpha, scales = np.zeros(weights.shape), np.ones(len(weights))

    def keep(at: np.ndarray, now: np.ndarray, scale: np.ndarray) -> None:
        alpha[at], scales[at] = now, scale

    forward(steps, begin, moves, weights.__getitem__, keep)
    beta = np.ones((len(steps.order), len(moves)))
    expected, later = np.zeros(moves.shape), 0
    for at in reversed(steps):
        if later:  # the first ``later`` sequences go on after this position
            after = at[:later] + 1
            ahead = weights[after] * beta[:later] / scales[after][:, None]
            expected += alpha[at[:later]].T @ ahead
            beta[:later] = ahead @ moves.T
        alpha[at] *= beta[:len(at)]
        later = len(at)
    return alpha, expected * moves
