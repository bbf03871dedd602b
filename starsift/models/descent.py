"""Quasi-Newton descent on a smooth loss plus an elastic-net penalty: L-BFGS, or OWL-QN with L1.

A descent names a point and is told the loss and gradient there, until it is done. Many descents can
thus share each pass over the data, and each can be stored between two passes.
"""

import math
from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from starsift.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_CORRECTIONS = 10
_MAX_STALLED_ITERATIONS = 20
_MAX_LINE_SEARCH_ITERATIONS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class _Evaluation(NamedTuple):
    """A point, the objective there, and the gradient of all of it but the L1 part."""

    point: np.ndarray
    value: float
    gradient: np.ndarray


class LbfgsOptimizer:
    """Minimises from ``start``. The last coordinate is the intercept, which has no penalty.

    ``point`` is where the loss is wanted next, or the best point once the descent is ``done``.
    """

    def __init__(
        self, start: np.ndarray, l1: float, l2: float, max_iter: int, tolerance: float
    ):
        self.point, self.done = start, False
        self._l1 = l1
        self._l2 = l2
        self._steps_left = max_iter
        self._tolerance = tolerance
        self._history = deque(maxlen=_NUM_CORRECTIONS)
        self._values = deque(maxlen=_MAX_STALLED_ITERATIONS)
        self._here = self._search = None

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Take in the loss and its gradient at ``point``, and choose the next one."""
        slopes = np.append(self.point[:-1], 0)
        value = (
            loss + self._l1 * np.abs(slopes).sum() + self._l2 * _dot(slopes, slopes) / 2
        )
        there = _Evaluation(self.point, value, gradient + self._l2 * slopes)
        if self._here is None or self._search.accepts(there):
            self._move_to(there)
        while self._search is not None:
            self.point = self._search.next_point()
            if self.point is not None:
                return
            if self._search.best is None:
                break
            self._move_to(self._search.best)
        self.point, self.done = self._here.point, True

    def _move_to(self, there: _Evaluation) -> None:
        """Take a step, and begin the search for another unless this one is the last."""
        if self._here is not None:
            changes = (
                there.point - self._here.point,
                there.gradient - self._here.gradient,
            )
            self._history.append(np.array(changes, np.float32))
        self._here, self._search = there, None
        uphill = _uphill(there, self._l1) if self._l1 else there.gradient
        flat = math.sqrt(_dot(uphill, uphill)) <= self._tolerance
        stalled = (
            len(self._values) > 1 and self._values[0] - there.value <= self._tolerance
        )
        if flat or stalled or self._steps_left <= 0:
            return
        self._steps_left -= 1
        self._values.append(there.value)
        free = (
            np.flatnonzero((there.point != 0) | (uphill != 0))
            if self._l1
            else slice(None)
        )
        history = ((move[free], change[free]) for move, change in self._history)
        direction = np.zeros(len(uphill))
        direction[free] = -_quasi_newton_step(uphill[free], history)
        self._search = (_OrthantLineSearch if self._l1 else _StrongWolfeLineSearch)(
            there, uphill, direction
        )


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    # BLAS would start threads, which wait for cores that tasks are using.
    return float((one * other).sum())


def _uphill(at: _Evaluation, l1: float) -> np.ndarray:
    """The shortest subgradient of the whole objective."""
    at_zero = at.gradient - at.gradient.clip(-l1, l1)
    slopes = np.where(at.point == 0, at_zero, at.gradient + l1 * np.sign(at.point))
    return np.append(slopes[:-1], at.gradient[-1])


def _quasi_newton_step(gradient: np.ndarray, history: Iterable[tuple]) -> np.ndarray:
    """The gradient over the curvature that earlier moves showed; of length 1 without any."""
    pairs = [
        (move, change, bend)
        for move, change in history
        if (bend := _dot(move, change)) > 0
    ]
    if not pairs:
        return gradient / math.sqrt(_dot(gradient, gradient))
    step, shares = gradient.astype(np.float32), []
    for move, change, bend in reversed(pairs):
        shares.append(_dot(move, step) / bend)
        step -= shares[-1] * change
    _, change, bend = pairs[-1]
    step *= bend / _dot(change, change)
    for (move, change, bend), share in zip(pairs, reversed(shares)):
        step += (share - _dot(change, step) / bend) * move
    return step


class _OrthantLineSearch:
    """Halves the step until it pays. A coefficient that would change its sign stops at zero."""

    def __init__(self, here: _Evaluation, uphill: np.ndarray, direction: np.ndarray):
        self._here = here
        self._uphill = uphill
        self._direction = direction
        self._n_tries = 0
        self._promised = 0.0
        self.best = None

    def next_point(self) -> np.ndarray | None:
        """The point to try, or None if the search gives up."""
        start = self._here.point
        signs = np.append(np.sign(np.where(start == 0, -self._uphill, start))[:-1], 0)
        while self._n_tries < _MAX_LINE_SEARCH_ITERATIONS:
            point = start + self._direction / 2**self._n_tries
            point[point * signs < 0] = 0
            self._n_tries += 1
            self._promised = _dot(self._uphill, point - start)
            if self._promised < 0:
                return point
        return None

    def accepts(self, there: _Evaluation) -> bool:
        """Whether the point just tried ends the search."""
        return there.value <= self._here.value + _WOLFE_C1 * self._promised


class _StrongWolfeLineSearch:
    """Finds a step that meets the strong Wolfe conditions, or else leaves the ``best`` it tried."""

    def __init__(self, here: _Evaluation, uphill: np.ndarray, direction: np.ndarray):
        self._here = here
        self._direction = direction
        self._first_slope = _dot(uphill, direction)
        self._low = (0.0, here.value, self._first_slope)
        self._high = None
        self._n_tries = 0
        self._step = 1.0
        self.best = None

    def next_point(self) -> np.ndarray | None:
        """The point to try, or None if the search gives up."""
        low, high = self._low, self._high
        if self._n_tries == _MAX_LINE_SEARCH_ITERATIONS or (
            high and math.isclose(low[0], high[0])
        ):
            return None
        if self._n_tries:
            self._step = (
                _cubic_interpolate(*sorted([low, high])) if high else 1.5 * self._step
            )
        self._n_tries += 1
        return self._here.point + self._step * self._direction

    def accepts(self, there: _Evaluation) -> bool:
        """Whether the point just tried ends the search. If not, it narrows the steps to try."""
        step = self._step
        low = self._low
        high = self._high
        slope = _dot(there.gradient, self._direction)
        enough = self._here.value + _WOLFE_C1 * step * self._first_slope
        if not there.value < min(low[1], enough):
            self._high = step, there.value, slope
        elif abs(slope) <= -_WOLFE_C2 * self._first_slope:
            return True
        else:
            if slope * (high[0] - low[0] if high else 1) >= 0:
                self._high = low
            self._low, self.best = (step, there.value, slope), there
        return False


def _cubic_interpolate(left: tuple, right: tuple) -> float:
    """Where the cubic through two steps' values and slopes is lowest, kept away from both."""
    (start, first, falling), (end, last, rising) = left, right
    excess = falling + rising - 3 * (last - first) / (end - start)
    root = math.sqrt(max(excess**2 - falling * rising, 0))
    bend = rising - falling + 2 * root
    share = (rising + root - excess) / bend if bend else 0.5
    return end - (end - start) * min(max(share, 0.1), 0.9)
