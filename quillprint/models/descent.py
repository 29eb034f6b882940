"""L-BFGS optimizer that chooses the next point to evaluate between passes over the corpus.

Search directions come from limited-memory BFGS, and step sizes from a line search for the Wolfe
conditions (Nocedal and Wright, 2006). Every iteration decreases the objective.
"""

import weakref
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np

_SUFFICIENT_DECREASE = 1e-4
_CURVATURE_TOLERANCE = 0.9
_MAX_LINE_SEARCH_TRIALS = 40

# The history length is this budget divided by the problem size, clamped to the bounds below.
_HISTORY_VALUES = 1 << 24
_FEWEST_MOVES, _MOST_MOVES = 5, 60

# Spill an array history to disk if it could exceed this many values, as fits may run concurrently.
_HELD_VALUES = 1 << 20


class ObjectiveEvaluation(NamedTuple):
    """The objective's value and gradient at a point. Both vectors may be ``BlockVector``s."""

    point: np.ndarray
    value: float
    gradient: np.ndarray


Objective = Callable[[np.ndarray], ObjectiveEvaluation]


class LbfgsOptimizer:
    """Minimizes convex, non-negative objectives of ``size`` variables.

    The curvature history persists between runs, so it can be reused on a similar objective. Points
    are arrays, or ``BlockVector``s if ``in_blocks`` is set.
    """

    def __init__(self, size: int, in_blocks: bool = False):
        history_size = min(max(_HISTORY_VALUES // size, _FEWEST_MOVES), _MOST_MOVES)
        fits_in_memory = in_blocks or 2 * history_size * size <= _HELD_VALUES
        self._history = (
            deque(maxlen=history_size)
            if fits_in_memory
            else _DiskBackedHistory(size, history_size)
        )

    def moves(
        self, objective: Objective, current: ObjectiveEvaluation
    ) -> Iterator[ObjectiveEvaluation]:
        """Yield iterates with decreasing values until floating-point precision stops progress."""
        while current.gradient.any():
            candidate = _line_search(objective, current, self._direction(current))
            if candidate is None and not self._history:
                return
            if candidate is None:
                self._history.clear()
                continue
            point_delta = candidate.point - current.point
            grad_delta = candidate.gradient - current.gradient
            if (curvature := point_delta @ grad_delta) > 0:
                self._history.append((point_delta, grad_delta, curvature))
            yield (current := candidate)

    def _direction(self, current: ObjectiveEvaluation) -> np.ndarray:
        direction = -current.gradient
        if not self._history:
            return direction * (current.value / (direction @ direction))
        alphas = []
        for point_delta, grad_delta, curvature in reversed(self._history):
            alphas.append(point_delta @ direction / curvature)
            direction -= grad_delta * alphas[-1]
        _, grad_delta, curvature = self._history[-1]
        direction *= curvature / (grad_delta @ grad_delta)
        for point_delta, grad_delta, curvature in self._history:
            direction += point_delta * (
                alphas.pop() - grad_delta @ direction / curvature
            )
        return direction


class _DiskBackedHistory(Sequence):
    """Ring buffer of ``(point_delta, grad_delta, curvature)`` entries, with the arrays on disk."""

    def __init__(self, size: int, history_size: int):
        self._size = size
        self._entries = deque(maxlen=history_size)
        self._file = TemporaryFile(prefix="quillprint-")
        weakref.finalize(self, self._file.close)

    def append(self, entry: tuple[np.ndarray, np.ndarray, float]) -> None:
        *arrays, curvature = entry
        slot = (self._entries[-1][0] + 1) % self._entries.maxlen if self._entries else 0
        self._seek(slot)
        for array in arrays:
            self._file.write(np.ascontiguousarray(array, np.float64))
        self._entries.append((slot, curvature))

    def clear(self) -> None:
        self._entries.clear()

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray, float]:
        slot, curvature = self._entries[index]
        arrays = np.empty(self._size), np.empty(self._size)
        self._seek(slot)
        for array in arrays:
            self._file.readinto(array)
        return *arrays, curvature

    def _seek(self, slot: int) -> None:
        self._file.seek(slot * 2 * self._size * 8)


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float


def _line_search(
    objective: Objective, current: ObjectiveEvaluation, direction: np.ndarray
) -> ObjectiveEvaluation | None:
    """Search along ``direction`` for a point that satisfies the Wolfe conditions.

    Falls back to the best point with sufficient decrease, or ``None`` if none was found.
    """
    start = _LineSearchPoint(0.0, current.value, current.gradient @ direction)
    lower, upper, best, step = start, None, None, 1.0
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        if (step - lower.step) * -lower.slope <= np.finfo(float).eps * max(
            current.value, 1
        ):
            break
        candidate = objective(current.point + step * direction)
        trial = _LineSearchPoint(step, candidate.value, candidate.gradient @ direction)
        if candidate.value < current.value + _SUFFICIENT_DECREASE * step * start.slope:
            best = candidate if best is None or candidate.value < best.value else best
            if trial.slope >= _CURVATURE_TOLERANCE * start.slope:
                return candidate
            lower = trial
        else:
            upper = trial
        step = 4 * step if upper is None else _interpolate_step(lower, upper)
    return best


def _interpolate_step(lower: _LineSearchPoint, upper: _LineSearchPoint) -> float:
    """Estimate the step size that minimizes the objective within a bracket.

    A quadratic has its minimum where the interpolated slope is zero, and a kink where the tangents
    intersect. A quadratic's tangents intersect at the midpoint, which distinguishes the two cases.
    """
    width = upper.step - lower.step
    slope_delta = upper.slope - lower.slope
    if slope_delta <= 0:
        return lower.step + width / 2
    intersection = (upper.slope - (upper.value - lower.value) / width) / slope_delta
    fraction = (
        -lower.slope / slope_delta if abs(intersection - 0.5) < 0.1 else intersection
    )
    return lower.step + width * min(max(fraction, 1e-3), 0.99)
