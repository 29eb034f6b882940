from itertools import islice

import numpy as np

from quillprint.models import descent
from quillprint.models.descent import LbfgsOptimizer, ObjectiveEvaluation
from tests.helpers import measure_peak_memory


def minimize_ill_conditioned_quadratic(size: int, n_iterations: int) -> list[float]:
    """Return the objective value at each L-BFGS iteration on an ill-conditioned quadratic."""
    curvatures = np.geomspace(1e-4, 1, size)

    def objective(point: np.ndarray) -> ObjectiveEvaluation:
        gradient = curvatures * point
        return ObjectiveEvaluation(point, gradient @ point / 2, gradient)

    iterates = LbfgsOptimizer(size).moves(objective, objective(np.ones(size)))
    return [evaluation.value for evaluation in islice(iterates, n_iterations)]


def test_memory_does_not_grow_with_iterations():
    size = 50_000
    assert (
        measure_peak_memory(lambda: minimize_ill_conditioned_quadratic(size, 40))
        < 20 * size * 8
    )


def test_spilling_history_to_disk_gives_identical_results(monkeypatch):
    expected = minimize_ill_conditioned_quadratic(500, 130)
    monkeypatch.setattr(descent, "_HELD_VALUES", 0)
    assert (
        len(expected) == 130
        and minimize_ill_conditioned_quadratic(500, 130) == expected
    )
