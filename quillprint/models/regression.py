"""Multinomial logistic regression on high-dimensional, sparse term vectors.

MLlib's estimator scales every feature to unit variance. On text, that gives the rarest words the
largest updates, so it overfits and uses all of its iterations doing so. Here a term's step size
depends on its frequency plus a smoothing constant, which reaches the same loss in a fraction of the
passes and generalizes better to unseen text.
"""

import math
from collections import deque
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import itemgetter
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arranged import get_sparse_rows
from quillprint.functions.sparse import SparseRows
from quillprint.models.block_products import BlockedTermMatrix
from quillprint.models.block_vectors import BlockVector, StoredVector
from quillprint.models.classes import fit_class_index
from quillprint.models.descent import LbfgsOptimizer, ObjectiveEvaluation
from quillprint.models.linear import (
    BlockedLinearModel,
    BroadcastLinearModel,
    LinearModel,
)
from quillprint.models.term_blocks import (
    TermParameters,
    TermBlocks,
    map_blocks,
    kept,
    needs_blocks,
)
from quillprint.models.term_matrix import TermMatrix
from quillprint.operators.corpus import filter_labelled
from quillprint.runtime.sizing import check_parameter_bytes

# Step size smoothing: treat every term as if it appeared in this many additional passages.
_MIN_EFFECTIVE_PASSAGES = 200

# During warm-up, passage vectors are clipped to this multiple of the typical norm.
_WARM_UP_NORM_FACTOR = 4

# Lower bound on logits relative to the row maximum, which avoids slow subnormal arithmetic.
_MIN_LOGIT = -100.0

_UNPENALIZED_ITERATIONS = 100
_PENALIZED_ITERATIONS = 5_000
_CONVERGENCE_WINDOW = 3


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes summed log-loss plus ``penalty`` times half the sum of the squared weights.

    Intercepts are not penalized. Fitting stops once the last three iterations account for less than
    ``tolerance`` of the total loss reduction. With a penalty, the gradient must also bound the
    optimality gap to at most ``max_shortfall`` of that reduction. Without one there may be no
    minimum, so the default limit is 100 iterations. ``max_iterations`` sets the limit in either
    case. The final loss never exceeds the initial loss.
    """

    penalty: float = 0.0
    max_iterations: int | None = None
    tolerance: float = 1e-3
    max_shortfall: float = 0.04

    def fit(self, vectors: DataFrame, n_terms: int) -> LinearModel:
        classes, class_sizes = fit_class_index(vectors)
        check_parameter_bytes(n_terms * len(classes) * 8)
        intercepts = np.log(class_sizes)
        if len(classes) > 1 and n_terms:
            label = classes.index_of(F.col("author")).alias("label")
            matrix = TermMatrix(
                filter_labelled(vectors).select("vector", label), n_terms
            )
            weights, intercepts = self._solve(matrix, intercepts)
        else:
            weights = np.zeros((n_terms, len(classes)))
        model_cls = (
            BlockedLinearModel
            if isinstance(weights, TermBlocks)
            else BroadcastLinearModel
        )
        return model_cls(
            vectors.sparkSession, classes, weights, _center_across_classes(intercepts)
        )

    def _solve(
        self, matrix: TermMatrix, log_priors: np.ndarray
    ) -> tuple[TermParameters, np.ndarray]:
        use_blocks = needs_blocks(matrix.n_terms, len(log_priors))
        with (
            BlockedTermMatrix(matrix, len(log_priors)) if use_blocks else nullcontext()
        ) as blocked_matrix:
            weights, intercepts = self._descend(matrix, log_priors, blocked_matrix)
            weights = kept(map_blocks(_center_across_classes, weights))
        return weights, intercepts

    def _descend(
        self,
        matrix: TermMatrix,
        log_priors: np.ndarray,
        blocked_matrix: BlockedTermMatrix | None = None,
    ) -> tuple[TermParameters, np.ndarray]:
        max_norm = _WARM_UP_NORM_FACTOR * matrix.typical_length
        loss_args = matrix, len(log_priors), self.penalty, max_norm
        loss = (
            _BlockedLoss(blocked_matrix, *loss_args)
            if blocked_matrix
            else _ScaledLoss(*loss_args)
        )
        current = loss(loss.start(log_priors))
        optimizer = LbfgsOptimizer(len(current.point), in_blocks=bool(blocked_matrix))
        initial_loss = current.value
        iterations_left = self.max_iterations
        if iterations_left is None:
            iterations_left = (
                _PENALIZED_ITERATIONS if self.penalty else _UNPENALIZED_ITERATIONS
            )

        # A very long passage creates a sharp kink in the loss, which slows convergence. Warm up
        # with such passages clipped, and use the result only if it lowers the unclipped loss.
        if loss.n_scaled_down:
            clipped_loss = partial(loss, longest=max_norm)
            warm_start = current
            iterates = optimizer.moves(clipped_loss, clipped_loss(current.point))
            warm_up_iterates = islice(
                iterates, min(iterations_left, _UNPENALIZED_ITERATIONS) // 2
            )
            for warm_start, has_plateaued in self._paced(
                warm_up_iterates, initial_loss
            ):
                iterations_left -= 1
                if has_plateaued:
                    break
            current = min(
                current, loss(warm_start.point), key=lambda evaluation: evaluation.value
            )
            del warm_start, warm_up_iterates

        iterates = islice(optimizer.moves(loss, current), iterations_left)
        for current, has_plateaued in self._paced(iterates, initial_loss):
            iterations_left -= 1
            max_gap = self.max_shortfall * (initial_loss - current.value)
            if has_plateaued and (
                not self.penalty or loss.most_to_gain(current) <= max_gap
            ):
                break
            if self.penalty and self.max_iterations is None and not iterations_left:
                raise ArithmeticError("The regression did not reach its minimum.")
        return loss.model_at(current.point)

    def _paced(
        self, iterates: Iterator[ObjectiveEvaluation], initial_loss: float
    ) -> Iterator[tuple[ObjectiveEvaluation, bool]]:
        """Yield each iterate with a flag for whether the loss has plateaued."""
        recent_losses = deque([initial_loss], maxlen=_CONVERGENCE_WINDOW)
        for current in iterates:
            yield current, recent_losses[0] - current.value < self.tolerance * (
                initial_loss - current.value
            )
            recent_losses.append(current.value)


RIDGE = LogisticRegression(penalty=1.0)


class _ScaledLoss:
    """The objective, preconditioned so that all coordinates have roughly equal curvature.

    A point holds each term's weights followed by the intercepts. Features are centred through the
    intercepts, so the vectors stay sparse. Neither transformation changes the optimum.
    """

    def __init__(
        self, matrix: TermMatrix, n_classes: int, penalty: float, longest: float
    ):
        self.matrix = matrix
        self.n_classes = n_classes
        self.penalty = penalty

        sums, [self.n_scaled_down] = matrix.transposed_product(
            partial(_compute_row_scales, longest=longest), 1
        )
        sums = sums.ravel()
        self.means = sums / matrix.n_rows
        curvature = _estimate_curvature(
            sums, sums.sum(), matrix.n_cells, n_classes, penalty
        )
        self.scales = np.append(curvature, matrix.n_rows)[:, None] ** -0.5

    def start(self, intercepts: np.ndarray) -> np.ndarray:
        point = np.zeros((len(self.scales), self.n_classes))
        point[-1] = _center_across_classes(intercepts) / self.scales[-1]
        return point.ravel()

    def model_at(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unscaled = point.reshape(-1, self.n_classes) * self.scales
        return unscaled[:-1], unscaled[-1] - self.means @ unscaled[:-1]

    def __call__(
        self, point: np.ndarray, longest: float = math.inf
    ) -> ObjectiveEvaluation:
        weights, intercepts = self.model_at(point)
        weight_grad, totals = self.matrix.transposed_product(
            partial(_compute_residuals, longest=longest),
            self.n_classes,
            weights,
            intercepts,
        )
        loss, intercept_grad = totals[0], totals[1:]
        weight_grad -= np.outer(self.means, intercept_grad)
        if self.penalty:
            loss += self.penalty / 2 * np.vdot(weights, weights)
            weight_grad += self.penalty * weights
        gradient = np.vstack([weight_grad, intercept_grad])
        gradient *= self.scales
        return ObjectiveEvaluation(point, loss, gradient.ravel())

    def most_to_gain(self, current: ObjectiveEvaluation) -> float:
        """Bound the optimality gap over the weights, using the penalty's strong convexity."""
        weight_grad = (
            current.gradient.reshape(-1, self.n_classes)[:-1] / self.scales[:-1]
        )
        return min(
            np.vdot(weight_grad, weight_grad) / (2 * self.penalty), current.value
        )


class _BlockedLoss:
    """A distributed ``_ScaledLoss`` that keeps all per-term arrays on the executors."""

    def __init__(
        self,
        blocked_matrix: BlockedTermMatrix,
        matrix: TermMatrix,
        n_classes: int,
        penalty: float,
        longest: float,
    ):
        self.matrix = blocked_matrix
        self.n_classes = n_classes
        self.penalty = penalty

        sums, total, [self.n_scaled_down] = blocked_matrix.term_sums(
            partial(_compute_row_scales, longest=longest)
        )
        self.means = map_blocks(np.divide, sums, matrix.n_rows)
        curvature = map_blocks(
            _estimate_curvature, sums, total, matrix.n_cells, n_classes, penalty
        )
        self.scales = map_blocks(lambda block: block[:, None] ** -0.5, curvature)
        self.intercept_scale = np.array([float(matrix.n_rows)]) ** -0.5
        self._zeros = map_blocks(lambda block: np.zeros((len(block), n_classes)), sums)
        # Maps each stored vector still in use to its class scores for the mean passage.
        self._offsets = WeakKeyDictionary()
        # Maps each stored gradient still in use to its squared norm before scaling.
        self._steepness = WeakKeyDictionary()

    def start(self, intercepts: np.ndarray) -> BlockVector:
        size = (self.matrix.layout.n_terms + 1) * self.n_classes
        return BlockVector(
            {}, _center_across_classes(intercepts) / self.intercept_scale, size
        )

    def model_at(self, point: BlockVector) -> tuple[TermBlocks, np.ndarray]:
        offsets = sum(
            coefficient * self._offsets[stored]
            for stored, coefficient in point.amounts.items()
        )
        return (
            point.blocks(self._zeros) * self.scales,
            point.tail * self.intercept_scale - offsets,
        )

    def __call__(
        self, point: BlockVector, longest: float = math.inf
    ) -> ObjectiveEvaluation:
        checkpoint = self.matrix.layout.checkpoint
        term_stats = (self.means, self.scales)
        residual_fn = partial(_compute_residuals, longest=longest)
        weights, intercepts = self.model_at(point)

        previous_vectors = list(self._offsets)
        point_blocks = point.blocks(self._zeros)
        with self.matrix.sums(residual_fn, self.n_classes, weights, intercepts) as sums:
            vectors = (*(stored.blocks for stored in previous_vectors), point_blocks)
            point_and_grad, block_stats = checkpoint(
                map_blocks(
                    _compute_block_gradient, sums, self.penalty, *term_stats, *vectors
                )
            )
        (totals, *_), *partial_sums = zip(*block_stats)
        penalty, squared_grad_norm, offsets, dot_products = map(sum, partial_sums)

        stored_point = StoredVector(
            map_blocks(itemgetter(0), point_and_grad),
            previous_vectors,
            dot_products[0, :-1],
        )
        gradient = StoredVector(
            map_blocks(itemgetter(1), point_and_grad),
            [*previous_vectors, stored_point],
            dot_products[1],
        )
        self._offsets.update(zip((stored_point, gradient), offsets))
        self._steepness[gradient] = squared_grad_norm
        return ObjectiveEvaluation(
            BlockVector({stored_point: 1.0}, point.tail, point.size),
            totals[0] + penalty,
            BlockVector({gradient: 1.0}, totals[1:] * self.intercept_scale, point.size),
        )

    def most_to_gain(self, current: ObjectiveEvaluation) -> float:
        [gradient] = current.gradient.amounts
        return min(self._steepness[gradient] / (2 * self.penalty), current.value)


def _estimate_curvature(
    sums: np.ndarray, total: float, n_cells: int, n_classes: int, penalty: float
) -> np.ndarray:
    """Estimate the loss curvature per term from the term ``sums`` and the all-term ``total``."""
    mean_value = total / n_cells if n_cells else 1.0
    return (
        mean_value * (sums + _MIN_EFFECTIVE_PASSAGES * mean_value)
        + 2 * n_classes * penalty
    )


def _compute_block_gradient(
    sums: tuple,
    penalty: float,
    means: np.ndarray,
    scales: np.ndarray,
    *vectors: np.ndarray,
) -> tuple[tuple, tuple]:
    """Return one block's ``(point, gradient)`` pair and statistics at the point ``vectors[-1]``."""
    (weight_grad, totals), weights = sums, vectors[-1] * scales
    weight_grad = weight_grad - np.outer(means, totals[1:])
    if penalty:
        weight_grad += penalty * weights
    squared_grad_norm = np.vdot(weight_grad, weight_grad)
    weight_grad *= scales
    point_and_grad = vectors[-1], weight_grad
    offsets = np.array([(means * scales.ravel()) @ vector for vector in point_and_grad])
    dot_products = np.array(
        [
            [np.vdot(vector, x) for x in (*vectors, weight_grad)]
            for vector in point_and_grad
        ]
    )
    return point_and_grad, (
        totals,
        penalty / 2 * np.vdot(weights, weights),
        squared_grad_norm,
        offsets,
        dot_products,
    )


def _compute_row_scales(
    batch: pa.RecordBatch, longest: float
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the rows, the factors that clip their norms to ``longest``, and the number clipped."""
    rows = get_sparse_rows(batch)
    scales = 1 / np.maximum(rows.lengths / longest, 1)[:, None]
    return rows, scales, np.count_nonzero(scales < 1, axis=0)


def _compute_residuals(
    batch: pa.RecordBatch, weights: np.ndarray, intercepts: np.ndarray, longest: float
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    rows, scales, n_scaled_down = _compute_row_scales(batch, longest)
    loss, residuals = _log_loss(
        rows.dot(weights) * scales + intercepts, batch["label"].to_numpy()
    )
    return rows, residuals * scales, np.append(loss, residuals.sum(axis=0))


def _log_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed log-loss and its gradient with respect to the scores."""
    label_indices = np.arange(len(scores)), labels
    scores = scores - scores.max(axis=1, keepdims=True)
    gradient = np.exp(np.maximum(scores, _MIN_LOGIT))
    normalizers = gradient.sum(axis=1)
    gradient /= normalizers[:, None]
    gradient[label_indices] -= 1
    return (np.log(normalizers) - scores[label_indices]).sum(), gradient


def _center_across_classes(by_class: np.ndarray) -> np.ndarray:
    # Softmax is shift-invariant, so centring leaves the probabilities unchanged.
    return (
        by_class - by_class.mean(axis=-1, keepdims=True) if by_class.size else by_class
    )
