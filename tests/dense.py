"""Small logistic regression problems in dense NumPy, and an independent reference solver."""

import numpy as np
import pyarrow as pa

from quillprint.functions.sparse import SparseRows


class LocalMatrix:
    """An in-memory ``TermMatrix`` fake, so that a fit with hundreds of passes runs no Spark jobs."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray):
        self.counts, (self.n_rows, self.n_terms) = counts, counts.shape
        offsets = np.append(0, np.cumsum(np.count_nonzero(counts, axis=1)))
        vectors = SparseRows(offsets, counts.nonzero()[1], counts[counts > 0])
        self.batch = pa.record_batch({"vector": vectors.to_arrow(), "label": classes})
        norms = np.linalg.norm(counts, axis=1)
        self.n_cells = offsets[-1]
        self.typical_length = np.exp(np.log(norms[norms > 0]).mean())

    def transposed_product(self, row_factors, _width, *model):
        _, factors, totals = row_factors(self.batch, *model)
        return self.counts.T @ factors, totals


def make_ill_conditioned_data(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate 40 short passages, plus up to three copies of a huge one with random labels."""
    rng = np.random.default_rng(seed)
    n_terms, n_classes, n_copies = rng.integers([3, 2, 1], [16, 6, 4])
    classes = np.arange(40) % n_classes
    counts = rng.poisson(rng.gamma(2, 0.6, (n_classes, n_terms))[classes])
    outlier = rng.multinomial(
        rng.choice([25_000, 100_000]), rng.dirichlet([1] * n_terms)
    )
    outlier_classes = rng.permutation(5)[:n_copies] % n_classes
    return np.vstack([counts, *[outlier] * n_copies]), np.append(
        classes, outlier_classes
    )


def ridge_objective(
    counts, classes, weights, intercepts, penalty: float = 1.0
) -> float:
    scores = counts @ weights + intercepts
    losses = (
        np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(classes)), classes]
    )
    return losses.sum() + penalty * np.square(weights).sum() / 2


def minimize_ridge_objective(counts: np.ndarray, classes: np.ndarray) -> float:
    """Minimize ``ridge_objective`` by Newton's method with the full Hessian."""
    features = np.column_stack([counts, np.ones(len(counts))])
    identity = np.eye(classes.max() + 1)
    penalties = np.append(np.ones(counts.shape[1]), 1e-9)
    params = np.zeros((len(penalties), len(identity)))

    def objective(candidate: np.ndarray) -> float:
        return ridge_objective(counts, classes, candidate[:-1], candidate[-1])

    while True:
        scores = features @ params
        probs = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        gradient = (
            features.T @ (probs - identity[classes]) + penalties[:, None] * params
        )
        softmax_jacobian = probs[:, :, None] * (identity - probs[:, None, :])
        hessian = np.einsum(
            "ia,ib,icd->acbd", features, features, softmax_jacobian
        ).reshape(params.size, -1)
        hessian += np.diag(np.repeat(penalties, len(identity)))
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(params.shape)
        if np.vdot(step, gradient) < 1e-6:
            return objective(params)
        while objective(params - step) > objective(params):
            step /= 2
        params -= step
