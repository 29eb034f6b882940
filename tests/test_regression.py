from itertools import islice, pairwise

import numpy as np
import pytest

from quillprint.models import regression, term_matrix
from quillprint.models.descent import LbfgsOptimizer, ObjectiveEvaluation
from quillprint.models.regression import LogisticRegression
from quillprint.runtime.sizing import BROADCAST_SETTING
from tests.dense import (
    LocalMatrix,
    make_ill_conditioned_data,
    minimize_ridge_objective,
    ridge_objective,
)
from tests.helpers import make_noisy_counts, make_vectors

AUTHORS = [-1, 2, 50]
COUNTS, LABELS = make_noisy_counts(300, 8, AUTHORS)


def compute_probabilities(weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(COUNTS @ weights + intercepts)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_objective(
    weights: np.ndarray, intercepts: np.ndarray, penalty: float
) -> float:
    likelihoods = compute_probabilities(weights, intercepts)[LABELS[:, None] == AUTHORS]
    return -np.log(likelihoods).sum() + penalty / 2 * np.square(weights).sum()


def test_fit_converges_despite_outlier_with_conflicting_labels(spark):
    counts, labels = make_noisy_counts(300, 40, AUTHORS)
    outliers = np.tile(100 * counts[:60].sum(axis=0), (2, 1))
    all_counts = np.vstack([counts, outliers])
    all_labels = np.append(labels, AUTHORS[:2])

    classes = np.searchsorted(AUTHORS, all_labels)
    model = LogisticRegression(penalty=1.0).fit(
        make_vectors(spark, all_counts, all_labels), 40
    )
    final_loss = ridge_objective(all_counts, classes, model.weights, model.intercepts)
    min_loss = minimize_ridge_objective(all_counts, classes)
    baseline_loss = len(classes) * np.log(3)
    assert final_loss - min_loss < 0.02 * (baseline_loss - min_loss)


@pytest.mark.parametrize("seed", range(60))
def test_fit_converges_on_ill_conditioned_data(seed):
    counts, classes = make_ill_conditioned_data(seed)
    matrix = LocalMatrix(counts, classes)
    priors = np.log(np.bincount(classes))
    min_loss = minimize_ridge_objective(counts, classes)
    baseline_loss = len(classes) * np.log(len(priors))
    final_loss = ridge_objective(
        counts, classes, *regression.RIDGE._descend(matrix, priors)
    )
    assert final_loss - min_loss < 0.04 * (baseline_loss - min_loss)

    initial_loss = ridge_objective(
        counts, classes, np.zeros((matrix.n_terms, len(priors))), priors
    )
    for estimator in (LogisticRegression(), LogisticRegression(max_iterations=4)):
        assert (
            ridge_objective(counts, classes, *estimator._descend(matrix, priors), 0)
            <= initial_loss
        )


def test_task_count_scales_with_nonzero_count(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "TASK_CELLS", 50)
    vectors = make_vectors(spark, np.ones((300, 8), int), LABELS).repartition(64)
    first_half = vectors.filter("passage_id < 150")
    assert [term_matrix.TermMatrix(df, 8).n_tasks for df in (first_half, vectors)] == [
        25,
        49,
    ]


def test_predictions_match_reference_softmax(spark):
    vectors = make_vectors(spark, COUNTS, LABELS)
    model = LogisticRegression(max_iterations=3).fit(vectors, 8)
    expected = compute_probabilities(model.weights.astype(float), model.intercepts)

    rows = model.predict(vectors).orderBy("passage_id").collect()
    assert [row.prediction for row in rows] == [
        AUTHORS[i] for i in expected.argmax(axis=1)
    ]
    np.testing.assert_allclose([row.probability for row in rows], expected.max(axis=1))


def test_shuffle_based_gradient_aggregation_gives_same_model(
    spark, configure, forbid_broadcasts, monkeypatch
):
    vectors = make_vectors(spark, COUNTS, LABELS)
    estimator = LogisticRegression(max_iterations=4)
    expected = estimator.fit(vectors, 50_000)
    forbid_broadcasts()
    monkeypatch.setattr(term_matrix, "FAN_IN", 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = estimator.fit(vectors.repartition(11, "author"), 50_000)
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-4)


def test_lbfgs_minimizes_ill_conditioned_quadratic():
    curvatures = np.geomspace(1, 1e3, 12)
    target = np.arange(12.0)

    def objective(point):
        offsets = point - target
        return ObjectiveEvaluation(
            point, 1e6 + (curvatures * offsets**2).sum() / 2, curvatures * offsets
        )

    iterates = list(
        islice(LbfgsOptimizer(12).moves(objective, objective(np.zeros(12))), 500)
    )
    assert 5 < len(iterates) < 500 and all(
        a.value > b.value for a, b in pairwise(iterates)
    )
    np.testing.assert_allclose(iterates[-1].point, target, atol=1e-3)


def test_pass_over_large_matrix_merges_partial_sums_before_collecting(
    spark, configure, monkeypatch
):
    vectors = make_vectors(spark, np.ones((300, 8), int), LABELS).repartition(6)
    original_to_arrow = type(vectors).toArrow
    collected = []

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    configure(BROADCAST_SETTING, 10_000)
    monkeypatch.setattr(type(vectors), "toArrow", to_arrow_spy)
    LogisticRegression(max_iterations=1).fit(vectors, 8)
    assert {tuple(sorted(sums["block"].to_pylist())) for sums in collected} == {(-1, 0)}
