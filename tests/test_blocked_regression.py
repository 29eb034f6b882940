from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from quillprint.models import term_blocks
from quillprint.models.block_products import BlockedTermMatrix
from quillprint.models.linear import BlockedLinearModel, LinearModel
from quillprint.models.regression import LogisticRegression
from quillprint.runtime.workspace import get_shared_folder
from tests.helpers import make_noisy_counts, measure_peak_memory, make_vectors

COUNTS, LABELS = make_noisy_counts(120, 8, [-1, 2, 50])


@pytest.fixture
def use_blocks(monkeypatch):
    def apply() -> None:
        monkeypatch.setattr(term_blocks, "BLOCKED_VALUES", 0)
        monkeypatch.setattr(term_blocks, "BROADCAST_MODEL_BYTES", 0)

    return apply


def scores(model: LinearModel, vectors) -> list[list[float]]:
    return [
        row.scores
        for row in sorted(model.score(vectors).collect(), key=lambda row: row[0])
    ]


@pytest.mark.parametrize("penalty", [0.0, 1.0])
def test_blocked_fit_matches_unblocked_fit(spark, use_blocks, penalty):
    counts = COUNTS.copy()
    counts[0] *= 50
    counts[1] = 0
    vectors = make_vectors(spark, counts, LABELS)
    estimator = LogisticRegression(penalty, tolerance=0.1)
    expected = estimator.fit(vectors, 10)
    use_blocks()
    model = estimator.fit(vectors, 10)

    np.testing.assert_allclose(model.weights.to_numpy(), expected.weights, atol=1e-8)
    loaded = LinearModel.from_table(model.table)
    assert isinstance(loaded, BlockedLinearModel)
    np.testing.assert_allclose(
        scores(loaded, vectors), scores(expected, vectors), atol=1e-6
    )
    assert loaded.predict(vectors.limit(0)).collect() == []


def test_wide_model_is_not_collected_and_leaves_at_most_one_checkpoint(spark):
    n_terms, authors = 262_144, list(range(30))
    vectors = make_vectors(spark, np.eye(30, dtype=int), authors)
    get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))

    def fit_load_and_predict() -> None:
        model = LogisticRegression(max_iterations=1).fit(vectors, n_terms)
        assert len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints) <= 1
        rows = LinearModel.from_table(model.table).predict(vectors).collect()
        assert (
            sorted(row.author for row in rows if row.prediction == row.author)
            == authors
        )

    assert measure_peak_memory(fit_load_and_predict) < n_terms * len(authors) * 8 / 2


def test_each_pass_checkpoints_once(spark, use_blocks, monkeypatch):
    calls = []

    def spy_on(cls: type, name: str) -> None:
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    use_blocks()
    spy_on(BlockedTermMatrix, "sums")
    spy_on(term_blocks.BlockLayout, "checkpoint")
    LogisticRegression(max_iterations=2).fit(make_vectors(spark, COUNTS, LABELS), 8)

    n_passes = calls.count("sums")
    assert (
        n_passes > 2
        and calls[calls.index("sums") : -1] == ["sums", "checkpoint"] * n_passes
    )


def test_to_numpy_holds_one_copy_of_matrix_in_memory(spark):
    n_terms, width = 50_001, 48
    terms = term_blocks.BlockLayout(spark, n_terms, width, 12).deal(np.arange(n_terms))
    matrix = term_blocks.map_blocks(np.outer, terms, np.ones(width))
    collected = []

    assert (
        measure_peak_memory(lambda: collected.append(matrix.to_numpy()))
        < 1.5 * n_terms * width * 8
    )
    np.testing.assert_array_equal(
        collected[0], np.outer(np.arange(n_terms), np.ones(width))
    )


def test_broadcastable_model_builds_table_without_collecting_weights(
    spark, live_matrices
):
    n_terms, authors = 100_000, list(range(30))
    vectors = make_vectors(spark, np.eye(30, dtype=int), authors)
    models = []

    def fit_and_build_table() -> None:
        models.append(LogisticRegression(1.0, max_iterations=1).fit(vectors, n_terms))
        assert models[0].table.filter(f"size(weights) = {n_terms}").count() == len(
            authors
        )

    assert measure_peak_memory(fit_and_build_table) < n_terms * len(authors) * 8 / 2
    assert models[0].predict(vectors).filter("prediction = author").count() == len(
        authors
    )
    assert len(live_matrices) == 1
    models[0].release()
    assert not live_matrices


def test_each_pass_persists_only_its_checkpoint_uncompressed(
    spark, use_blocks, monkeypatch
):
    calls = []
    original_persist = RDD.persist
    original_sums = BlockedTermMatrix.sums

    def persist_spy(rdd, level):
        calls.append("plain" if level.deserialized else "compressed")
        return original_persist(rdd, level)

    use_blocks()
    monkeypatch.setattr(RDD, "persist", persist_spy)
    monkeypatch.setattr(
        BlockedTermMatrix,
        "sums",
        lambda *args: calls.append("sums") or original_sums(*args),
    )
    LogisticRegression(max_iterations=1).fit(make_vectors(spark, COUNTS, LABELS), 8)
    assert calls[calls.index("sums") : -1] == ["sums", "plain"] * calls.count("sums")


def test_blocked_fit_driver_memory_is_under_one_float_per_term(spark):
    n_terms = 1 << 20
    vectors = make_vectors(spark, COUNTS, LABELS)
    models = []
    estimator = LogisticRegression(max_iterations=1)
    expected = estimator.fit(vectors, 8)

    assert (
        measure_peak_memory(lambda: models.append(estimator.fit(vectors, n_terms)))
        < n_terms * 8
    )
    weights = models[0].weights.to_numpy()
    np.testing.assert_allclose(weights[:8], expected.weights, atol=1e-10)
    assert not weights[8:].any()
