import pickle

import numpy as np
import pytest

from quillprint.functions.arranged import HybridSparseRows, get_sparse_rows
from quillprint.functions.sparse import SparseRows
from quillprint.models.block_products import BlockedTermMatrix
from quillprint.models.term_matrix import TermMatrix
from tests.helpers import make_noisy_counts, make_vectors


def make_skewed_counts(n_rows: int) -> np.ndarray:
    counts = np.random.default_rng(0).poisson(8 / np.arange(1, 2_001), (n_rows, 2_000))
    counts[1::7] = 0
    return counts


def to_arranged_rows(matrix: np.ndarray) -> HybridSparseRows:
    offsets = np.append(0, np.cumsum(np.count_nonzero(matrix, axis=1)))
    return HybridSparseRows.of(
        SparseRows(offsets, matrix.nonzero()[1], 1.0 * matrix[matrix != 0])
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 700])
@pytest.mark.parametrize("scale", [0, 1, 70_000, 2**40, 0.3, -1])
def test_hybrid_rows_products_match_dense_products(n_rows, scale):
    matrix = make_skewed_counts(n_rows) * scale
    rng = np.random.default_rng(1)
    weights = rng.random((2_000, 5))
    factors = rng.random((n_rows, 5))
    permutation = rng.permutation(2_000)
    total = np.ones((2_000, 5))
    rows = to_arranged_rows(matrix).renumbered(permutation)
    rows.add_transposed_product(factors, total)

    np.testing.assert_allclose(
        rows.dot(weights), matrix @ weights[permutation], rtol=1e-12
    )
    np.testing.assert_allclose(
        total[permutation], 1 + matrix.T @ factors, rtol=1e-12, atol=1e-12
    )
    np.testing.assert_allclose(rows.lengths, np.linalg.norm(matrix, axis=1), rtol=1e-12)
    assert sorted(rows.terms()) == sorted(permutation[matrix.any(axis=0)])


def test_hybrid_rows_serialize_to_under_eight_bytes_per_nonzero():
    counts = make_skewed_counts(3_000)
    assert len(pickle.dumps(to_arranged_rows(counts))) < 8 * np.count_nonzero(counts)


def test_transposed_product_receives_hybrid_rows(spark):
    counts, authors = make_noisy_counts(60, 9, [1, 2])
    matrix = TermMatrix(make_vectors(spark, counts, authors).select("vector"), 9)

    def compute_row_sums(batch, ones):
        rows = get_sparse_rows(batch)
        return (
            rows,
            rows.dot(ones),
            np.array([len(rows) * isinstance(rows, HybridSparseRows)]),
        )

    with BlockedTermMatrix(matrix, 1) as blocked:
        ones = blocked.layout.deal(np.ones((9, 1)))
        product, [n_hybrid_rows] = blocked.transposed_product(compute_row_sums, 1, ones)
        np.testing.assert_array_equal(
            product.to_numpy().ravel(), counts.T @ counts.sum(axis=1)
        )
    assert n_hybrid_rows == 60
