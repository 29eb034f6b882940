"""Distributed parameter and gradient vectors that stay on the executors for ``LbfgsOptimizer``.

L-BFGS only needs sums, scalar multiples and inner products of earlier iterates and gradients. Each
vector is therefore represented as a linear combination of those, and every inner product is derived
from their pairwise inner products (vector-free L-BFGS; Chen, Wang and Zhou, 2014).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

import numpy as np

from quillprint.models.term_blocks import TermBlocks, map_blocks


class StoredVector:
    """Checkpointed ``blocks`` and their inner ``products`` with previous vectors and themselves."""

    def __init__(
        self, blocks: TermBlocks, previous: Sequence[StoredVector], products: np.ndarray
    ):
        self.blocks = blocks
        self.products = WeakKeyDictionary()
        for other, product in zip([*previous, self], products, strict=True):
            self.products[other] = other.products[self] = product


class BlockVector:
    """A linear combination of stored vectors, followed by a short local ``tail``.

    ``amounts`` maps each stored vector to its coefficient, and ``size`` is the total length.
    """

    # Make NumPy defer ``scalar * vector`` to ``__rmul__``.
    __array_ufunc__ = None

    def __init__(self, amounts: dict[StoredVector, float], tail: np.ndarray, size: int):
        self.amounts = amounts
        self.tail = tail
        self.size = size

    def blocks(self, zeros: TermBlocks) -> TermBlocks:
        """Return the vector, excluding its tail, as a matrix with the same shape as ``zeros``."""
        matrices = (stored.blocks for stored in self.amounts)
        return map_blocks(
            _linear_combination, zeros, list(self.amounts.values()), *matrices
        )

    def any(self) -> bool:
        return bool(self @ self)

    def __len__(self) -> int:
        return self.size

    def __add__(self, other: BlockVector) -> BlockVector:
        summed = {
            key: self.amounts.get(key, 0.0) + coef
            for key, coef in other.amounts.items()
        }
        return BlockVector(self.amounts | summed, self.tail + other.tail, self.size)

    def __mul__(self, factor: float) -> BlockVector:
        scaled = {stored: coef * factor for stored, coef in self.amounts.items()}
        return BlockVector(scaled, self.tail * factor, self.size)

    __rmul__ = __mul__

    def __neg__(self) -> BlockVector:
        return self * -1.0

    def __sub__(self, other: BlockVector) -> BlockVector:
        return self + -other

    def __matmul__(self, other: BlockVector) -> float:
        return self.tail @ other.tail + math.fsum(
            left_coef * right_coef * left.products[right]
            for left, left_coef in self.amounts.items()
            for right, right_coef in other.amounts.items()
        )


def _linear_combination(
    zeros: np.ndarray, amounts: list[float], *blocks: np.ndarray
) -> np.ndarray:
    total, buffer = zeros.copy(), np.empty_like(zeros)
    for coef, block in zip(amounts, blocks):
        total += np.multiply(block, coef, buffer)
    return total
