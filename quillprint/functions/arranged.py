"""Hybrid dense/sparse layout for a vector batch that is multiplied repeatedly during training.

A few hundred frequent terms account for most nonzero entries and are multiplied as dense row
blocks. The remaining entries are presorted both by row and by term for sequential access.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quillprint.functions.sparse import SparseRows

# A term is treated as dense if it occurs in at least 1 / _DENSE_TERM_DIVISOR of the rows.
_DENSE_TERM_DIVISOR = 40
_MAX_DENSE_TERMS = 1024

# Both limits keep the working set in the CPU cache.
_DENSE_BLOCK_VALUES = 1 << 16
_GATHER_SIZE = 1 << 16


@dataclass(frozen=True)
class HybridSparseRows:
    """A ``SparseRows`` matrix split into dense and sparse parts for faster multiplication."""

    lengths: np.ndarray
    common: _DenseBlocks
    by_row: _LengthGroupedRows
    by_term: _LengthGroupedRows

    @classmethod
    def of(cls, rows: SparseRows) -> HybridSparseRows:
        counts = np.bincount(rows.indices)
        terms = np.flatnonzero(
            counts * _DENSE_TERM_DIVISOR >= max(len(rows), 2 * _DENSE_TERM_DIVISOR)
        )
        terms = terms[np.argsort(-counts[terms], kind="stable")[:_MAX_DENSE_TERMS]]
        columns = np.full(len(counts), -1, np.int32)
        columns[terms] = np.arange(len(terms))
        columns = columns[rows.indices]

        common = SparseRows(rows.offsets, columns, rows.values).only(columns >= 0)
        rare = rows.only(columns < 0)
        by_row = _LengthGroupedRows.of(np.arange(len(rare)), rare)
        by_term = _LengthGroupedRows.of(*rare.transposed())
        return cls(rows.lengths, _DenseBlocks.of(terms, common), by_row, by_term)

    def __len__(self) -> int:
        return len(self.lengths)

    def terms(self) -> np.ndarray:
        """Return the distinct term indices in the batch."""
        return np.append(self.common.terms, self.by_term.names)

    def renumbered(self, index_map: np.ndarray) -> HybridSparseRows:
        """Return a copy with each term index remapped through ``index_map``."""
        return replace(
            self,
            common=replace(self.common, terms=index_map[self.common.terms]),
            by_row=replace(self.by_row, indices=index_map.take(self.by_row.indices)),
            by_term=replace(self.by_term, names=index_map.take(self.by_term.names)),
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per term index."""
        product = np.zeros((len(self), dense.shape[1]))
        for rows, chunk in self.by_row.dot_pieces(dense):
            product[rows] = chunk
        common_weights = dense[self.common.terms].astype(np.float64, copy=False)
        for rows, block in self.common:
            product[rows] += block @ common_weights
        return product

    def add_transposed_product(self, factors: np.ndarray, out: np.ndarray) -> None:
        """Add the transpose times ``factors`` in place to ``out``, which has one row per term."""
        for terms, chunk in self.by_term.dot_pieces(factors):
            chunk += out.take(terms, axis=0)
            out[terms] = chunk
        common_product = np.zeros((len(self.common.terms), factors.shape[1]))
        for rows, block in self.common:
            common_product += block.T @ factors[rows]
        out[self.common.terms] += common_product


def get_sparse_rows(batch: pa.RecordBatch | Mapping) -> SparseRows | HybridSparseRows:
    """Return a batch's ``vector`` column as sparse rows, reusing the hybrid layout if present."""
    vectors = batch["vector"]
    return (
        vectors
        if isinstance(vectors, HybridSparseRows)
        else SparseRows.from_arrow(vectors)
    )


@dataclass(frozen=True)
class _DenseBlocks:
    """Entries for ``terms``, stored by flat position (``places``) in blocks of ``height`` rows."""

    terms: np.ndarray
    n_rows: int
    height: int
    bounds: list[int]
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, rows: SparseRows) -> _DenseBlocks:
        height = _DENSE_BLOCK_VALUES // max(len(terms), 1)
        positions = rows.row_of_cell() % height * len(terms) + rows.indices
        bounds = [*rows.offsets[:-1:height].tolist(), len(positions)]
        return cls(
            terms,
            len(rows),
            height,
            bounds,
            _downcast_unsigned(positions),
            _downcast_unsigned(rows.values),
        )

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray]]:
        for first_row, (start, end) in zip(
            range(0, self.n_rows, self.height), pairwise(self.bounds)
        ):
            block = np.zeros(
                (min(self.height, self.n_rows - first_row), len(self.terms))
            )
            positions = self.places[start:end]
            values = self.values[start:end]
            block.ravel()[positions.astype(np.intp)] = values.astype(
                np.float64, copy=False
            )
            yield slice(first_row, first_row + len(block)), block


@dataclass(frozen=True)
class _LengthGroupedRows:
    """Sparse rows grouped by ascending entry count.

    ``names`` holds the row ids, and ``shapes`` holds ``(n_rows, entries_per_row)`` for each group.
    """

    names: np.ndarray
    shapes: list[tuple[int, int]]
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, row_ids: np.ndarray, rows: SparseRows) -> _LengthGroupedRows:
        sizes = np.diff(rows.offsets)
        order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        sizes = sizes[order]
        shifts = rows.offsets[order + 1] - np.cumsum(sizes)
        entries = np.repeat(shifts, sizes) + np.arange(len(rows.indices))
        unique_sizes, counts = np.unique(sizes, return_counts=True)
        shapes = list(zip(counts.tolist(), unique_sizes.tolist()))
        indices = _downcast_unsigned(rows.indices[entries])
        values = _downcast_unsigned(rows.values[entries])
        return cls(_downcast_unsigned(row_ids[order]), shapes, indices, values)

    def dot_pieces(self, dense: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Multiply by ``dense`` in chunks, yielding each chunk's row ids and product."""
        row_ids = self.names.astype(np.intp)
        indices = self.indices.astype(np.intp)
        values = self.values.astype(np.float64, copy=False)
        row_offset = 0
        entry_offset = 0
        for n_rows, size in self.shapes:
            chunk_size = 1 + _GATHER_SIZE // (size * dense.shape[1])
            for start in range(0, n_rows, chunk_size):
                n = min(chunk_size, n_rows - start)
                entries = slice(entry_offset, entry_offset + n * size)
                gathered = dense.take(indices[entries], axis=0)
                if size == 1:
                    product = values[entries, None] * gathered
                else:
                    product = values[entries].reshape(n, 1, size) @ gathered.reshape(
                        n, size, -1
                    )
                yield row_ids[row_offset : row_offset + n], product.reshape(n, -1)
                row_offset = row_offset + n
                entry_offset = entries.stop


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast ``values`` to the smallest lossless unsigned dtype of up to 32 bits, if any."""
    if not len(values) or not 0 <= values.min() <= values.max() < 1 << 32:
        return values
    downcast = values.astype(np.min_scalar_type(int(values.max())))
    return downcast if np.array_equal(downcast, values) else values
