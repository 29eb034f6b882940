"""One Arrow batch of sparse vectors, as a task sees it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Dense values gathered at a time, so that the working set stays in the processor's cache.
_GATHER_SIZE = 1 << 17


class SparseRows:
    """Rows in compressed form: row ``i`` owns the cells ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray):
        self.offsets = offsets
        self.indices = indices
        self.values = values

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        """Wrap a column of ``struct<indices, values>``."""
        indices, values = vectors.flatten()
        offsets = indices.offsets.to_numpy().astype(np.int64)
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy().astype(np.int64),
            values.flatten().to_numpy().astype(np.float64),
        )

    def to_arrow(self) -> pa.StructArray:
        offsets = pa.array(self.offsets, pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, cells)
            for cells in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The Euclidean length of each row."""
        return np.sqrt(
            np.bincount(self.row_of_cell(), np.square(self.values), len(self))
        )

    def row_of_cell(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def only(self, is_kept: np.ndarray) -> SparseRows:
        """Keep the marked cells, and all rows."""
        cells = np.flatnonzero(is_kept)
        offsets = np.searchsorted(cells, self.offsets)
        return SparseRows(offsets, self.indices[cells], self.values[cells])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a matrix with one row per index."""
        product = np.zeros(
            (len(self), dense.shape[1]), np.result_type(self.values, dense)
        )
        for rows, piece in self.dot_pieces(dense):
            product[rows] = piece
        return product

    def dot_pieces(self, dense: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the numbers of a few rows of equal length at a time, and their part of ``dot``."""
        width = dense.shape[1]
        lengths = np.diff(self.offsets)
        by_length = np.argsort(lengths, kind="stable")
        distinct, starts = np.unique(lengths[by_length], return_index=True)
        for length, group in zip(distinct, np.split(by_length, starts[1:])):
            step = 1 + _GATHER_SIZE // max(length * width, 1)
            for start in range(0, len(group), step):
                rows = group[start : start + step]
                cells = self.offsets[rows, None] + np.arange(length)
                values = self.values[cells]
                gathered = dense.take(self.indices[cells], axis=0)
                if length == 1:
                    yield rows, values * gathered[:, 0]
                else:
                    yield rows, (values[:, None, :] @ gathered)[:, 0]

    def transposed(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices in use, and one sparse row for each of them."""
        packed = np.sort(self.indices << 32 | np.arange(len(self.indices)))
        ordered, cells = packed >> 32, packed & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        offsets = np.append(starts, len(cells))
        return ordered[starts], SparseRows(
            offsets, self.row_of_cell()[cells], self.values[cells]
        )


def dense_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Turn a matrix into a column of ``array<double>``, one entry per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )
