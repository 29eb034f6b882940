"""Hashing and ragged array utilities. A ragged array is stored as flat values plus row lengths."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def gather_row_indices(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of the values in ``rows``, and the lengths of those rows."""
    lengths = offsets[rows + 1] - offsets[rows]
    return concat_ranges(offsets[rows], lengths), lengths


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows in order of appearance; return the codes and each code's first index."""
    rows = np.column_stack(columns)
    row_type = pa.binary(rows.itemsize * len(columns))
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    codes = packed.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    # Both multipliers come from the SplitMix64 generator.
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths, treating null lists as empty rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
