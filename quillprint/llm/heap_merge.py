"""Heap-based BPE merging of pre-token bytes: lowest rank first, with ties going to the leftmost.

A pre-token's symbols form a doubly linked list indexed by start offset, and a heap holds the
adjacent pairs, so n bytes take O(n log n). Short pre-tokens are numerous and need few merges, so
they are merged in vectorized batches. Long ones would stall a batch and are merged one at a time.
"""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from quillprint.llm.support.arrays import (
    gather_row_indices,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from quillprint.llm.support.pair_ranks import NO_MERGE, PairRankTable
from quillprint.llm.support.texts import flatten_bytes

# A short pre-token is padded to the smallest width that fits it plus a sentinel cell on each side.
_ROW_WIDTHS = np.array([8, 16, 32, 64, 128])
# Limit the batch size so that the working set stays in the CPU cache.
_MAX_CELLS_PER_BATCH = 1 << 16

_POSITION_BITS = 32


class HeapMerger:
    """Merges adjacent symbols whose concatenation is a token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.border = max(ranks.values()) + 1
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = PairRankTable(*np.array(merges, np.int64).reshape(-1, 3).T)

    def merge(self, pretokens: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        data, lengths = flatten_bytes(pretokens)
        offsets = lengths_to_offsets(lengths)
        buckets = np.searchsorted(_ROW_WIDTHS, lengths + 2)
        oversized = np.flatnonzero(buckets == len(_ROW_WIDTHS))
        merged = [
            pa.array(
                [self._merge_alone(pretokens[i]) for i in oversized],
                pa.list_(pa.int32()),
            )
        ]
        order = [oversized]
        for bucket, width in enumerate(_ROW_WIDTHS.tolist()):
            rows = np.flatnonzero(buckets == bucket)
            batch_size = _MAX_CELLS_PER_BATCH // width
            order.append(rows)
            for start in range(0, len(rows), batch_size):
                byte_indices, sizes = gather_row_indices(
                    offsets, rows[start : start + batch_size]
                )
                merged.append(self._merge_together(data[byte_indices], sizes, width))
        return pa.concat_arrays(merged).take(
            np.argsort(np.concatenate(order), kind="stable")
        )

    def _merge_together(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> pa.ListArray:
        """Merge a batch. Each step merges every row's best pair and reranks the adjacent pairs."""
        cells = np.arange(len(lengths) * width)
        occupied = concat_ranges(cells[1::width], lengths)
        ids = np.full(len(cells), self.border)
        ranks = np.full(len(cells), NO_MERGE)
        ids[occupied] = self.byte_ids[data]
        ranks[occupied] = self.pairs.of(ids[occupied], ids[occupied + 1])
        next_pos = cells + 1
        prev_pos = cells - 1
        heaps = _TournamentHeaps(ranks, width)

        rank, start = heaps.tops()
        while len(start):
            previous = prev_pos[start]
            middle = next_pos[start]
            end = next_pos[middle]
            ids[start], ids[middle], next_pos[start], prev_pos[end] = (
                rank,
                self.border,
                end,
                start,
            )
            adjacent_ranks = self.pairs.of(ids[previous], rank), self.pairs.of(
                rank, ids[end]
            )
            tombstones = np.full(len(middle), NO_MERGE)
            heaps.update(
                np.concatenate((previous, start, middle)),
                np.concatenate((*adjacent_ranks, tombstones)),
            )
            rank, start = heaps.tops()

        is_token = ids != self.border
        return to_list_array(
            ids[is_token].astype(np.int32), is_token.reshape(-1, width).sum(axis=1)
        )

    def _merge_alone(self, pretoken: bytes) -> list[int]:
        """Merge one pre-token. Uses lazy deletion: stale heap entries are skipped when popped."""
        get_rank, size = self.ranks.get, len(pretoken)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], prev_pos[end], next_pos[middle] = end, start, size
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pretoken[start : next_pos[start]]))
            start = next_pos[start]
        return ids


class _TournamentHeaps:
    """One tournament heap for each row of cells, stored level by level.

    A leaf packs the rank and position of the pair that starts in its cell, and each internal node
    is the minimum of its children. An update rewrites one leaf-to-root path, so no entry is stale.
    """

    def __init__(self, ranks: np.ndarray, width: int):
        self.levels = [ranks << _POSITION_BITS | np.arange(len(ranks))]
        for _ in range(width.bit_length() - 1):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def tops(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and position of the lowest-rank pair in each row that can still merge."""
        roots = self.levels[-1]
        keys = roots[roots < NO_MERGE << _POSITION_BITS]
        return keys >> _POSITION_BITS, keys & ((1 << _POSITION_BITS) - 1)

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        keys = ranks << _POSITION_BITS | positions
        for level in self.levels[:-1]:
            level[positions] = keys
            keys = np.minimum(keys, level[positions ^ 1])
            positions = positions >> 1
        self.levels[-1][positions] = keys
