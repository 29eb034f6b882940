"""An exact set similarity join within one task, which uses set relations to prune work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). ``BlockIndex`` implements index-level skipping, and ``OverlapCounter`` implements
answer-level skipping by reusing the overlap counts of a similar set.

A set is represented by its ``size`` and its ``core``: the tokens it shares with at least one other
set, in ascending order of frequency. Tokens unique to the set are treated as preceding the core.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from quillprint.llm.support.arrays import (
    gather_row_indices,
    factorize_rows,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    runs,
)


def required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    return -(
        -(sizes + other_sizes)
        * threshold.numerator
        // sum(threshold.as_integer_ratio())
    )


class TokenSets:
    """Sets in ascending order of size, with tokens encoded as zero-based ids."""

    def __init__(self, sizes: np.ndarray, cores: np.ndarray, core_sizes: np.ndarray):
        self.sizes, self.core_sizes = sizes, core_sizes
        self.offsets = lengths_to_offsets(core_sizes)
        self.owners = lengths_to_row_indices(core_sizes)
        self.tokens, first_indices = factorize_rows(cores)
        self.n_tokens = len(first_indices)

    def __len__(self) -> int:
        return len(self.sizes)

    def core(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]


class BlockIndex:
    """An inverted index over set prefixes, split into blocks by set size and sorted by position.

    The later a token appears in a set, the fewer tokens remain to overlap. Once an entry fails this
    position filter, the rest of its block is skipped without being read.
    """

    def __init__(self, sets: TokenSets, is_indexed: np.ndarray, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        prefix_lengths = (
            sets.core_sizes - required_overlap(sets.sizes, sets.sizes, threshold) + 1
        )
        token_indices = concat_ranges(
            sets.offsets[:-1], np.maximum(prefix_lengths, 0) * is_indexed
        )
        set_ids = sets.owners[token_indices]
        positions = sets.sizes[set_ids] - (sets.offsets[set_ids + 1] - token_indices)
        order = np.lexsort((positions, sets.sizes[set_ids], sets.tokens[token_indices]))
        tokens = sets.tokens[token_indices[order]]
        self.members = set_ids[order]

        self.starts, lengths = runs(tokens, sets.sizes[self.members])
        self.block_sizes = sets.sizes[self.members[self.starts]]
        self.lists = lengths_to_offsets(
            np.bincount(tokens[self.starts], minlength=sets.n_tokens)
        )
        self.skip_keys = (lengths_to_row_indices(lengths) << 32) + positions[order]

    def probe(self, set_id: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Find candidates among earlier sets using the first ``depth`` tokens of a set's core.

        Returns the candidates and, for each, the position in that core of the first shared token.
        """
        core = self.sets.core(set_id)
        size = self.sets.sizes[set_id]
        blocks, n_blocks = gather_row_indices(self.lists, core[:depth])
        positions = lengths_to_row_indices(n_blocks)
        sizes = self.block_sizes[blocks]
        min_overlap = required_overlap(size, sizes, self.threshold)
        is_viable = (
            (sizes <= size)
            & (min_overlap <= sizes)
            & (min_overlap <= len(core) - positions)
        )
        blocks = blocks[is_viable]
        max_positions = (sizes - min_overlap)[is_viable]

        ends = np.searchsorted(self.skip_keys, (blocks << 32) + max_positions, "right")
        n_entries = ends - self.starts[blocks]
        matched_ids = self.members[concat_ranges(self.starts[blocks], n_entries)]
        first_positions = np.full(len(self.sets), depth)
        np.minimum.at(
            first_positions, matched_ids, np.repeat(positions[is_viable], n_entries)
        )
        candidates = np.flatnonzero(first_positions[:set_id] < depth)
        return candidates, first_positions[candidates]


class OverlapCounter:
    """Counts shared tokens, incrementally updating the last cached counts when that is cheaper.

    Moving from one set to a similar one reads only the posting lists of the tokens that differ: an
    added token increments the count of each set containing it, and a removed token decrements it.
    """

    def __init__(self, sets: TokenSets):
        self.sets = sets
        self.frequencies = np.bincount(sets.tokens)
        self.lists = lengths_to_offsets(self.frequencies)
        self.holders = sets.owners[np.argsort(sets.tokens)]
        self.marks = np.zeros(sets.n_tokens, bool)
        self.answered = sets.tokens[:0]
        self.counts = np.zeros(len(sets), np.int64)
        self.n_derived = 0

    def between(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        core = self.sets.core(set_id)
        added = core[~self._among(core, self.answered)]
        removed = self.answered[~self._among(self.answered, core)]
        incremental_cost = (
            self.frequencies[added].sum() + self.frequencies[removed].sum()
        )
        recount_cost = self.frequencies[core].sum()
        direct_cost = self.sets.core_sizes[candidates].sum()

        if incremental_cost < min(recount_cost, direct_cost):
            self.counts += self._holdings(added) - self._holdings(removed)
            self.n_derived += 1
        elif recount_cost <= 4 * direct_cost:
            # Costs more than counting only the candidates, but later sets can reuse the result.
            self.counts = self._holdings(core)
        else:
            token_indices, lengths = gather_row_indices(self.sets.offsets, candidates)
            return row_sums(self._among(self.sets.tokens[token_indices], core), lengths)
        self.answered = core
        return self.counts[candidates]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        entries, _ = gather_row_indices(self.lists, tokens)
        return np.bincount(self.holders[entries], minlength=len(self.sets))

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self.marks[other_tokens] = True
        is_present = self.marks[tokens]
        self.marks[other_tokens] = False
        return is_present


def find_similar_pairs(
    sets: TokenSets,
    sides: np.ndarray | None,
    positions: list[list[int]],
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set id with the earlier sets whose Jaccard similarity reaches the threshold.

    A pair is emitted only if its first shared token is at one of the later set's ``positions`` and,
    when ``sides`` splits the sets in two, only if it has one set on each side. Partitioning the
    positions and sides across tasks therefore emits every pair exactly once.
    """
    if sides is None:
        indexes = [BlockIndex(sets, np.ones(len(sets), bool), threshold)] * len(sets)
    else:
        opposite_indexes = {
            side: BlockIndex(sets, sides != side, threshold) for side in (False, True)
        }
        indexes = [opposite_indexes[side] for side in sides]
    overlap_counter = OverlapCounter(sets)
    for set_id in range(1, len(sets)):
        is_assigned = np.bincount(positions[set_id]) > 0
        candidates, first_positions = indexes[set_id].probe(set_id, len(is_assigned))
        candidates = candidates[is_assigned[first_positions]]
        if len(candidates):
            min_overlap = required_overlap(
                sets.sizes[set_id], sets.sizes[candidates], threshold
            )
            yield set_id, candidates[
                overlap_counter.between(set_id, candidates) >= min_overlap
            ]
