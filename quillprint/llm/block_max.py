"""Exact nearest-neighbour search by dot product, using a block-max inverted index."""

import numpy as np

from quillprint.llm.support.arrays import (
    gather_row_indices,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
)

VECTORS_PER_BLOCK = 64

# Round scores to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 9


class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights, given as ragged arrays.

    Vectors get sequential ids and are grouped into blocks of consecutive ids. Each term's posting
    list stores its maximum weight per block. Weighted and summed over the query terms, these give
    an upper bound on the score of every vector in a block. Blocks are scanned in descending order
    of bound, until no remaining bound reaches the k-th best score.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_terms: int
    ):
        order = np.argsort(terms, kind="stable")
        terms, self.weights = terms[order], weights[order]
        self.vectors = lengths_to_row_indices(lengths)[order].astype(np.int32)

        starts, _ = runs(terms, self.vectors // VECTORS_PER_BLOCK)
        self.segments = np.append(starts, len(terms))
        self.segment_blocks = self.vectors[starts] // VECTORS_PER_BLOCK
        self.segment_maxima = np.maximum.reduceat(self.weights, starts)
        self.lists = lengths_to_offsets(np.bincount(terms[starts], minlength=n_terms))
        self.n_blocks_read = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return ids and scores of the top ``k`` vectors sharing a query term. Ties break by id."""
        segments, counts = gather_row_indices(self.lists, terms)
        query_weights = np.repeat(weights, counts)
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = self.vectors[:0]
        scores = np.zeros(0)
        batch_size = 2
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            segment_mask = block_mask[blocks]
            postings, counts = gather_row_indices(self.segments, segments[segment_mask])
            candidate_ids, inverse = np.unique(
                self.vectors[postings], return_inverse=True
            )
            batch_scores = np.bincount(
                inverse,
                np.repeat(query_weights[segment_mask], counts) * self.weights[postings],
            )

            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, batch_scores.round(_DECIMALS))
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            self.n_blocks_read += min(batch_size, len(pending_blocks))
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= scores[-1]
                ]
        return top_ids, scores
