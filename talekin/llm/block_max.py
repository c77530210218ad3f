"""Block-max inverted index for exact top-k dot product search (Ding and Suel, 2011; Mallia et al., 2024)."""

from typing import NamedTuple

import numpy as np

from talekin.functions.arrays import concat_ranges
from talekin.llm.words import Lists, find_run_bounds

BLOCK_SIZE = 64

# Round scores to this many decimals before comparing, so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 9


class BlockMaxIndex(NamedTuple):
    """Inverted index that groups vectors into blocks. Each posting list has one segment per block with that term."""

    ids: np.ndarray
    term_bounds: np.ndarray
    segment_bounds: np.ndarray
    segment_block: np.ndarray
    segment_max: np.ndarray
    posting_row: np.ndarray
    posting_weight: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, terms: Lists, weights: np.ndarray, term_count: int
    ) -> "BlockMaxIndex":
        """Index vectors with positive weights. Score upper bounds are tightest when similar vectors are adjacent."""
        term_order = np.argsort(terms.values, kind="stable")
        posting_term = terms.values[term_order]
        rows = terms.owners[term_order]
        weights = weights[term_order]
        segment_bounds = find_run_bounds(
            posting_term * (len(ids) + 1) + rows // BLOCK_SIZE
        )
        starts = segment_bounds[:-1]
        term_bounds = np.searchsorted(posting_term[starts], np.arange(term_count + 1))
        segment_max = np.maximum.reduceat(weights, starts)
        return cls(
            ids,
            term_bounds,
            segment_bounds,
            rows[starts] // BLOCK_SIZE,
            segment_max,
            rows,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top `k` vectors with positive scores, breaking ties by lowest id.

        The block maxima give an upper bound on every score in a block. Blocks are scored in descending order of
        that bound, stopping early once no remaining block can reach the current k-th best score.
        """
        ends = self.term_bounds[terms + 1]
        lengths = ends - self.term_bounds[terms]
        segments = concat_ranges(ends, lengths)
        query_weights = np.repeat(weights, lengths)
        blocks = self.segment_block[segments]
        upper_bounds = np.bincount(blocks, query_weights * self.segment_max[segments])
        block_order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        block_ranks = np.zeros(len(upper_bounds), np.int64)
        block_ranks[block_order] = np.arange(len(block_order))
        ranks = block_ranks[blocks]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        threshold = 10.0**-COMPARISON_DECIMALS
        start = 0
        while (
            start < len(block_order)
            and upper_bounds[block_order[start]].round(COMPARISON_DECIMALS) >= threshold
        ):
            stop = 4 * start + 4
            in_batch = (ranks >= start) & (ranks < stop)
            ends = self.segment_bounds[segments[in_batch] + 1]
            lengths = ends - self.segment_bounds[segments[in_batch]]
            postings = concat_ranges(ends, lengths)
            bins = (
                np.repeat(ranks[in_batch] - start, lengths) * BLOCK_SIZE
                + self.posting_row[postings] % BLOCK_SIZE
            )
            products = (
                np.repeat(query_weights[in_batch], lengths)
                * self.posting_weight[postings]
            )
            batch_scores = np.bincount(bins, products).round(COMPARISON_DECIMALS)
            hits = np.flatnonzero(batch_scores >= threshold)
            rows = np.concatenate(
                [
                    rows,
                    block_order[start + hits // BLOCK_SIZE] * BLOCK_SIZE
                    + hits % BLOCK_SIZE,
                ]
            )
            scores = np.concatenate([scores, batch_scores[hits]])
            top_k = np.lexsort((self.ids[rows], -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            start = stop
            threshold = scores[-1] if len(scores) == k else threshold
        return rows, scores
