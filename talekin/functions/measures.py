"""Similarity measures that score a batch of seeds against a batch of candidates.

Spark handles pairing the batches; a measure only computes the matrix product for one pair within a task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from talekin.functions.arrays import (
    Sparse,
    slice_by_cost,
    concat_ranges,
    to_matrix,
    unit_rows,
)
from talekin.settings import FEATURE_BLOCKS

# Maps a batch of seeds to one (seeds x candidates) score matrix per measure output.
Scorer = Callable[[pa.Table], tuple[np.ndarray, ...]]

# For features in more than this fraction of a batch's rows, dense multiplication is cheaper than index lookups.
COMMON_FEATURE_FRACTION = 1 / 16
SKETCH_WIDTH = 512


class SimilarityMeasure(ABC):
    """A similarity computed from the `columns` of seeds and candidates. Candidates are ranked by `outputs[0]`."""

    columns: tuple[str, ...]
    outputs: tuple[str, ...] = ("similarity",)

    @abstractmethod
    def against(self, candidates: pa.Table) -> Scorer:
        """Build a scorer for one batch of candidates, reusable across seed batches."""


class IndexableMeasure(SimilarityMeasure):
    """A measure that supports partitioning rows into cells for approximate nearest neighbour search."""

    # SQL hash expression that matches for rows that score identically against all other rows.
    fingerprint: str
    # Number of candidates per task: about 50 MB for typical rows.
    rows_per_task: int = 32_768

    @abstractmethod
    def sketch(self, table: pa.Table) -> np.ndarray:
        """Return dense unit vectors whose cosine similarities approximate this measure's scores."""


class Semantic(IndexableMeasure):
    """Cosine similarity of two dense vectors; 0 if either is zero or null."""

    columns = ("vector",)
    fingerprint = "xxhash64(vector)"

    def against(self, candidates: pa.Table) -> Scorer:
        right = unit_rows(to_matrix(candidates["vector"]))

        def score(seeds: pa.Table) -> tuple[np.ndarray]:
            left = unit_rows(to_matrix(seeds["vector"]))
            return (
                (
                    left @ right.T
                    if left.size and right.size
                    else np.zeros((len(left), len(right)))
                ),
            )

        return score

    def sketch(self, table: pa.Table) -> np.ndarray:
        return unit_rows(to_matrix(table["vector"])).astype(np.float32)


class LexicalSimilarity(IndexableMeasure):
    """Cosine similarity of two works' weighted features across all blocks; 0 if either has no features."""

    columns = FEATURE_BLOCKS
    fingerprint = (
        "xxhash64("
        + ", ".join(f"size({block}), map_entries({block})" for block in FEATURE_BLOCKS)
        + ")"
    )
    rows_per_task = 65_536

    def against(self, candidates: pa.Table) -> Scorer:
        multiply = make_sparse_product(
            Sparse.from_blocks(candidates, FEATURE_BLOCKS).unit_rows()
        )
        return lambda seeds: (
            multiply(Sparse.from_blocks(seeds, FEATURE_BLOCKS).unit_rows()),
        )

    def sketch(self, table: pa.Table) -> np.ndarray:
        features = Sparse.from_blocks(table, FEATURE_BLOCKS)
        hashes = (
            features.columns.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(32)
        ).astype(np.int64)
        signs = 1 - 2 * (hashes // SKETCH_WIDTH % 2)
        hashed_features = features._replace(
            columns=hashes % SKETCH_WIDTH, values=features.values * signs
        )
        return unit_rows(hashed_features.dense(SKETCH_WIDTH)).astype(np.float32)


class HybridSimilarity(SimilarityMeasure):
    """The mean of the lexical and semantic scores."""

    columns = LexicalSimilarity.columns + Semantic.columns
    outputs = ("similarity", "lexical", "semantic")

    def against(self, candidates: pa.Table) -> Scorer:
        scorers = LexicalSimilarity().against(candidates), Semantic().against(
            candidates
        )

        def score(seeds: pa.Table) -> tuple[np.ndarray, ...]:
            lexical, semantic = (scorer(seeds)[0] for scorer in scorers)
            return (lexical + semantic) / 2, lexical, semantic

        return score


class MeanLexicalSimilarity(SimilarityMeasure):
    """Mean lexical similarity to a set of works. Each seed must be the mean of their L2-normalized feature vectors."""

    columns = FEATURE_BLOCKS

    def against(self, candidates: pa.Table) -> Scorer:
        multiply = make_sparse_product(
            Sparse.from_blocks(candidates, FEATURE_BLOCKS).unit_rows()
        )
        return lambda seeds: (multiply(Sparse.from_blocks(seeds, FEATURE_BLOCKS)),)


class ReweightedLexicalSimilarity(SimilarityMeasure):
    """Lexical similarity using each seed's `w_tags`, `w_summary` and `w_meta` instead of the model's block weights."""

    columns = FEATURE_BLOCKS

    def against(self, candidates: pa.Table) -> Scorer:
        features, has_block = self._unit_blocks(candidates)
        multiply = make_sparse_product(features)

        def score(seeds: pa.Table) -> tuple[np.ndarray]:
            sq_weights = (
                np.column_stack(
                    [seeds[f"w_{block}"].to_numpy() for block in FEATURE_BLOCKS]
                ).astype(np.float64)
                ** 2
            )
            left, left_has_block = self._unit_blocks(seeds)
            products = multiply(
                left._replace(
                    values=left.values
                    * sq_weights[left.rows, left.columns % len(FEATURE_BLOCKS)]
                )
            )
            norms = np.sqrt(
                (sq_weights * left_has_block).sum(axis=1, keepdims=True)
                * (sq_weights @ has_block.T)
            )
            return (products / np.where(norms > 0, norms, 1),)

        return score

    @staticmethod
    def _unit_blocks(table: pa.Table) -> tuple[Sparse, np.ndarray]:
        features = Sparse.from_blocks(table, FEATURE_BLOCKS)
        num_blocks = len(FEATURE_BLOCKS)
        blocks = features._replace(
            rows=features.rows * num_blocks + features.columns % num_blocks,
            height=table.num_rows * num_blocks,
        )
        has_block = (
            np.bincount(blocks.rows, minlength=blocks.height).reshape(-1, num_blocks)
            > 0
        )
        return features._replace(values=blocks.unit_rows().values), has_block


class LinearModelMeasure(SimilarityMeasure):
    """One linear model per candidate, scored as its `intercept` plus the dot product over one sparse feature block."""

    def __init__(self, block: str):
        self.columns = (block,)

    def against(self, candidates: pa.Table) -> Scorer:
        multiply = make_sparse_product(Sparse.from_blocks(candidates, self.columns))
        intercepts = candidates["intercept"].to_numpy()
        return lambda seeds: (
            multiply(Sparse.from_blocks(seeds, self.columns)) + intercepts,
        )


def make_sparse_product(right: Sparse) -> Callable[[Sparse], np.ndarray]:
    """Return a function that computes `left @ right.T` for a sparse matrix `left`.

    Common features use a single dense matrix multiplication; rare features use an inverted index.
    """
    # Append a sentinel column for feature indices beyond the last column of `right`.
    doc_freqs = np.append(np.bincount(right.columns), 0)
    is_common = doc_freqs > right.height * COMMON_FEATURE_FRACTION
    dense_column = np.cumsum(is_common) - 1
    dense_width = int(is_common.sum())

    def densify_common_features(matrix: Sparse) -> np.ndarray:
        common = matrix.pick(is_common[matrix.columns])
        return common._replace(columns=dense_column[common.columns]).dense(dense_width)

    right_common = densify_common_features(right).T
    rare = right.pick(~is_common[right.columns])
    postings = rare.pick(np.argsort(rare.columns))
    posting_lengths = np.where(is_common, 0, doc_freqs)
    posting_ends = np.cumsum(posting_lengths)

    def multiply(left: Sparse) -> np.ndarray:
        left = left._replace(columns=np.minimum(left.columns, len(doc_freqs) - 1))
        products = densify_common_features(left) @ right_common
        for chunk in slice_by_cost(posting_lengths[left.columns]):
            rows, columns, values, _ = left.pick(chunk)
            counts = posting_lengths[columns]
            posting_indices = concat_ranges(posting_ends[columns], counts)
            flat_indices = (
                np.repeat(rows * right.height, counts) + postings.rows[posting_indices]
            )
            np.add.at(
                products.ravel(),
                flat_indices,
                np.repeat(values, counts) * postings.values[posting_indices],
            )
        return products

    return multiply
