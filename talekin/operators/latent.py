"""Reduce lexical features to dense vectors with truncated SVD, by randomised subspace iteration (Halko et al., 2011).

Only the basis, whose size is bounded by the vocabulary limits, is collected to the driver between passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talekin.functions.arrays import Sparse, batches_to_tables, from_matrix, to_matrix
from talekin.operators.vector_sums import SUM_COLUMNS, merge_partial_sums
from talekin.schemas import to_ddl
from talekin.settings import FEATURE_BLOCKS

COMPONENTS_SCHEMA = {"block": "string", "idx": "int", "loadings": "array<double>"}

# Number of extra basis vectors used to speed up convergence.
OVERSAMPLING = 16


def fit_svd_components(
    matrix: DataFrame,
    block_sizes: tuple[int, ...],
    num_components: int = 32,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> np.ndarray:
    """Approximate the top right singular vectors of the row-normalized feature matrix.

    The result has one row per feature, ordered by block, and `num_components` columns. These are orthonormal,
    except that columns beyond the matrix rank are zero. Each eigenvalue estimate is within its residual norm
    of a true eigenvalue. Iteration stops when the residual norms sum to at most `tolerance` times the sum of
    the estimates. Raises ArithmeticError if it does not converge within `max_passes`.
    """
    basis = _orthonormalize(
        np.random.default_rng(0).standard_normal(
            (sum(block_sizes), num_components + OVERSAMPLING)
        )
    )
    for _ in range(max_passes):
        product = _gram_product(matrix, block_sizes, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_indices = [
            i
            for i in np.argsort(-eigenvalues)[:num_components]
            if eigenvalues[i] > 1e-10
        ]
        components = basis @ eigenvectors[:, top_indices]
        residuals = np.linalg.norm(
            product @ eigenvectors[:, top_indices]
            - components * eigenvalues[top_indices],
            axis=0,
        )
        if residuals.sum() <= tolerance * eigenvalues[top_indices].sum():
            break
        basis = _orthonormalize(product)
    else:
        raise ArithmeticError(
            f"the directions have not settled to {tolerance} after {max_passes} passes"
        )
    # An eigenvector's sign is arbitrary; make its largest-magnitude loading positive for reproducible results.
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    return np.pad(components, ((0, 0), (0, num_components - len(top_indices))))


def project(
    matrix: DataFrame, block_sizes: tuple[int, ...], components: np.ndarray
) -> DataFrame:
    """Project each work's normalized features onto the components, returning the result as `vector`."""
    broadcast_components = matrix.sparkSession.sparkContext.broadcast(components)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_to_tables(batches):
            vectors = (
                _get_normalized_features(batch, block_sizes)
                .times(broadcast_components.value)
                .astype(np.float32)
            )
            yield from pa.table(
                {"work_id": batch["work_id"], "vector": from_matrix(vectors)}
            ).to_batches()

    return matrix.mapInArrow(project_batches, "work_id bigint, vector array<float>")


def components_to_dataframe(
    spark: SparkSession, block_sizes: tuple[int, ...], components: np.ndarray
) -> DataFrame:
    """Return a DataFrame with one row per feature and its `loadings` on all components."""
    indices = np.concatenate([np.arange(size, dtype=np.int32) for size in block_sizes])
    columns = np.repeat(FEATURE_BLOCKS, block_sizes), indices, from_matrix(components)
    return spark.createDataFrame(pa.table(dict(zip(COMPONENTS_SCHEMA, columns))))


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    return np.linalg.qr(columns).Q


def _get_normalized_features(batch: pa.Table, block_sizes: tuple[int, ...]) -> Sparse:
    features = Sparse.from_blocks(batch, FEATURE_BLOCKS).unit_rows()
    index, block = np.divmod(features.columns, len(FEATURE_BLOCKS))
    return features._replace(columns=np.cumsum([0, *block_sizes])[block] + index)


def _gram_product(
    matrix: DataFrame, block_sizes: tuple[int, ...], basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` in a single scan, where `A` is the row-normalized feature matrix."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(broadcast_basis.value.shape)
        feature_counts = np.zeros(len(broadcast_basis.value), np.int64)
        for batch in batches_to_tables(batches):
            features = _get_normalized_features(batch, block_sizes)
            partial_sum += features.transposed(len(partial_sum)).times(
                features.times(broadcast_basis.value)
            )
            feature_counts += np.bincount(features.columns, minlength=len(partial_sum))
        active_indices = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "feature": active_indices,
                "vector": from_matrix(partial_sum[active_indices]),
                "points": feature_counts[active_indices],
            }
        )

    totals = merge_partial_sums(
        matrix.mapInArrow(
            compute_partial_product, to_ddl({"feature": "bigint"} | SUM_COLUMNS)
        ),
        "feature",
    ).toArrow()
    broadcast_basis.unpersist()
    product = np.zeros(basis.shape)
    if totals.num_rows:
        product[totals["feature"].to_numpy()] = to_matrix(totals["vector"])
    return product
