"""Cluster points into themes with spherical k-means."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.arrays import (
    batches_to_tables,
    from_matrix,
    sum_by_label,
    to_matrix,
    unit_rows,
)
from talekin.functions.kmeans import fit_centres
from talekin.functions.vectors import is_zero
from talekin.operators.vector_sums import SUM_COLUMNS, merge_partial_sums
from talekin.runtime import materialize, repartition_for_reuse
from talekin.schemas import to_ddl, empty_frame

MEMBERS = {"work_id": "bigint", "cluster_id": "bigint", "similarity": "double"}
CENTRES = {"cluster_id": "bigint", "size": "bigint", "centre": "array<double>"}

SAMPLE_PER_THEME = 128
SAMPLE_PASSES = 40
MAX_PASSES = 100
# A point has the same direction as its centre if their cosine similarity is within this tolerance of 1.
SAME_DIRECTION = 1e-12
# Sentinel label under which the partial sums count the points that would be reassigned.
_MOVERS = -1


@dataclass(frozen=True)
class Themes:
    """Each point's cluster and cosine similarity to its centre, and each cluster's size and mean direction."""

    members: DataFrame
    centres: DataFrame


class _IterationStats(NamedTuple):
    """The vector sum and size of each cluster, and the number of points reassigned since the previous centres."""

    sums: np.ndarray
    sizes: np.ndarray
    movers: int


def find_themes(points: DataFrame, count: int = 32, tolerance: float = 0.015) -> Themes:
    """Cluster the non-zero vectors until the fraction nearer to another centre is at most `tolerance`.

    Centres are initialized from a fixed-size sample. Each iteration then scans all points once and
    shuffles only one sum per cluster and partition. A cluster's id is its lowest work id.
    """
    spark = points.sparkSession
    points = repartition_for_reuse(points.select("work_id", "vector")).where(
        ~is_zero("vector")
    )
    centres = _init_centroids(points, count)
    if not len(centres):
        return Themes(empty_frame(spark, MEMBERS), empty_frame(spark, CENTRES))

    assignment_centres, sums = _run_kmeans(points, centres, count, tolerance)
    assignments = materialize(
        _assign_clusters(points, assignment_centres, unit_rows(sums))
    )
    clusters = assignments.groupBy("theme").agg(
        F.min("work_id").alias("cluster_id"), F.count("*").alias("size")
    )
    totals = spark.createDataFrame(
        pa.table({"theme": np.arange(len(sums)), "total": from_matrix(sums)})
    )
    return Themes(
        assignments.join(F.broadcast(clusters), "theme").select(*MEMBERS),
        clusters.join(totals, "theme").selectExpr(
            "cluster_id", "size", "transform(total, x -> x / size) AS centre"
        ),
    )


def _run_kmeans(
    points: DataFrame, centres: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate to convergence and return the centres used for assignment and each cluster's vector sum.

    The current centres are the means of the previous assignment, so each pass also tests it for convergence.
    """
    assignment_centres, sums = None, None
    for _ in range(MAX_PASSES):
        stats = _run_iteration(points, centres, assignment_centres)
        if (
            assignment_centres is not None
            and stats.movers <= tolerance * stats.sizes.sum()
        ):
            return assignment_centres, sums
        assignment_centres = centres[stats.sizes > 0]
        sums = stats.sums[stats.sizes > 0]
        centres = unit_rows(sums)
        if len(centres) < count and len(
            outliers := _find_farthest_points(points, centres, count - len(centres))
        ):
            assignment_centres = None
            centres = np.vstack([centres, outliers])
    raise RuntimeError(f"the themes did not settle in {MAX_PASSES} passes")


def _init_centroids(points: DataFrame, count: int) -> np.ndarray:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if matrices := [
            to_matrix(batch["vector"]) for batch in batches_to_tables(batches)
        ]:
            centres = fit_centres(unit_rows(np.vstack(matrices)), count, SAMPLE_PASSES)
            yield pa.record_batch({"centre": from_matrix(centres)})

    sample = points.orderBy(F.xxhash64("work_id"), "work_id").limit(
        count * SAMPLE_PER_THEME
    )
    return to_matrix(sample.mapInArrow(fit, "centre array<double>").toArrow()["centre"])


def _run_iteration(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None
) -> _IterationStats:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres) + 1, centres.shape[1]))
        sizes = np.zeros(len(centres) + 1, np.int64)
        for batch in batches_to_tables(batches):
            unit_vectors = unit_rows(to_matrix(batch["vector"]))
            labels = (unit_vectors @ centres.T).argmax(axis=1)
            sums += sum_by_label(unit_vectors, labels, len(sums))
            sizes += np.bincount(labels, minlength=len(sizes))
            if previous_centres is not None:
                sizes[_MOVERS] += np.count_nonzero(
                    labels != (unit_vectors @ previous_centres.T).argmax(axis=1)
                )
        cluster_labels = np.append(np.arange(len(centres)), _MOVERS)
        yield pa.record_batch(
            {"theme": cluster_labels, "vector": from_matrix(sums), "points": sizes}
        )

    partial_sums = points.mapInArrow(
        sum_partition, to_ddl({"theme": "bigint"} | SUM_COLUMNS)
    )
    totals = merge_partial_sums(partial_sums, "theme").toArrow().sort_by("theme")
    num_reassigned, *sizes = totals["points"].to_pylist()
    return _IterationStats(
        to_matrix(totals["vector"])[1:], np.array(sizes), num_reassigned
    )


def _assign_clusters(
    points: DataFrame, assignment_centres: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Assign each point a `theme` using `assignment_centres`, with its cosine to that theme's entry in `centres`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_to_tables(batches):
            unit_vectors = unit_rows(to_matrix(batch["vector"]))
            labels = (unit_vectors @ assignment_centres.T).argmax(axis=1)
            cosines = np.einsum("ij,ij->i", unit_vectors, centres[labels])
            yield from pa.table(
                {"work_id": batch["work_id"], "theme": labels, "similarity": cosines}
            ).to_batches()

    return points.mapInArrow(assign, "work_id bigint, theme bigint, similarity double")


def _find_farthest_points(
    points: DataFrame, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return up to `count` distinct unit vectors that are far from all centres, to reseed empty clusters."""
    candidates = _assign_clusters(points, centres, centres).where(
        F.col("similarity") < 1 - SAME_DIRECTION
    )
    deduplicated = candidates.groupBy(F.round("similarity", 13).alias("fit")).agg(
        F.min("work_id").alias("work_id")
    )
    farthest = points.join(
        F.broadcast(deduplicated.orderBy("fit").limit(count)), "work_id", "left_semi"
    )
    return unit_rows(to_matrix(farthest.toArrow().sort_by("work_id")["vector"]))
