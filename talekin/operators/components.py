"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.runtime import materialize

# Once the graph has contracted to this many edges, a single task computes the remaining components.
MAX_EDGES_IN_ONE_TASK = 1_000_000


def find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given nodes 0 to `count - 1` and edges from `a` to `b`."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on an edge from `a` to `b` with its `component`, identified by a representative node.

    Each pass merges every node into its first neighbour in a random order, which removes a constant
    fraction of the nodes even from long chains. Adjacency lists are never collected in one place.
    """
    edges = materialize(edges.where("a != b").select("a", "b"))
    mappings = []
    while edges.count() > MAX_EDGES_IN_ONE_TASK:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        merge_target_sql = (
            f"min(struct(xxhash64(other, {len(mappings)}), other)).other AS merged"
        )
        mapping = materialize(neighbours.groupBy("node").agg(F.expr(merge_target_sql)))
        contracted = (
            edges.join(mapping.toDF("a", "one"), "a")
            .join(mapping.toDF("b", "other"), "b")
            .where("one != other")
        )
        edges = materialize(
            contracted.selectExpr(
                "least(one, other) AS a", "greatest(one, other) AS b"
            ).distinct()
        )
        mappings.append(mapping)

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.withColumnRenamed("node", "merged"), "merged", "left"
        )
        components = materialize(
            resolved.selectExpr("node", "coalesce(component, merged) AS component")
        )
    return components


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
