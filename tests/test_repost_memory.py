"""Tests for the peak memory usage of a repost detection task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from talekin.functions.arrays import from_matrix
from talekin.functions.signatures import CosineLSH
from talekin.operators import buckets, reposts


def test_peak_memory_is_bounded_for_full_batch_and_bucket():
    lsh = CosineLSH(reposts.CLOSE, 10**7)
    ids = np.arange(buckets.PART_ROWS)
    vectors = np.random.default_rng(1).normal(1, 0.01, (10_000, 384)).astype(np.float32)
    batch = pa.record_batch(
        {"work_id": np.arange(len(vectors)), "vector": from_matrix(vectors)}
    )
    bucket = {
        "work_id": ids,
        "component": ids,
        "vector": vectors[ids],
        "signature": lsh.apply(vectors[ids])[0],
    }
    tracemalloc.start()
    try:
        assert sum(
            hashed.num_rows for hashed in reposts._hash_batches(lsh, iter([batch]))
        ) == len(vectors)
        assert list(
            reposts._filter_by_signature(lsh, bucket, bucket)["work_id"]
        ) == list(ids)
        edges = reposts._find_spanning_edges(lsh, bucket, bucket)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not edges["a"].any() and list(edges["b"]) == list(ids[1:])
    assert peak_bytes < 40 << 20
