"""A block-partitioned bigram graph, for exchange clustering of a vocabulary too large for one machine.

Each block stores the incoming and outgoing bigrams of its words and is never reshuffled. Only classes are shuffled,
as messages: a row sends `block` the `classes` of the words in `source` that are adjacent to its own, ordered by id.
A block's message to itself covers all its words, so one table of messages is a complete class assignment.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from talekin.llm.exchange import NeighbourCounts
from talekin.llm.frames import Fields, map_texts
from talekin.llm.words import (
    Lists,
    sizes_to_bounds,
    from_bytes,
    find_run_bounds,
    to_bytes,
)
from talekin.runtime import materialize

TOKENS_PER_BLOCK = 1 << 20
BLOCKS_PER_TASK = 8

_MESSAGES = "block bigint, source bigint, classes binary"

Arrays = dict[str, np.ndarray]


class ClassMoves(NamedTuple):
    """New classes for a block's words, with the gain of all best moves (`offered`) and of those applied (`taken`)."""

    classes: np.ndarray
    offered: float
    taken: float


@dataclass(frozen=True)
class AdjacencyBlock:
    """Adjacency lists for a block of word hashes, with their `counts` and self-loop counts (`itself`).

    Word `i` has `degrees[2 * i]` predecessors and `degrees[2 * i + 1]` successors, excluding self-loops.
    `neighbours` holds their indices in the incoming messages and `weights` the bigram counts. `routes` lists
    the words whose classes are sent to each block in `targets`.
    """

    words: np.ndarray
    counts: np.ndarray
    itself: np.ndarray
    degrees: np.ndarray
    neighbours: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    routes: np.ndarray
    route_bounds: np.ndarray

    def contexts(
        self, word_indices: np.ndarray, neighbour_classes: np.ndarray, size: int
    ) -> NeighbourCounts:
        """Count neighbours by class, with one row per word in `word_indices`."""
        side_indices = (2 * word_indices[:, None] + [0, 1]).ravel()
        bounds = sizes_to_bounds(self.degrees)
        neighbours, weights = (
            Lists(values, bounds).take(side_indices)
            for values in (self.neighbours, self.weights)
        )
        cells = np.bincount(
            neighbours.owners * size + neighbour_classes[neighbours.values],
            weights.values,
            len(side_indices) * size,
        )
        return NeighbourCounts(
            *cells.reshape(-1, 2, size).swapaxes(0, 1), self.itself[word_indices]
        )

    def pairs(
        self, local_classes: np.ndarray, neighbour_classes: np.ndarray, size: int
    ) -> np.ndarray:
        """Return row-major class bigram counts for the bigrams whose first word is in this block."""
        row_offsets = np.repeat(
            (local_classes[:, None] + [size, 0]).ravel() * size, self.degrees
        )
        counts = np.bincount(
            row_offsets + neighbour_classes[self.neighbours], self.weights, size * size
        )[: size * size]
        return (
            counts + np.bincount(local_classes * (size + 1), self.itself, size * size)
        ).astype(np.int64)

    def send(self, source: int, local_classes: np.ndarray, size: int) -> pa.Table:
        classes = pack_classes(
            Lists(local_classes[self.routes], self.route_bounds), size
        )
        return pa.table(
            {
                "block": self.targets,
                "source": np.full(len(classes), source),
                "classes": classes,
            }
        )


@dataclass(frozen=True)
class WordGraph:
    """A bigram graph with `size` word classes. Each row of `blocks` has a `block` id and its `packed` arrays."""

    blocks: DataFrame
    size: int

    def assign(self, classify: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Build the messages that assign each word the class that `classify` returns for its hash."""
        size = self.size

        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(
                    batch["block"].to_pylist(), batch["packed"]
                ):
                    block = AdjacencyBlock(**_deserialize_arrays(packed))
                    yield from block.send(
                        block_id, classify(block.words), size
                    ).to_batches()

        return self.blocks.mapInArrow(emit_messages, _MESSAGES)

    def move(
        self, messages: DataFrame, choose_moves: Callable[..., ClassMoves]
    ) -> tuple[DataFrame, float, float]:
        """Reassign classes with `choose_moves(block, local_classes, neighbour_classes)`.

        Return the materialized messages and the total `offered` and `taken` gains.
        """
        size = self.size

        def emit_messages(
            block_id: int,
            block: AdjacencyBlock,
            local_classes: np.ndarray,
            neighbour_classes: np.ndarray,
        ) -> pa.Table:
            moves = choose_moves(block, local_classes, neighbour_classes)
            is_self_message = block.targets == block_id
            outgoing = block.send(block_id, moves.classes, size)
            return outgoing.append_column(
                "offered", [is_self_message * moves.offered]
            ).append_column("taken", [is_self_message * moves.taken])

        outgoing, gains = (
            self._visit(
                messages, f"{_MESSAGES}, offered double, taken double", emit_messages
            ),
            Observation(),
        )
        outgoing = outgoing.observe(
            gains, F.sum("offered").alias("offered"), F.sum("taken").alias("taken")
        )
        return (
            materialize(outgoing.drop("offered", "taken")),
            gains.get["offered"],
            gains.get["taken"],
        )

    def class_pairs(self, messages: DataFrame) -> np.ndarray:
        size = self.size

        def count_pairs(
            block_id: int,
            block: AdjacencyBlock,
            local_classes: np.ndarray,
            neighbour_classes: np.ndarray,
        ) -> pa.Table:
            counts = block.pairs(local_classes, neighbour_classes, size)
            return pa.table(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        return aggregate_count_matrix(
            self._visit(messages, "cell bigint, count bigint", count_pairs), size
        )

    def words(self, messages: DataFrame) -> DataFrame:
        """Return every `word` with its `count` and `class`."""

        def list_words(
            block_id: int,
            block: AdjacencyBlock,
            local_classes: np.ndarray,
            neighbour_classes: np.ndarray,
        ) -> pa.Table:
            return pa.table(
                {"word": block.words, "count": block.counts, "class": local_classes}
            )

        return self._visit(
            messages, "word bigint, count bigint, class bigint", list_words
        )

    def _visit(
        self, messages: DataFrame, schema: str, compute: Callable[..., pa.Table]
    ) -> DataFrame:
        """Cogroup blocks with their messages and apply `compute` to each block and its local and neighbour classes."""
        size = self.size

        def process_block(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            block_id = stored["block"][0].as_py()
            incoming = incoming.sort_by("source")
            neighbour_classes = unpack_classes(
                incoming["classes"].combine_chunks(), size
            )
            local_classes = neighbour_classes.take(
                np.flatnonzero(incoming["source"].to_numpy() == block_id)
            ).values.astype(np.int64)
            return compute(
                block_id,
                AdjacencyBlock(**_deserialize_arrays(stored["packed"][0])),
                local_classes,
                neighbour_classes.values,
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@contextmanager
def word_graph(
    texts: DataFrame,
    tokens_of: Callable[[pa.RecordBatch], np.ndarray],
    n_tokens: int,
    common: pd.Index,
    size: int,
) -> Iterator[WordGraph]:
    """Build the bigram graph of the hashes from `tokens_of`, treating each batch as a circular sequence.

    The graph is persisted on executor disks until the context exits. A word's id is its index in `common`
    if present, which takes less space, and otherwise its hash.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = 1 + n_tokens // TOKENS_PER_BLOCK

    def partition_edges(batch: pa.RecordBatch) -> Fields:
        tokens, hashes = pd.factorize(tokens_of(batch))
        common_indices = common.get_indexer(hashes)
        id_indices, ids = _index_ids_by_block(
            np.where(common_indices < 0, hashes, common_indices), n_blocks
        )
        tokens = id_indices[tokens]
        previous = np.roll(tokens, 1)
        keys = np.concatenate(
            [2 * tokens << 32 | previous, (2 * previous + 1) << 32 | tokens]
        )
        keys, weights = np.unique(keys, return_counts=True)
        edges = {
            "word": ids[keys >> 33],
            "side": _downcast(keys >> 32 & 1),
            "other": ids[keys & 0xFFFFFFFF],
        }
        edges["weight"] = _downcast(weights)
        block_ids = (ids % n_blocks)[keys >> 33]
        bounds = find_run_bounds(block_ids)
        parts = [
            _serialize_arrays(
                {name: values[start:stop] for name, values in edges.items()}
            )
            for start, stop in pairwise(bounds)
        ]
        return {"block": block_ids[bounds[:-1]], "packed": pa.array(parts, pa.binary())}

    @F.arrow_udf("binary")
    def aggregate_block(parts: pa.Array) -> bytes:
        buffered = []
        remaining_capacity = 2 * TOKENS_PER_BLOCK
        for part in parts:
            if remaining_capacity < 0:
                buffered = [_merge(buffered)]
                remaining_capacity = max(2 * TOKENS_PER_BLOCK, len(buffered[0]["word"]))
            buffered.append(_deserialize_arrays(part))
            remaining_capacity -= len(buffered[-1]["word"])
        return _serialize_arrays(
            vars(_build_block(_merge(buffered), common.to_numpy(), n_blocks))
        )

    n_tasks = min(n_blocks, max(2 * parallelism, n_blocks // BLOCKS_PER_TASK))
    parts = map_texts(
        texts, "block bigint, packed binary", partition_edges
    ).repartition(max(n_tasks, 2), "block")
    # Persisting preserves the partitioning, unlike writing a table, so each pass shuffles only the messages.
    blocks = (
        parts.groupBy("block")
        .agg(aggregate_block("packed").alias("packed"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield WordGraph(blocks, size)
    finally:
        blocks.unpersist()


def aggregate_count_matrix(cells: DataFrame, size: int) -> np.ndarray:
    """Sum `count` by `cell` and collect the result as a square matrix."""
    cells, counts = cells.groupBy("cell").sum("count").toArrow().columns
    return (
        np.bincount(cells.to_numpy(), counts.to_numpy(), size * size)
        .reshape(size, size)
        .astype(float)
    )


def pack_classes(classes: Lists, size: int) -> pa.BinaryArray:
    """Encode each list of class ids as binary, using the smallest integer type that holds `size`."""
    values = classes.values.astype(np.min_scalar_type(size))
    return from_bytes(
        Lists(values.view(np.uint8), classes.bounds * values.itemsize)
    ).cast(pa.binary())


def unpack_classes(packed: pa.Array, size: int) -> Lists:
    (data, bounds), dtype = to_bytes(packed), np.min_scalar_type(size)
    return Lists(data.view(dtype), bounds // dtype.itemsize)


def _index_ids_by_block(
    ids: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `ids` into indices and distinct ids, with the distinct ids sorted by block and then by value."""
    codes, distinct_ids = pd.factorize(ids, sort=True)
    order = np.argsort(_downcast(distinct_ids % n_blocks), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks[codes], distinct_ids[order]


def _merge(parts: list[Arrays]) -> Arrays:
    """Merge edge lists, summing duplicate bigrams' weights and sorting by word and side. Empties each input part."""

    def pop_column(name: str) -> np.ndarray:
        return np.concatenate([part.pop(name) for part in parts])

    (keys, words), (neighbour_codes, neighbours) = pd.factorize(
        pop_column("word"), sort=True
    ), pd.factorize(pop_column("other"))
    keys = (2 * keys + pop_column("side")) << 32 | neighbour_codes
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    keys = keys[order[bounds[:-1]]]
    weights = Lists(pop_column("weight")[order], bounds).sums(np.int64)
    sides = _downcast(keys >> 32 & 1)
    return {
        "word": words[keys >> 33],
        "side": sides,
        "other": neighbours[keys & 0xFFFFFFFF],
        "weight": weights,
    }


def _build_block(edges: Arrays, common: np.ndarray, n_blocks: int) -> AdjacencyBlock:
    outgoing_weights = Lists(
        edges["weight"] * edges["side"], find_run_bounds(edges["word"])
    )
    ids = edges["word"][outgoing_weights.bounds[:-1]]
    non_loop_mask = edges["word"] != edges["other"]
    rows = outgoing_weights.owners[non_loop_mask]
    # Every word's class is also sent to its own block. Edges are stored at both endpoints, so sender and
    # receiver list the same words.
    indices, incoming_ids = _index_ids_by_block(
        np.concatenate([ids, edges["other"][non_loop_mask]]), n_blocks
    )
    routes = np.sort(
        (incoming_ids % n_blocks)[indices] << 32
        | np.concatenate([np.arange(len(ids)), rows])
    )
    routes = routes[find_run_bounds(routes)[:-1]]
    route_bounds = find_run_bounds(routes >> 32)
    words = ids.copy()
    is_common = (ids >= 0) & (ids < len(common))
    words[is_common] = common[ids[is_common]]
    return AdjacencyBlock(
        words=words,
        counts=outgoing_weights.sums(),
        itself=outgoing_weights.where(~non_loop_mask).sums(),
        degrees=np.bincount(
            2 * rows + edges["side"][non_loop_mask], minlength=2 * len(ids)
        ),
        neighbours=_downcast(indices[len(ids) :]),
        weights=_downcast(edges["weight"][non_loop_mask]),
        targets=routes[route_bounds[:-1]] >> 32,
        routes=_downcast(routes & 0xFFFFFFFF),
        route_bounds=route_bounds,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_arrays(arrays: Arrays) -> bytes:
    lists = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    row = pa.record_batch(lists)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
        stream.write(row)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(packed: pa.BinaryScalar) -> Arrays:
    row = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: row[name].values.to_numpy() for name in row.schema.names}
