"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates are generated from PartEnum signatures, sorted to keep neighbours together, and split into chunks of
bounded size. Each task compares the sets of one or two chunks exactly and returns a spanning forest, not the pairs.

The first pass compares sets within overlapping chunks, which connects a near-duplicate cluster of any size in
linear time. The second pass compares across chunks, only for candidates that are still in different components.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.llm.frames import semi_join_ids, with_running_total, anti_join_ids
from talekin.llm.jaccard_candidates import Candidates, JoinSettings, find_candidates
from talekin.llm.set_overlaps import intersection_sizes
from talekin.operators.components import connected_components, find_component_roots
from talekin.operators.lookups import join_on_skewed_key
from talekin.runtime import run_concurrently, materialize

_FOREST = "doc_id bigint, root bigint, links bigint"


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    `count_links` adds `n_links`, the number of documents that a row matches directly. This requires comparing every
    candidate pair, so the cost is quadratic in the size of a cluster of near (but not exact) duplicates.

    The full text is split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hashes.
    A text with too few words is one shingle. Null or blank texts match nothing, nor do rows with a null id, whose
    component is null. Duplicate rows count as one document and each get its result. An id with several different
    texts belongs to the component of each, and its link count is then inexact.
    Other columns are not read, and empty input gives empty output.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    candidates = find_candidates(texts, settings)

    def fetch_texts() -> DataFrame:
        candidate_rows = semi_join_ids(
            texts, candidates.keys.select("doc_id").distinct()
        )
        return materialize(
            candidate_rows.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
        )

    ordered, candidate_texts = run_concurrently(
        docs.sparkSession, lambda: _order_candidates(candidates, settings), fetch_texts
    )
    if count_links:
        forests = _compare(
            candidate_texts,
            _assign_tiles(
                candidates.keys.withColumn("settled", F.lit(False)), ordered, settings
            ),
            settings,
        )
    else:
        forests = _build_spanning_forests(
            candidate_texts, candidates.keys, ordered, settings
        )

    components = _find_components(
        forests.select("doc_id", "root").union(
            candidates.copies.select("doc_id", "lowest")
        )
    )
    clustered = join_on_skewed_key(
        candidates.sizes, components.drop("members"), "doc_id", "left"
    )
    clustered = clustered.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    if not count_links:
        return clustered
    return join_on_skewed_key(
        clustered, _count_links(forests, candidates.copies), "doc_id", "left"
    ).fillna({"n_links": 0})


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the minimum id in each component and those with a null id, preserving all columns."""
    return anti_join_ids(
        docs, jaccard_join(docs, settings).where("doc_id != component_id")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return each `doc_id` in `edges` with its component's minimum id (`component_id`) and size (`members`)."""
    nodes = connected_components(edges.toDF("a", "b").distinct()).withColumnRenamed(
        "node", "doc_id"
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("members")
    )
    return join_on_skewed_key(nodes, component_stats, "component").drop("component")


def _order_candidates(candidates: Candidates, settings: JoinSettings) -> DataFrame:
    """Order candidates by `neighbourhood`, adding their weight in a chunk (`load`) and cumulative offset (`before`)."""
    neighbourhoods = connected_components(candidates.keys.toDF("a", "b"))
    min_keys = candidates.keys.groupBy("doc_id").agg(F.min("key").alias("leader"))
    load = F.greatest(
        F.sum("n_shingles"),
        F.lit(math.ceil(settings.chunk_shingles / settings.chunk_sets)),
    )
    loads = candidates.classes.groupBy("doc_id").agg(
        load.alias("load"), F.max("copies").alias("copies")
    )
    weighted = (
        neighbourhoods.toDF("doc_id", "neighbourhood")
        .join(min_keys, "doc_id")
        .join(loads, "doc_id")
    )
    return materialize(
        with_running_total(
            weighted, ["neighbourhood", "leader", "doc_id"], F.col("load"), "before"
        )
    )


def _build_spanning_forests(
    texts: DataFrame, keys: DataFrame, ordered: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Build forests that span the similarity graph, avoiding comparisons between already connected candidates."""
    chunk_size = settings.chunk_shingles
    chunks_sql = f"array(2 * (before div {chunk_size}), 2 * ((before + {chunk_size // 2}) div {chunk_size}) + 1)"
    tiles_sql = (
        f"transform({chunks_sql}, chunk -> struct(chunk AS own, chunk AS other))"
    )
    local_forests = _compare(
        texts, ordered.withColumn("tiles", F.expr(tiles_sql)), settings
    )

    group = F.struct(
        F.coalesce("members", F.lit(1)), F.coalesce("component_id", "doc_id")
    )
    clustered = ordered.join(
        _find_components(local_forests.select("doc_id", "root")), "doc_id", "left"
    )
    clustered = materialize(
        clustered.withColumns(
            {"group": group, "chunk": F.expr(f"before div {chunk_size}")}
        )
    )

    # A key is resolved if its documents are all connected or were all in one chunk. For any other key, the
    # documents in the largest component are marked `settled`: they need not be compared with each other.
    key_members = keys.join(clustered.select("doc_id", "group", "chunk"), "doc_id")
    is_unresolved = F.expr("min(group) != max(group) AND min(chunk) != max(chunk)")
    unresolved_keys = (
        key_members.groupBy("key")
        .agg(F.max("group").alias("largest"), is_unresolved.alias("is_open"))
        .where("is_open")
    )
    pending = materialize(
        join_on_skewed_key(key_members, unresolved_keys, "key").selectExpr(
            "doc_id", "key", "group = largest AS settled"
        )
    )
    if pending.isEmpty():
        return local_forests
    remaining = clustered.join(pending, "doc_id", "left_semi").drop("before")
    reordered = materialize(
        with_running_total(
            remaining, ["neighbourhood", "group", "doc_id"], F.col("load"), "before"
        )
    )
    return local_forests.union(
        _compare(texts, _assign_tiles(pending, reordered, settings), settings)
    )


def _assign_tiles(
    keys: DataFrame, ordered: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add `tiles`, pairing a candidate's `own` chunk with each `other` that has one of its keys, including itself."""
    doc_chunks = ordered.selectExpr(
        "doc_id", "copies", f"before div {settings.chunk_shingles} AS own"
    )
    key_chunks = keys.join(doc_chunks, "doc_id").groupBy("key")
    key_chunks = key_chunks.agg(
        F.expr("sort_array(collect_set(own)) AS all"),
        F.expr("sort_array(collect_set(own) FILTER (WHERE NOT settled)) AS unsettled"),
    )
    other_chunks = F.expr(
        "array_distinct(flatten(collect_set(IF(settled, unsettled, all)))) AS others"
    )
    assignments = (
        join_on_skewed_key(keys, key_chunks, "key")
        .groupBy("doc_id")
        .agg(other_chunks)
        .join(doc_chunks, "doc_id")
    )
    return assignments.withColumn(
        "tiles", F.expr("transform(others, other -> struct(own, other AS other))")
    )


def _compare(texts: DataFrame, visits: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each matched candidate's match count (`links`) and component `root` within each of its `tiles`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        doc_ids, copies, in_first = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "in_first")
        )
        sets = settings.sets(tile["text"].combine_chunks())
        rows = np.flatnonzero(in_first)
        columns = rows if in_first.all() else np.flatnonzero(~in_first)
        left = sets.take(rows)
        right = left if columns is rows else sets.take(columns)
        thresholds = settings.percent * np.add.outer(left.sizes, right.sizes)
        is_match = (100 + settings.percent) * intersection_sizes(
            left, right
        ) >= thresholds
        src, dst = np.nonzero(np.triu(is_match, 1) if columns is rows else is_match)
        src, dst = rows[src], columns[dst]

        link_counts = np.bincount(src, copies[dst], len(doc_ids)) + np.bincount(
            dst, copies[src], len(doc_ids)
        )
        roots = doc_ids[find_component_roots(len(doc_ids), src, dst)]
        return pa.table(
            {"doc_id": doc_ids, "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    exploded = texts.join(visits, "doc_id").selectExpr(
        "doc_id", "copies", "texts", "inline(tiles)"
    )
    tiles = exploded.selectExpr(
        "least(own, other) AS first",
        "greatest(own, other) AS second",
        "own <= other AS in_first",
        "doc_id",
        "copies",
        "explode(texts) AS text",
    )
    return materialize(
        tiles.groupBy("first", "second").applyInArrow(compare_tile, _FOREST)
    )


def _count_links(forests: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each document's matches: the other members of its equivalence class plus all matches of that class."""
    class_links = materialize(
        forests.groupBy("doc_id").agg(F.sum("links").alias("links"))
    )
    inherited_links = duplicates.where("doc_id != lowest").join(
        class_links.toDF("lowest", "links"), "lowest"
    )
    links = class_links.union(inherited_links.select("doc_id", "links")).union(
        duplicates.selectExpr("doc_id", "copies - 1")
    )
    return links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
