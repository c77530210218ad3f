"""Personalized PageRank over the bipartite graph of works and their tags."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talekin.functions.vectors import rounded_score_desc
from talekin.operators.lookups import join_on_skewed_key
from talekin.operators.ordering import add_global_row_number, top_per_group
from talekin.operators.upserts import drop_orphan_links
from talekin.runtime import run_concurrently, materialize
from talekin.settings import TOP_N
from talekin.sources.tables import Tables

# A tag with more works than this is split into parts, which propagate its mass in separate tasks.
WORKS_PER_PART = 4_096
# This many shelves are batched as columns of one row, so they share each pass over the links.
LANES = 8
STEPS_PER_CHECKPOINT = 2
MASS_PLACES = 12

_MASSES = [f"mass_{slot}" for slot in range(LANES)]


class _TagGraph(NamedTuple):
    """Adjacency lists in both directions: the `tags` of each work, and the `works` in each `part` of each tag."""

    work_tags: DataFrame
    tag_works: DataFrame

    def pass_on(self, masses: DataFrame, damping: float) -> DataFrame:
        """Propagate mass from works to tags and back, scaled by `damping`, and return unaggregated contributions."""
        contributions = masses.join(self.work_tags, "work_id").selectExpr(
            "group", "tags", *_scale_masses("1 / size(tags)")
        )
        return (
            _sum_masses(
                contributions.selectExpr("group", "inline(tags)", *_MASSES),
                "tag_id",
                "parts",
            )
            .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
            .join(self.tag_works, ["tag_id", "part"])
            .selectExpr("group", "works", *_scale_masses(f"{damping}d / degree"))
            .selectExpr("group", "explode(works) AS work_id", *_MASSES)
        )


def run_personalized_pagerank(
    tables: Tables,
    shelf_works: DataFrame,
    top_n: int = TOP_N,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return each shelf's top works by personalized PageRank, excluding those already on the shelf.

    In each step, every work splits its mass among its tags and every tag among its works, and the fraction
    `restart_prob` of all mass returns to the shelf.
    """
    graph, shelf_slots = run_concurrently(
        shelf_works.sparkSession,
        lambda: _build_graph(tables),
        lambda: _assign_shelf_slots(shelf_works),
    )
    members = (
        shelf_works.select("shelf", "work_id")
        .distinct()
        .join(graph.work_tags, "work_id", "left_semi")
    )
    initial_masses = materialize(_build_initial_masses(members, shelf_slots))
    restart_masses = initial_masses.selectExpr(
        "group", "work_id", *_scale_masses(f"{restart_prob}d")
    )

    masses = initial_masses
    for step in range(1, steps + 1):
        masses = _sum_masses(
            graph.pass_on(masses, 1 - restart_prob).union(restart_masses), "work_id"
        )
        if step % STEPS_PER_CHECKPOINT == 0 and step < steps:
            masses = materialize(masses)

    slot_masses = masses.select(
        "group", "work_id", F.posexplode(F.array(*_MASSES)).alias("lane", "mass")
    )
    candidates = (
        slot_masses.where("mass > 0")
        .join(shelf_slots, ["group", "lane"])
        .join(members, ["shelf", "work_id"], "left_anti")
    )
    ranked = top_per_group(
        candidates,
        ["shelf"],
        [rounded_score_desc("mass", MASS_PLACES), "work_id"],
        top_n,
    )
    return ranked.select("shelf", "rank", "work_id", "mass")


def _build_graph(tables: Tables) -> _TagGraph:
    """Build the graph from links whose work and tag both exist. A tag's `degree` is its number of works."""
    links = drop_orphan_links(tables.work_tags, tables.tag_names).join(
        tables.works, "work_id", "left_semi"
    )
    degrees = links.groupBy("tag_id").agg(
        F.count("*").alias("degree"),
        F.ceil(F.count("*") / WORKS_PER_PART).cast("int").alias("parts"),
    )
    links = join_on_skewed_key(links, degrees, "tag_id").withColumn(
        "part", F.pmod(F.hash("work_id"), "parts")
    )
    work_tags = links.groupBy("work_id").agg(
        F.collect_list(F.struct("tag_id", "parts")).alias("tags")
    )
    tag_works = links.groupBy("tag_id", "part", "degree").agg(
        F.collect_list("work_id").alias("works")
    )
    return _TagGraph(
        *run_concurrently(
            links.sparkSession,
            lambda: materialize(work_tags),
            lambda: materialize(tag_works),
        )
    )


def _assign_shelf_slots(shelf_works: DataFrame) -> DataFrame:
    """Assign each shelf to a batch (`group`) and to a slot (`lane`) within that batch."""
    indexed_shelves = add_global_row_number(
        shelf_works.select("shelf").distinct(), ["shelf"]
    ).selectExpr("shelf", "rank - 1 AS at")
    return materialize(
        indexed_shelves.selectExpr(
            "shelf", f"at DIV {LANES} AS group", f"int(at % {LANES}) AS lane"
        )
    )


def _build_initial_masses(members: DataFrame, shelf_slots: DataFrame) -> DataFrame:
    member_slots = members.join(
        members.groupBy("shelf").count().join(shelf_slots, "shelf"), "shelf"
    )
    mass_exprs = (
        f"IF(lane = {slot}, 1 / count, 0d) AS {column}"
        for slot, column in enumerate(_MASSES)
    )
    return _sum_masses(
        member_slots.selectExpr("group", "work_id", *mass_exprs), "work_id"
    )


def _scale_masses(factor: str) -> list[str]:
    return [f"{column} * ({factor}) AS {column}" for column in _MASSES]


def _sum_masses(rows: DataFrame, *node: str) -> DataFrame:
    return rows.groupBy("group", *node).sum(*_MASSES).toDF("group", *node, *_MASSES)
